"""Document quality scoring from text features and site-level priors.

A classifier maps each text to a likelihood ratio. The prior is the fraction of good documents under the same host
and path. The path rate is shrunk towards the host rate, and the host rate towards the corpus rate, with strengths
estimated from the between-group variance. Large sites therefore strongly influence their pages' scores, while sparse
sites have little effect.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from loadloom.llm.batches import (
    split_by_text_size,
    to_object_array,
    to_utf8_bytes,
    hash_words,
)
from loadloom.llm.logistic import fit_logistic
from loadloom.llm.ragged import HASH_MULTIPLIER, Ragged
from loadloom.llm.tables import (
    sample_by_hash,
    resolve_labels,
    broadcast_if_small,
    store,
    select_clean_texts,
)

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
NUM_FEATURES = len(CHARACTER_CLASSES) + 5
_L2_PENALTY = 1.0


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and language-independent feature vector of each text."""
    text_bytes = to_utf8_bytes(texts)
    words = hash_words(texts)
    byte_classes = np.zeros((256, len(CHARACTER_CLASSES)))
    for class_index, characters in enumerate(CHARACTER_CLASSES):
        byte_classes[list(characters.encode()), class_index] = 1
    class_counts = np.array(
        [np.bincount(row, minlength=256) @ byte_classes for row in text_bytes]
    )
    previous_words = np.roll(words.values, 1)
    previous_words[words.bounds[:-1][words.lengths > 0]] = 0
    bigrams = Ragged(previous_words * HASH_MULTIPLIER + words.values, words.bounds)
    repeat_counts = [
        words.lengths - ngrams.distinct().lengths for ngrams in (words, bigrams)
    ]
    repeat_counts.append(words.sum(words.values == previous_words))
    n_bytes = np.maximum(text_bytes.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    ratios = np.column_stack(
        [
            class_counts / n_bytes[:, None],
            np.column_stack(repeat_counts) / n_words[:, None],
        ]
    )
    return words.lengths, np.column_stack(
        [np.sqrt(ratios), np.log(n_words), np.log(n_bytes / n_words)]
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        n_words, features = extract_text_features(batch["text"])
        vectors = Ragged(
            features.astype(np.float32).ravel(),
            np.arange(len(batch) + 1) * NUM_FEATURES,
        ).to_arrow()
        yield batch.drop_columns("text").append_column(
            "n_words", pa.array(n_words)
        ).append_column("features", vectors)


def _logit(probability: Column) -> Column:
    return log(probability) - log1p(-probability)


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _fit_log_likelihood_ratio(
    labelled: DataFrame, max_rows: int
) -> tuple[Column, float]:
    """Return the good-to-bad log-likelihood ratio as an expression over `features`, and the log-odds of the labels."""
    sample = sample_by_hash(
        labelled.select("doc_id", "features", "label"), "doc_id", max_rows
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, NUM_FEATURES)
    )
    is_good = to_object_array(sample["label"].combine_chunks())
    log_odds = math.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    if is_good.all() or not is_good.any():
        return lit(0.0), log_odds
    center = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    intercept, *weights = fit_logistic(
        (features - center) / scale, is_good, np.ones(len(is_good)), _L2_PENALTY
    )
    coefs = weights / scale
    terms = (col("features")[index] * float(coef) for index, coef in enumerate(coefs))
    return sum(terms, lit(float(intercept - coefs @ center - log_odds))), log_odds


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the pseudo-count of `prior` by the method of moments, from groups with `good` positives out of `n`.

    Under a beta-binomial model, `good` has variance `n p (1 - p) (1 + (n - 1) / (strength + 1))`.
    """
    n, p = col("n").cast("double"), col("prior")
    binomial_var = n * p * (1 - p)
    observed_var = (col("good") - n * p) ** 2
    excess_var, max_excess_var = groups.agg(
        F.sum((observed_var - binomial_var) / n), F.sum(binomial_var * (n - 1) / n)
    ).first()
    correlation = excess_var / max_excess_var if max_excess_var else 0
    return 1 / min(max(correlation, 1e-6), 0.5) - 1


def _shrink_to_prior(n_good: Column, n: Column, strength: float) -> Column:
    return (n_good + strength * col("prior")) / (n + strength)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score each document using `labels` (`doc_id`, `quality`) and priors for its `host` and `path`.

    Returns `doc_id`, `evidence` (the text's log-likelihood ratio), `host_prior`, `path_prior`, the posterior `score`,
    and `keep` (`score >= 0.5`). Priors are leave-one-out: the path prior uses the path's other documents, and the host
    prior uses the host's other paths. Unlabelled documents contribute their predicted probability.
    For web pages, `url_filter.split_url` provides the host, and the first path segment works well as the path.

    Null texts and texts without words score 0 and do not contribute to priors. A null host or path is grouped like any
    other value. Each input row produces one output row and counts once, even if its id is null or duplicated. Evidence
    is zero unless both classes are labelled, and with no labels every document with words is kept. Other columns not
    referenced by `host` or `path` are ignored, regardless of name.

    Args:
        max_training_rows: Maximum number of labelled rows, sampled by hash, used to fit the classifier. Priors use all rows.
    """
    texts = select_clean_texts(
        docs, xxhash64(host).alias("host"), xxhash64(path).alias("path")
    )
    featurized = texts.mapInArrow(
        _featurize_batches,
        "doc_id long, host long, path long, n_words long, features array<float>",
    )
    rows = store(featurized.join(resolve_labels(labels, "quality"), "doc_id", "left"))
    has_words = col("n_words") > 0
    evidence, log_odds = _fit_log_likelihood_ratio(
        rows.where(has_words & isnotnull("label")), max_training_rows
    )
    soft_label = coalesce(col("label").cast("double"), _sigmoid(evidence + log_odds))
    rows = rows.withColumns(
        {"evidence": when(has_words, evidence), "own": when(has_words, soft_label)}
    )

    path_stats = rows.where(has_words).groupBy("host", "path")
    path_stats = store(
        path_stats.agg(F.sum("own").alias("good"), count("*").alias("n"))
    )
    total_good, total_rows = path_stats.agg(F.sum("good"), F.sum("n")).fillna(0).first()
    host_stats = path_stats.groupBy("host").agg(
        F.sum("good").alias("good"), F.sum("n").alias("n")
    )
    host_stats = broadcast_if_small(
        host_stats.withColumn("prior", lit((total_good + 1) / (total_rows + 2)))
    )
    host_prior = _shrink_to_prior(
        col("host_good") - col("good"),
        col("host_n") - col("n"),
        _estimate_prior_strength(host_stats),
    )
    path_stats = path_stats.join(
        host_stats.withColumnsRenamed({"good": "host_good", "n": "host_n"}), "host"
    )
    path_stats = broadcast_if_small(
        path_stats.select("host", "path", "good", "n", host_prior.alias("prior"))
    )

    path_prior = _shrink_to_prior(
        col("good") - col("own"), col("n") - 1, _estimate_prior_strength(path_stats)
    )
    score = when(has_words, _sigmoid(col("evidence") + _logit(path_prior))).otherwise(
        0.0
    )
    return rows.join(path_stats, ["host", "path"], "left").select(
        "doc_id",
        "evidence",
        col("prior").alias("host_prior"),
        path_prior.alias("path_prior"),
        score.alias("score"),
        (score >= 0.5).alias("keep"),
    )
