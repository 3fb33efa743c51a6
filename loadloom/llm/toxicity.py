"""Score toxicity by how much better a text compresses with a toxic dictionary than with an ordinary one.

Toxic documents consist mostly of ordinary text, so Zstandard's built-in trainer, which selects by frequency, would fill
both dictionaries with the same common words. Instead, each dictionary is built from the byte n-grams that distinguish
its class from the other. Texts are compressed in short windows so that a single insult is not diluted by a long page.
The labels are used to calibrate how many bytes a window must save to be flagged, and how many flagged windows make a
text toxic.

Each fold has its own dictionary pair, trained on the other folds. This out-of-fold scoring prevents leakage: no text is
scored with a dictionary trained on it, so thresholds calibrated on labelled texts also apply to unlabelled ones.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    lit,
    log1p,
    octet_length,
    pmod,
    posexplode,
    signum,
    xxhash64,
)

from loadloom.llm.batches import split_by_text_size, to_object_array
from loadloom.llm.logistic import fit_logistic, log_loss
from loadloom.llm.ragged import run_start_mask
from loadloom.llm.tables import (
    sample_by_hash,
    resolve_labels,
    store,
    select_clean_texts,
)

NUM_FOLDS = 8
# Candidate thresholds for the bytes saved per window. Calibration selects one of them.
SAVINGS_THRESHOLDS = (1, 2, 3, 4, 5)

_SHORTEST, _LONGEST = 5, 8
# Smaller dictionaries are padded to this size, because Zstandard sizes its tables from the dictionary size.
_MIN_DICTIONARY_BYTES = 32 << 10
# Minimum lift and log-likelihood ratio for an n-gram to be discriminative for a class.
_MIN_LIFT, _MIN_EVIDENCE = 12, 10
# At 64 or more unmatched bytes, Zstandard also entropy-codes the literals, which would mask the dictionary's effect.
_WINDOW_BYTES = 60
# Zstandard does not search for matches at the very end of its input, and stores barely compressible input raw.
_PADDING = b"\1" * 32
_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()} ".encode().translate(_PUNCTUATION_AS_SPACE)


def _extract_ngrams(text: bytes) -> np.ndarray:
    """Return the distinct 5- to 8-byte n-grams within each word and its surrounding spaces, packed as integers."""
    data = np.frombuffer(text + bytes(_LONGEST), np.uint8)
    packed = np.zeros(len(text), np.uint64)
    is_valid = np.ones(len(text), bool)
    ngrams = []
    for offset in range(_LONGEST):
        byte = data[offset : offset + len(text)]
        packed |= byte.astype(np.uint64) << 8 * offset
        is_valid &= byte > 0
        if offset + 1 >= _SHORTEST:
            ngrams.append(packed[is_valid])
        if offset:
            is_valid &= byte != ord(" ")
    sorted_ngrams = np.sort(np.concatenate(ngrams))
    return sorted_ngrams[run_start_mask(sorted_ngrams)]


def _count_ngrams(ngram_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate([np.zeros(0, np.uint64), *ngram_sets]), return_counts=True
    )


def _compute_class_odds(
    class_counts: np.ndarray, other_counts: np.ndarray
) -> np.ndarray:
    """Return each n-gram's odds for the target class, or 0 if it is not discriminative for that class."""
    prior = (class_counts.sum() + 1) / (class_counts.sum() + other_counts.sum() + 2)
    total = np.maximum(class_counts + other_counts, 1)
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (total * p))
        for n, p in ((class_counts, prior), (other_counts, 1 - prior))
    )
    return (
        class_counts
        / (other_counts + 1)
        * (
            (log_likelihood_ratio >= _MIN_EVIDENCE)
            & (class_counts / prior >= _MIN_LIFT * other_counts / (1 - prior))
        )
    )


def _select_top_ngrams(
    ngrams: np.ndarray, odds: np.ndarray, ngram_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Select the n-grams that often rank among the highest odds in a text. The rest merely occur in duplicated texts."""
    votes, doc_counts = np.zeros((2, len(ngrams)))
    for doc_ngrams in filter(len, ngram_sets):
        present = doc_ngrams[np.searchsorted(doc_ngrams[:-1], ngrams)] == ngrams
        doc_counts += present
        votes += present & (3 * odds >= odds[present].max(initial=0))
    order = np.argsort(-odds, kind="stable")
    return ngrams[order][(10 * votes >= doc_counts)[order]]


def _parts(ngrams: np.ndarray) -> np.ndarray:
    """Return every substring that a dictionary of these n-grams would match."""
    masks = [
        np.uint64((1 << 8 * length) - 1) for length in range(_SHORTEST, _LONGEST + 1)
    ]
    return np.concatenate(
        [ngrams >> 8 * start & mask for start in range(len(masks)) for mask in masks]
    )


def build_dictionary_pair(
    ordinary: np.ndarray, toxic: np.ndarray
) -> tuple[bytes, bytes]:
    """Build two equal-sized dictionaries. Each holds all its n-grams, the first at the end, where matches cost least."""
    unpacked = (
        [ngram.to_bytes(8, "little").rstrip(b"\0") for ngram in packed[::-1].tolist()]
        for packed in (ordinary, toxic)
    )
    contents = [b"\0".join(ngrams) + bytes(2 * _LONGEST) for ngrams in unpacked]
    size = max(_MIN_DICTIONARY_BYTES, *map(len, contents))
    return tuple(content.rjust(size, b"\0") for content in contents)


def train_dictionaries(
    examples: Sequence[tuple[str, bool, int]],
) -> list[tuple[bytes, bytes]]:
    """Train an ordinary and a toxic dictionary for each fold, using the (text, toxic, fold) examples of the other folds.

    The ordinary dictionary also includes benign substrings of toxic n-grams, so matching only those saves no bytes.
    """
    toxic_sets_by_fold, group_counts = [], []
    for fold in range(NUM_FOLDS):
        for toxic in (False, True):
            ngram_sets = [
                _extract_ngrams(_normalize_text(text))
                for text, *group_key in examples
                if group_key == [toxic, fold]
            ]
            group_counts.append(_count_ngrams(ngram_sets))
        toxic_sets_by_fold.append(ngram_sets)
    ngrams, n_groups = _count_ngrams([group_ngrams for group_ngrams, _ in group_counts])
    ngrams = ngrams[n_groups > 1]
    counts = np.zeros((len(group_counts), len(ngrams)), np.int32)
    for row, (group_ngrams, doc_counts) in zip(counts, group_counts):
        _, target_indices, source_indices = np.intersect1d(
            ngrams, group_ngrams, assume_unique=True, return_indices=True
        )
        row[target_indices] = doc_counts[source_indices]
    counts = counts.reshape(NUM_FOLDS, 2, len(ngrams))

    dictionaries = []
    for fold in range(NUM_FOLDS):
        ordinary, toxic = counts.sum(axis=0) - counts[fold]
        odds = _compute_class_odds(toxic, ordinary)
        train_sets = sum(toxic_sets_by_fold[:fold] + toxic_sets_by_fold[fold + 1 :], [])
        toxic_ngrams = _select_top_ngrams(ngrams[odds > 0], odds[odds > 0], train_sets)
        is_benign_substring = np.isin(ngrams, _parts(toxic_ngrams)) & (
            toxic * ordinary.sum() < 3 * ordinary * toxic.sum()
        )
        benign_indices = np.flatnonzero(
            is_benign_substring | (_compute_class_odds(ordinary, toxic) > 0)
        )
        benign_indices = benign_indices[
            np.argsort(-ordinary[benign_indices], kind="stable")
        ]
        dictionaries.append(build_dictionary_pair(ngrams[benign_indices], toxic_ngrams))
    return dictionaries


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    bits = len(content).bit_length()
    size_params = {
        "window_log": bits + 1,
        "hash_log": bits,
        "chain_log": bits,
        "search_log": 4,
    }
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY, min_match=_SHORTEST, **size_params
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compute_window_savings(
    text: bytes, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor
) -> np.ndarray:
    """Return the bytes saved by the toxic dictionary per window. Windows overlap so that every n-gram fits in one."""
    starts = range(0, max(len(text) - _LONGEST + 1, 1), _WINDOW_BYTES - _LONGEST + 1)
    windows = (
        _PADDING + text[start : start + _WINDOW_BYTES] + _PADDING for start in starts
    )
    return np.array(
        [
            len(ordinary.compress(window)) - len(toxic.compress(window))
            for window in windows
        ]
    )


def _measure_compression_savings(
    dictionaries: list[tuple[bytes, bytes]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressors = [list(map(_build_compressor, pair)) for pair in dictionaries]
    for batch in split_by_text_size(batches):
        texts = zip(to_object_array(batch["text"]), batch["fold"].to_numpy())
        savings = [
            _compute_window_savings(_normalize_text(text), *compressors[fold])
            for text, fold in texts
        ]
        hit_counts = [
            (doc_savings[:, None] >= SAVINGS_THRESHOLDS).sum(axis=0)
            for doc_savings in savings
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_windows": list(map(len, savings)),
                "reaching": hit_counts,
            }
        )


def _build_score_features(n_windows: Column, hits: Column) -> list[Column]:
    """Build the regression features. Counts are binned on a log scale to keep the number of distinct rows small."""
    log_windows, log_hits = (
        F.round(4 * log1p(count)) / 4 for count in (n_windows, hits)
    )
    return [log_windows, log_hits, signum(log_hits), signum(log_hits) * log_windows]


def _calibrate(labelled_df: DataFrame) -> tuple[Column, Column]:
    """Return columns for the toxic window count and the log odds, using the threshold with the lowest log loss."""
    exploded_df = labelled_df.select(
        "label", "n_windows", posexplode("reaching").alias("threshold", "hits")
    )
    features = _build_score_features(col("n_windows"), col("hits"))
    table = np.array(
        sorted(exploded_df.groupBy("threshold", "label", *features).count().collect()),
        float,
    )
    table = table.reshape(-1, len(features) + 3)
    fits = []
    for threshold_index in range(len(SAVINGS_THRESHOLDS)):
        rows = table[table[:, 0] == threshold_index]
        examples = rows[:, 2:-1], rows[:, 1], rows[:, -1]
        weights = fit_logistic(*examples, penalty=0.1)
        fits.append((log_loss(weights, *examples), threshold_index, weights.tolist()))
    _, threshold_index, (intercept, *coefficients) = min(fits)
    hits = col("reaching")[threshold_index]
    return hits, intercept + sum(
        feature * coef
        for feature, coef in zip(
            _build_score_features(col("n_windows"), hits), coefficients
        )
    )


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_sample_bytes: int = 4 << 20,
    ordinary_sample_bytes: int = 12 << 20,
) -> DataFrame:
    """Score every document for toxicity, training on `labels` with columns `doc_id` and `toxic`.

    The result has `doc_id`, `score` (the probability that the document is toxic), `n_windows` and `toxic_windows`. A
    document's score depends only on its text. A null or empty text counts as one window with no savings. Each input
    row produces one output row, even if its ID is null or duplicated. Without labels, all scores are 0.5. Other columns
    are ignored, regardless of their names.

    Args:
        toxic_sample_bytes: Maximum bytes of toxic text used to train the dictionaries. Whole, deduplicated texts are
            sampled by hash, skipping any larger than an eighth of this budget. The dictionaries keep every n-gram
            selected from the sample. Thresholds are calibrated on all labelled rows.
        ordinary_sample_bytes: The same limit for non-toxic text.
    """
    resolved_labels = resolve_labels(labels, "toxic")
    texts = select_clean_texts(docs).withColumn("key", xxhash64("text"))
    texts = texts.withColumn("fold", pmod("key", lit(NUM_FOLDS)))
    sizes_df = texts.select(
        "doc_id", "key", (octet_length("text") + _WINDOW_BYTES).alias("weight")
    )
    deduplicated_df = store(
        sizes_df.join(resolved_labels, "doc_id")
        .groupBy("key", "weight")
        .agg(F.max("label").alias("label"))
    )
    toxic_sample = sample_by_hash(
        deduplicated_df.where("label"), "key", toxic_sample_bytes, col("weight")
    )
    ordinary_sample = sample_by_hash(
        deduplicated_df.where("NOT label"), "key", ordinary_sample_bytes, col("weight")
    )
    sample_df = docs.sparkSession.createDataFrame(
        pa.concat_tables([toxic_sample, ordinary_sample])
    )
    examples = (
        texts.join(broadcast(sample_df), "key")
        .select("text", "label", "fold")
        .distinct()
        .collect()
    )

    measure_fn = partial(_measure_compression_savings, train_dictionaries(examples))
    savings_df = store(
        texts.mapInArrow(
            measure_fn, "doc_id long, n_windows long, reaching array<long>"
        )
    )
    hits, log_odds = _calibrate(savings_df.join(resolved_labels, "doc_id"))
    score = 1 / (1 + exp(-log_odds))
    return savings_df.select(
        "doc_id", score.alias("score"), "n_windows", hits.alias("toxic_windows")
    )
