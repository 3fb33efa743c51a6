import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import asc_nulls_last, avg, col

from loadloom.llm import suffix_tree
from loadloom.llm.packing import pack_arrays, unpack
from loadloom.llm.queries import language_model_scores
from loadloom.llm.suffix_tree import INTERPOLATION_WEIGHTS, score_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sort_rows,
    words_of,
)

END_TOKEN = " "


def iter_contexts_and_tokens(text, max_depth):
    tokens = [END_TOKEN, *words_of(text), END_TOKEN]
    for pos in range(1, len(tokens)):
        yield [
            tuple(tokens[pos - depth : pos]) for depth in range(min(pos, max_depth) + 1)
        ], tokens[pos]


def compute_reference_scores(training_texts, texts, max_depth, min_count=20):
    counts = defaultdict(Counter)
    for text in training_texts:
        for contexts, token in iter_contexts_and_tokens(text, max_depth):
            for context in contexts:
                counts[context][token] += 1
    totals = {
        context: next_token_counts.total()
        for context, next_token_counts in counts.items()
    }
    weights = {}

    def log_likelihood_gain(context, weight):
        scale = (totals[context[1:]] - 1) / (totals[context] - 1)
        return sum(
            count
            * math.log(
                weight * scale * (count - 1) / max(counts[context[1:]][token] - 1, 1)
                + 1
                - weight
            )
            for token, count in counts[context].items()
        )

    for context in (
        context for context in totals if context and totals[context] >= min_count
    ):
        best_gain, weight = max(
            (log_likelihood_gain(context, weight), weight)
            for weight in INTERPOLATION_WEIGHTS
        )
        if best_gain > max(0.005 * totals[context], math.log(totals[()] + 1) / 2):
            weights[context] = weight
    for text in texts:
        n_tokens = n_known = base_score = score = 0
        for contexts, token in iter_contexts_and_tokens(text, max_depth):
            prob = (counts[()][token] + 1) / (totals[()] + len(counts[()]) + 1)
            n_tokens = n_tokens + 1
            n_known = n_known + (token in counts[()])
            base_score = base_score + math.log10(prob)
            for context in filter(weights.get, contexts):
                prob += weights[context] * (
                    counts[context][token] / totals[context] - prob
                )
            score += math.log10(prob)
        yield n_tokens, n_known, totals[()], base_score, score


def generate_sentences(seed, n_phrases=12):
    """Generate text in which the word after `then go` depends on the word before that bigram."""
    rng = random.Random(seed)
    phrases = ["Left then go north", "right then go south", "É", "é"]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(400)}"]) for _ in range(n_phrases)
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"chunk_tokens": 500}, {"chunk_tokens": 2000, "shard_tokens": 20}]
)
def test_scores_match_python_reference(spark, sizes):
    rows = [
        *((doc_id, generate_sentences(doc_id)) for doc_id in range(300)),
        *EDGE_CASE_ROWS,
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    expected = compute_reference_scores(training_texts, [text for _, text in rows], 4)
    scored = score_texts(make_documents_df(spark, rows), col("doc_id") % 5 > 0, **sizes)
    scored = scored.orderBy(asc_nulls_last("doc_id")).collect()
    assert [row[:2] for row in scored] == [
        (doc_id, doc_id is None or doc_id % 5 == 0) for doc_id, _ in rows
    ]
    assert [row[2:] for row in scored] == [
        pytest.approx(values, rel=1e-9) for values in expected
    ]


def test_uses_three_word_context_when_predictive(spark):
    rows = [
        (-1, "left then go north"),
        (-2, "left then go south"),
        *((n, generate_sentences(n)) for n in range(200)),
    ]
    scored = collect_by_id(
        score_texts(make_documents_df(spark, rows), col("doc_id") >= 0)
    )
    assert scored[-1].base_score == pytest.approx(scored[-2].base_score, abs=0.1)
    assert scored[-1].score > scored[-2].score + 1.5


@pytest.mark.parametrize("min_count", [20, 2])
def test_uses_predictive_context_despite_low_relative_frequency(spark, min_count):
    training_texts = [
        *(generate_sentences(seed, 500) for seed in range(100)),
        *["open sesame"] * min_count,
    ]
    rows = [(-2, "open sesame"), (-1, "open north"), *enumerate(training_texts)]
    scored = collect_by_id(
        score_texts(
            make_documents_df(spark, rows),
            col("doc_id") >= 0,
            min_count=min_count,
            shard_tokens=200,
        )
    )
    expected = compute_reference_scores(
        training_texts, [text for _, text in rows], 4, min_count
    )
    assert scored[-2].score > scored[-1].score + 2
    assert [scored[doc_id][2:] for doc_id, _ in rows] == [
        pytest.approx(values, rel=1e-9) for values in expected
    ]


def test_context_is_not_pruned_as_corpus_grows(spark):
    training_texts = [*["filler " * 5000] * 100, *["open sesame", "close window"] * 20]
    rows = [(-2, "open sesame"), (-1, "open window"), *enumerate(training_texts)]
    scored = collect_by_id(
        score_texts(make_documents_df(spark, rows), col("doc_id") >= 0)
    )
    assert scored[-2].score > scored[-1].score + 2


def test_skewed_context_is_counted_across_multiple_tasks(spark, monkeypatch):
    original_fn = suffix_tree._divided_choices
    level_dfs = []
    monkeypatch.setattr(
        suffix_tree,
        "_divided_choices",
        lambda *args: level_dfs.append(args[1]) or original_fn(*args),
    )
    texts = [
        " ".join(f"the w{doc_id * i % 900}" for i in range(100)) for doc_id in range(80)
    ]
    scored = collect_by_id(
        score_texts(make_documents_df(spark, texts), max_depth=1, shard_tokens=66)
    )
    expected = compute_reference_scores(texts, texts, 1)
    assert [scored[doc_id][2:] for doc_id in range(80)] == [
        pytest.approx(values, rel=1e-9) for values in expected
    ]
    assert (
        level_dfs[0].where("total = 8000").count()
        == level_dfs[0].select("bucket").dropna().distinct().count()
        > 8
    )


def test_packed_arrays_round_trip():
    arrays = [[], [0, 0], [255, 256, 70_000], [-1, 2**63 - 1, -(2**63)]]
    assert [array.tolist() for array in unpack(pack_arrays(*arrays))] == arrays


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, corpus):
    held_out_df = language_model_scores(spark, corpus).where("held_out")
    assert (
        held_out_df.agg(avg((col("score") > col("base_score")).cast("int"))).first()[0]
        > 0.9
    )


def test_empty_table_and_no_training_rows(spark):
    assert score_texts(make_documents_df(spark, [])).collect() == []
    assert sort_rows(
        score_texts(make_documents_df(spark, ["a b"]), train=False).collect()
    ) == [(0, True, 3, 0, 0, 0.0, 0.0)]
