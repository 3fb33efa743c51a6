import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from loadloom.llm import substring_dedup
from loadloom.llm.factoring import ReferenceIndex, build_suffix_array
from loadloom.llm.substring_dedup import (
    SubstringDedupConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_documents_df,
    sort_rows,
    random_text,
)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def dedup_by_brute_force(rows, window_size):
    def ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for words in ngrams(split(text)):
            first_doc_ids.setdefault(words, doc_id)
    for doc_id, text in rows:
        words = split(text)
        starts = (
            []
            if doc_id is None
            else [
                pos
                for pos, ngram in enumerate(ngrams(words))
                if first_doc_ids[ngram] < doc_id
            ]
        )
        removed = {start + offset for start in starts for offset in range(window_size)}
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed
        ], sorted(removed)


def dedup_by_parsing(spark, rows, config):
    for row in remove_duplicate_spans(make_documents_df(spark, rows), config).collect():
        yield row.doc_id, row.n_words, split(row.text), [
            pos for span in row.removed for pos in range(*span)
        ]


@settings(deadline=None, max_examples=200, derandomize=True)
@given(*[st.lists(st.integers(0, 2), max_size=70)] * 2)
def test_factors_are_greedy_longest_matches(reference, text):
    symbols = np.array([*reference, -1])
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda pos: symbols[pos:].tolist()
    )
    expected, pos = [], 0
    while pos < len(text):
        length = max(
            n
            for n in range(len(text) - pos + 1)
            if bytes(text[pos : pos + n]) in bytes(reference)
        )
        expected.append((pos, length))
        pos += max(length, 1)
    factors = ReferenceIndex(symbols).factor(
        np.array([*text, -2]), np.array([0]), np.array([len(text)])
    )
    assert list(zip(*factors)) == expected


@pytest.mark.parametrize(
    "parsing",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(9, block_words=7, shard_words=50),
        SubstringDedupConfig(8, anchor_bits=3),
        SubstringDedupConfig(1),
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding_or_anchor_collisions(
    spark, parsing
):
    rng = random.Random(parsing.window)
    rows = [
        (rng.randrange(-50, 50), " ".join(rng.choices("aab", k=rng.randrange(60))))
        for _ in range(70)
    ]
    assert sort_rows(dedup_by_parsing(spark, rows, parsing)) == sort_rows(
        dedup_by_brute_force(rows, parsing.window)
    )


def test_detects_window_spanning_two_short_factors(spark):
    # With the first text as the reference, the second factorizes into `a b c`, `d e f`.
    deduped = collect_by_id(
        remove_duplicate_spans(
            make_documents_df(spark, ["a b c x b c d e y d e f", "a b c d e f"]),
            SubstringDedupConfig(4),
        )
    )
    assert (deduped[1].text, deduped[1].removed) == ("a f", [(1, 5)])


def test_dedup_preserves_remaining_text_and_is_case_sensitive(spark):
    passage = random_text("passage", 13)
    texts = [
        passage,
        f" One,\n\ntwo  {passage.replace(' ', chr(9))}\r\nthree\n",
        passage.upper(),
        f"end: {passage} ",
    ]
    deduped = collect_by_id(remove_duplicate_spans(make_documents_df(spark, texts)))
    assert [deduped[doc_id].text for doc_id in range(4)] == [
        passage,
        " One,\n\ntwo  three\n",
        passage.upper(),
        "end: ",
    ]


def test_every_span_appears_in_its_source_document(spark):
    passages = [random_text(f"passage {i}", 20 + i) for i in range(4)]
    texts = [
        " ".join(
            [
                random_text(n, 9),
                *random.Random(n).sample(passages, 2),
                random_text(-n, n % 3),
            ]
        )
        for n in range(30)
    ]
    spans = find_duplicate_spans(make_documents_df(spark, texts)).collect()
    assert len(spans) >= 29
    for span in spans:
        assert span.source_id < span.doc_id and span.end - span.start >= 13
        assert (
            " ".join(split(texts[span.doc_id])[span.start : span.end])
            in texts[span.source_id]
        )


def test_passage_in_every_document_is_spread_across_partitions(
    spark, monkeypatch, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_fn = substring_dedup._with_their_blocks
    captured_dfs = []
    monkeypatch.setattr(
        substring_dedup,
        "_with_their_blocks",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    texts = [f"n{doc_id} {random_text('boilerplate', 50)}" for doc_id in range(2000)]
    assert (
        remove_duplicate_spans(make_documents_df(spark, texts))
        .where("text = concat('n', doc_id, ' ')")
        .count()
        == 1999
    )
    partition_sizes = [
        count
        for _, count in captured_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 2 and max(partition_sizes) < 1200


def test_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[4][1]
    repeated_text = random_text("twice")
    extra_rows = [
        (1006, random_text("other")),
        (1007, random_text("nameless")),
        (1008, long_text[900:]),
        (None, repeated_text),
        (3, repeated_text),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *extra_rows,
        (1009, random_text("other")),
        (1010, "la " * 20_000),
        (1011, "la " * 9000),
        (2, "la " * 13),
    ]
    assert sort_rows(
        dedup_by_parsing(spark, rows, SubstringDedupConfig())
    ) == sort_rows(dedup_by_brute_force(rows, 13))


def test_empty_table(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []
