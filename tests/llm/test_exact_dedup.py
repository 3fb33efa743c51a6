import hashlib
import re

import pytest

from loadloom.llm.exact_dedup import Deduplicator
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text

ROWS = [
    (5, "a b"),
    (3, "ab"),
    (9, "a\tb\n"),
    (7, " a b"),
    (2, "A b"),
    (4, "a b"),
    (None, " a b"),
    (6, "😀 "),
    (8, "😀  "),
    *((doc_id, random_text(doc_id % 40)) for doc_id in range(100, 200)),
    *EDGE_CASE_ROWS,
]


def content(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected_decisions(rows):
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups.setdefault(content(text), []).append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def collect_decisions(deduplicator):
    return sort_rows(deduplicator.catch_up().decisions().drop("locator").collect())


@pytest.mark.parametrize("key_bytes", [32, 1])
def test_duplicate_groups_are_exact_despite_key_collisions(spark, key_bytes):
    docs_df = make_documents_df(spark, ROWS)
    deduplicator = Deduplicator.over(docs_df, key_bytes=key_bytes)
    assert collect_decisions(deduplicator) == expected_decisions(ROWS)
    deduplicated_df = deduplicator.kept_rows()
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected_decisions(ROWS) if row[3]
    )


@pytest.mark.parametrize("key_bytes", [32, 0])
def test_state_persists_across_stream_restarts(spark, tmp_path, key_bytes, monkeypatch):
    monkeypatch.setattr("loadloom.llm.exact_dedup._FILES_AT_ONCE", 2)
    batches = [
        [(1, "one two")],
        [(2, "three")],
        [(3, "one  two"), (0, "onetwo"), (4, "three")],
    ]
    for i, batch in enumerate(batches):
        make_documents_df(spark, batch).write.mode("append").parquet(
            f"{tmp_path}/in box"
        )
        restarted = Deduplicator(
            spark, f"{tmp_path}/in box", f"{tmp_path}/memory", key_bytes
        )
        assert collect_decisions(restarted) == expected_decisions(
            sum(batches[: i + 1], [])
        )


def test_uses_rocksdb_state_store_and_hashes_each_text_once(spark, tmp_path):
    make_documents_df(spark, ["a", "a", "b"]).write.parquet(f"{tmp_path}/inbox")
    query = Deduplicator(spark, f"{tmp_path}/inbox").start()
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 3
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_only_plain_scans_are_streamed_directly_from_source(spark, tmp_path):
    make_documents_df(spark, ["a", "a", "b"]).write.parquet(f"{tmp_path}/inbox")
    source_df = spark.read.parquet(f"{tmp_path}/inbox")
    assert Deduplicator.over(source_df).source.endswith("/inbox")
    assert collect_decisions(
        Deduplicator.over(source_df.where("doc_id > 0"))
    ) == expected_decisions([(1, "a"), (2, "b")])


def test_empty_table(spark):
    deduplicator = Deduplicator.over(make_documents_df(spark, []))
    assert collect_decisions(deduplicator) == deduplicator.kept_rows().collect() == []
