import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from loadloom.llm import __main__ as command_line
from loadloom.llm import queries, tables
from loadloom.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import collect_by_id
from tests.support import assert_same_rows, run_statement_arrow


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.jaccard_components,
        queries.deduplicated_passages,
    ],
)
def test_query_matches_reference_sql(spark, corpus, query):
    assert_same_rows(
        query(spark, corpus).toArrow(), run_statement_arrow(query.__name__, corpus)
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus
):
    items = queries.read_table(spark, corpus, "benchmark").collect()
    contamination_df = queries.benchmark_contamination(spark, corpus)
    assert {row.doc_id: row.item_ids for row in contamination_df.collect()} == {
        doc.doc_id: sorted(item.item_id for item in items if item.text in doc.text)
        for doc in queries.read_table(spark, corpus, "documents").collect()
    }


def test_token_counts_and_digests_match_tokenizers_library(spark, sample):
    counts = collect_by_id(queries.token_counts(spark, sample))
    digests = collect_by_id(queries.token_digests(spark, sample))
    counting_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    encoding_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.ENCODING_TOKENIZER)
    )
    for doc in queries.read_table(spark, sample, "documents").collect():
        n_tokens = len(counting_tokenizer.encode(doc.text))
        token_ids = encoding_tokenizer.encode(doc.text).ids
        decoded = encoding_tokenizer.decode(token_ids, skip_special_tokens=False)
        assert counts[doc.doc_id][1:] == (
            len(doc.text.encode()),
            n_tokens,
            n_tokens > 512,
        )
        assert digests[doc.doc_id][1:] == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(decoded),
        )


@pytest.mark.parametrize(
    "query", [queries.url_verdicts, queries.exact_duplicates, queries.chat_texts]
)
def test_relational_query_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, corpus, query, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    plans.append(query(spark, corpus)._jdf.queryExecution().toString())
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", "".join(plans)
    )


def test_job_runs_from_command_line(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "create_session", lambda master: spark)
    command_line.main(["chat_texts", f"--data={sample}", f"--output={tmp_path}/chats"])
    conv_ids_df = (
        queries.read_table(spark, sample, "conversations").select("conv_id").distinct()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chats").select("conv_id"), conv_ids_df
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.url_verdicts,
        queries.exact_duplicates,
        queries.jaccard_components,
        queries.quality_scores,
        queries.shared_beginnings,
        queries.deduplicated_passages,
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, corpus, query, setting, monkeypatch
):
    baseline = query(spark, corpus).toArrow()
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(query(spark, corpus), baseline)
