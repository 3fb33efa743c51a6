import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loadloom.llm.queries import ENCODING_TOKENIZER
from loadloom.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text

CLEAN_DOCS = [(doc_id, random_text(doc_id, 40 + 10 * doc_id)) for doc_id in range(40)]
# Synthetic low-quality, duplicate and benchmark-contaminated documents. Each kind should be dropped by one stage.
JUNK_DOCS = [
    (doc_id, "### ".join(random_text(doc_id).split())) for doc_id in range(100, 115)
]
COPY = (200, CLEAN_DOCS[10][1])
NEAR_COPY = (300, f"{CLEAN_DOCS[20][1]} bako")
CONTAMINATED_DOC = (
    400,
    f"{random_text(400)} {random_text('item', 30)} {random_text(401)}",
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        *((doc_id, 1) for doc_id, _ in CLEAN_DOCS[::2]),
        *((doc_id, 0) for doc_id, _ in JUNK_DOCS[:10]),
    ]
    make_documents_df(
        spark, [*CLEAN_DOCS, *JUNK_DOCS, COPY, NEAR_COPY, CONTAMINATED_DOC]
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(0, random_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_docs_and_clean_docs_are_encoded(
    spark, tables, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, tables, tmp_path)
    input_df = spark.read.parquet(f"{tables}/documents.parquet")
    for (name, _), expected_dropped in zip(
        corpus_pipeline.STAGES, [JUNK_DOCS, [COPY], [NEAR_COPY], [CONTAMINATED_DOC]]
    ):
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.schema == input_df.schema
        assert (
            sort_rows(input_df.exceptAll(output_df).select("doc_id", "text").collect())
            == expected_dropped
        )
        input_df = output_df
    tokenizer = Tokenizer.from_file(get_tokenizer_path(ENCODING_TOKENIZER))
    assert dict(encoded_df.collect()) == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in CLEAN_DOCS
    }


def test_rerun_resumes_from_failed_stage(spark, tables, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(index):
        def drop_one_doc(_, docs_df, __):
            started_stages.append(index)
            return docs_df.where(
                "raise_error('stopped') IS NULL"
                if started_stages == [0, 1, 2]
                else f"doc_id != {index}"
            )

        return f"stage_{index}", drop_one_doc

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, range(4))))
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables, tmp_path)
    expected_df = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id > 3")
    assert sort_rows(
        corpus_pipeline.run(spark, tables, tmp_path).collect()
    ) == sort_rows(expected_df.collect())
    assert started_stages == [0, 1, 2, 2, 3]


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_classifier", [1006, 1006, None]),
        ("exact_dedup", [1002, 1006, None]),
        ("jaccard_join", [1000, 1001, 1002, 1006, 1006, None]),
        ("decontamination", [1000, 1001, 1002, 1006, 1006, None]),
        ("bpe_encoding", [1000, 1001, 1002, 1006, 1006, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_table(
    spark, tables, name, staying
):
    stage = dict(corpus_pipeline.STAGES)[name]
    ids = [
        row.doc_id
        for row in stage(
            spark,
            make_documents_df(spark, [*CLEAN_DOCS, *JUNK_DOCS, *EDGE_CASE_ROWS]),
            tables,
        ).collect()
    ]
    assert (
        sorted(
            (doc_id for doc_id in ids if doc_id in (1000, 1001, 1002, 1006, None)),
            key=str,
        )
        == staying
    )
    assert stage(spark, make_documents_df(spark, []), tables).collect() == []
