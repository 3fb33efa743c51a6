"""Corpus pipeline: filter by quality, remove exact and near duplicates, decontaminate, and tokenize.

Each stage consumes the output of the previous one. The filtering stages return the remaining rows with all
columns unchanged, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from loadloom.llm.bpe import encode_documents
from loadloom.llm.decontamination import MatchTolerance, find_contaminated_passages
from loadloom.llm.exact_dedup import Deduplicator
from loadloom.llm.jaccard import cluster_near_duplicates
from loadloom.llm.queries import ENCODING_TOKENIZER, score_document_quality, read_table
from loadloom.llm.tables import exclude_documents
from loadloom.llm.vocabulary import get_tokenizer_path
from loadloom.sources.files import Location
from loadloom.sources.scratch import (
    resolve_output_folder,
    scratch_folder,
    scratch_scope,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words.

    Rows that share an id are all dropped if any of them is rejected. Rows with a null id are kept.
    """
    return exclude_documents(
        docs,
        score_document_quality(docs, read_table(spark, sf_dir, "labels")).where(
            "NOT keep"
        ),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty. Fully duplicated rows and rows with a null id are deduplicated too.
    """
    return Deduplicator.over(docs).catch_up().kept_rows()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return exclude_documents(
        docs,
        cluster_near_duplicates(docs, count_links=False).where(
            "doc_id != component_id"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, ignoring matches short enough to be coincidental.

    Rows with no text or a null id are kept. Rows that share an id are all dropped if any of them is contaminated.
    """
    passages = find_contaminated_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs, passages.where(passages.n_bytes >= MatchTolerance.min_bytes)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id` and token `ids` for each row. Null or empty text produces no tokens."""
    return encode_documents(docs, get_tokenizer_path(ENCODING_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to a directory named after the stage.

    Output is moved into place only once it is complete, and stages with existing output are skipped. Rerunning
    therefore resumes an interrupted run, and different input requires a different `output_dir`.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = Location(spark, f"{output_root}/{name}")
        if not stage_output.exists():
            with scratch_scope(spark), scratch_folder(
                spark, f"{output_root}/_pending"
            ) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
                Location(spark, staging_dir).move_to(stage_output)
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
