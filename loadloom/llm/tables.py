"""DataFrame utilities shared by several operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from loadloom.session import apply_runtime_defaults
from loadloom.sources.scratch import new_scratch_path

# Word delimiters: space and the control characters from tab through carriage return.
WHITE_SPACE = " \t\n\v\f\r"
BROADCAST_BYTES = 32 << 20
_BYTES_PER_HASHED_ROW = 48
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_clean_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD.

    Also caps the session's Arrow batch size, unless the user has already configured it. Tasks process only a few
    megabytes at a time, and both Spark and the task would hold a larger batch in off-heap memory.
    """
    conf = docs.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, "4m"))
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Deduplicate to one boolean `label` per `doc_id`. Nulls are dropped, and conflicting labels resolve to true."""
    non_null_df = labels.select(
        col("doc_id").cast("long"), col(column).cast("boolean").alias("label")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark config defaults, without overriding values the user has set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    spark = apply_runtime_defaults(df.sparkSession)
    path = new_scratch_path(spark)
    with session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and add a broadcast hint if its size is at most `BROADCAST_BYTES`.

    Larger DataFrames fall back to a shuffle join, where Spark splits skewed partitions.
    """
    stored_df = store(df)
    size_bytes = stored_df.agg(
        F.sum(octet_length(struct("*").cast("string")) + _BYTES_PER_HASHED_ROW)
    ).first()[0]
    return broadcast(stored_df) if (size_bytes or 0) <= BROADCAST_BYTES else stored_df


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_df` on `doc_id`, preserving column order. Rows with null IDs are kept."""
    excluded_ids = broadcast_if_small(excluded_df.select("doc_id").dropna())
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def sample_by_hash(
    rows: DataFrame, key: str, budget: int, weight: Column | int = 1
) -> pa.Table:
    """Sample rows by a hash of `key`, up to a total weight of `budget`. The sample does not depend on partitioning.

    Rows that weigh more than an eighth of the budget are never sampled.
    """
    hash_range = 1 << 52
    eligible_df = rows.withColumns(
        {
            "_weight": lit(weight).cast("long"),
            "_draw": pmod(xxhash64(key), lit(hash_range)),
        }
    )
    eligible_df = eligible_df.where(col("_weight") <= max(budget // 8, 1))
    total_weight = eligible_df.agg(F.sum("_weight")).first()[0] or 1
    sample = (
        eligible_df.where(col("_draw") < hash_range * budget / total_weight)
        .distinct()
        .toArrow()
        .sort_by("_draw")
    )
    return sample.filter(
        pc.less_equal(pc.cumulative_sum(sample["_weight"]), budget)
    ).select(rows.columns)


def find_count_threshold(
    df: DataFrame, column: str, budget: int, weight: Column | int = 1
) -> int:
    """Return the smallest power of two such that rows with at least that count have a total weight within `budget`.

    Counts must be positive. Unlike a sort with a limit, this avoids shuffling up to `budget` rows from every partition
    into a single one.
    """
    histogram = (
        df.groupBy(length(F.bin(column)).alias("bits"))
        .agg(F.sum(lit(weight)))
        .collect()
    )
    for bits, bin_weight in sorted(histogram, reverse=True):
        budget -= bin_weight
        if budget < 0:
            return 1 << bits
    return 1
