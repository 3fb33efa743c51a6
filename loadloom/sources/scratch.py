"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that several steps read is written once as Parquet. Unlike a cache, the copy survives executor
loss, lets each reader prune columns, and has a known size when Spark chooses a join strategy.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull

from loadloom.session import run_concurrently
from loadloom.sources.buckets import write_buckets
from loadloom.sources.files import Location

# Maximum estimated in-memory size of a lookup table to broadcast.
LOOKUP_BYTES = 64 << 20
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="loadloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, parent: str | None = None) -> str:
    """Return a unique path under `parent`, falling back to the current scratch scope, then the shared directory."""
    return f"{parent or _scope.get() or _get_shared_folder(spark)}/loadloom-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the requested output directory, or a new scratch path if none was given."""
    return str(requested).rstrip("/") if requested else new_scratch_path(spark)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it, with any remaining contents, on exit."""
    scratch_dir = new_scratch_path(spark, parent)
    try:
        yield scratch_dir
    finally:
        Location(spark, scratch_dir).remove()


@contextmanager
def scratch_scope(spark: SparkSession, parent: str | None = None) -> Iterator[None]:
    """Store scratch tables created in this context in a dedicated directory, and delete it on exit."""
    with scratch_folder(spark, parent) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for temporary files that delta-encodes timestamps, IDs and positions."""
    delta_columns = (
        name for name, dtype in frame.dtypes if dtype in ("bigint", "timestamp")
    )
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.writer.version": "v2",
    }
    return frame.write.options(
        **options,
        **{f"parquet.enable.dictionary#{name}": False for name in delta_columns},
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a scan of the result."""
    path = new_scratch_path(frame.sparkSession)
    scratch_writer(frame).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_bucketed(
    frame: DataFrame, keys: Sequence[str], tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize a DataFrame already partitioned by `keys` into `tasks` partitions, and return two scans of it.

    The first is a regular scan, split by size. The second is bucketed, with one task per bucket, so grouping by
    `keys` or repartitioning by them into the same number of partitions needs no shuffle.
    """
    spark = frame.sparkSession
    path = new_scratch_path(frame.sparkSession)
    bucketed_df = write_buckets(spark, scratch_writer(frame), path, keys, tasks)
    return spark.read.schema(frame.schema).parquet(path), bucketed_df


def materialize_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize a DataFrame and collect global aggregates during the write. They are None if there are no rows."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(aggregates))]
    materialized_df = materialize(
        frame.observe(
            observation, *(agg.alias(name) for agg, name in zip(aggregates, names))
        )
    )
    return materialized_df, list(map(observation.get.get, names))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize the small side of a join for broadcasting, to avoid shuffling the large side.

    It gets a broadcast hint only if its estimated size is at most `LOOKUP_BYTES` and the session allows broadcasts.
    Otherwise a merge hint prevents broadcasting either side, regardless of Spark's size estimate for the other.
    """
    strings = [F.col(name) for name, dtype in frame.dtypes if dtype == "string"]
    strings += [
        to_json(name)
        for name, dtype in frame.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(col)) for col in strings),
        lit(32 + 8 * len(frame.columns)),
    )
    lookup_df, [total_bytes] = materialize_with_metrics(frame, F.sum(row_bytes))
    broadcast_enabled = not frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return lookup_df.hint(
        "broadcast"
        if broadcast_enabled and (total_bytes or 0) <= LOOKUP_BYTES
        else "merge"
    )
