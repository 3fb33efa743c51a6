"""SparkSession creation, default configuration and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # A lookup too large to broadcast is shuffled by series or station. These settings make Spark split
    # skewed partitions, even when the next step could have reused the join's partitioning.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prefer a shuffled hash join to a sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Meter and station data compress to a few bytes per row, so even a small file can be too large to
    # broadcast and is worth splitting.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # For the same reason, the default partition sizes (128 MB scan, 64 MB shuffle) hold too many rows for a task.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Streaming tables have a directory per period. Listing a few dozen on the driver is faster than starting a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Codegen stage IDs vary between runs of an adaptive plan. Omitting the ID from the class name
    # lets a repeated plan, such as that of each micro-batch, reuse its compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # One feature build compiles more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to a session without overriding explicitly set values."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("loadloom").config(
        map={**STARTUP_DEFAULTS, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
