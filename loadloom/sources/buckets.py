"""Bucketed Parquet datasets, which can be grouped by their bucket keys without a shuffle.

Spark only supports bucketing for tables, so a directory is temporarily registered as an external table to open it.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from loadloom.sources.files import Location


def _open_table(
    spark: SparkSession, create_table: Callable[[str], object]
) -> DataFrame:
    table_name = f"loadloom_{uuid.uuid4().hex}"
    create_table(table_name)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Write to a new directory and return a scan with one task per bucket. Input should have `n_buckets` partitions."""
    bucketed_writer = writer.bucketBy(n_buckets, *keys)
    return _open_table(
        spark,
        lambda name: bucketed_writer.saveAsTable(
            name, "parquet", path=str(Location(spark, path))
        ),
    )


def scan_buckets(
    spark: SparkSession,
    schema: StructType,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a directory written by `write_buckets` with the same keys and bucket count."""
    table_ddl = f"({schema.toDDL()}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {n_buckets} BUCKETS"
    location = str(Location(spark, path))
    return _open_table(
        spark,
        lambda name: spark.sql(
            f"CREATE TABLE {name} {table_ddl} LOCATION {{at}}", at=location
        ),
    )
