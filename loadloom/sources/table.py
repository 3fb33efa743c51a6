"""Result tables stored as plain Parquet directories.

    models/run=1/batch=0    a full snapshot that supersedes run=0
    models/run=1/batch=1    the rows changed by a later job or micro-batch

Each write goes to a staging directory that is renamed on completion, so an interrupted job leaves the previous result
intact. External tools can read the latest run and take each key's rows from its latest batch. Older runs may be deleted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from loadloom.functions.names import folder_label, matches_folder_label
from loadloom.operators.versions import get_latest_version_rows, get_latest_records
from loadloom.sources.buckets import scan_buckets, write_buckets
from loadloom.sources.files import Location
from loadloom.sources.gate import ExpectationValidator
from loadloom.sources.scratch import scratch_folder

_FOLDER_COLUMN = "_folder"
# Metadata file that stores the bucket count of a bucketed batch.
_BUCKETS = "_buckets"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}


class Table:
    """A versioned Parquet table that supports one writer at a time. All batches of a run have the same columns.

    Args:
        key: Upsert key on which a batch's rows replace earlier ones. Without a key, the table is append-only.
        grouped: Whether a key identifies a group of rows, such as a whole series, that is replaced as a unit.
        split_by: Partition column; filters on it benefit from partition pruning. Must be a string or an integer.
            An integer column is read back as the last column, with type bigint.
        sort_by: Columns to sort each file by, which enables data skipping for filters on them.
        gather_by: A subset of the key, with few rows per value, to repartition by when merging batches. These rows
            compress well together, and downstream operations on these columns need no further shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        grouped: bool = False,
        split_by: str | None = None,
        sort_by: Sequence[str] = (),
        gather_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.key = list(key)
        self.grouped = grouped
        self.split_by = split_by
        self.sort_by = list(sort_by)
        self.gather_by = list(gather_by)
        # Schema inference triggers a Spark job, so cache the schema of each run.
        self._schemas: dict[int, StructType] = {}

    def runs(self) -> list[int]:
        return self._numbers(self.path, "run")

    def batches(self) -> list[int]:
        """Return the batch IDs of the latest run."""
        return [
            batch_id
            for run_id in self.runs()[-1:]
            for batch_id in self._numbers(f"{self.path}/run={run_id}", "batch")
        ]

    def exists(self) -> bool:
        return bool(self.runs())

    def read(self, with_batch: bool = False) -> DataFrame:
        """Return the current rows, optionally with the `batch` column. Later writes do not affect this snapshot."""
        if not (run_ids := self.runs()):
            raise FileNotFoundError(f"no finished write in {self.path}")
        first_batch, *later_batches = self._numbers(
            f"{self.path}/run={run_ids[-1]}", "batch"
        )
        df = self._scan(run_ids[-1], None if later_batches else first_batch)
        if later_batches and self.grouped:
            df = get_latest_version_rows(df, self.key, "batch", first_batch)
        elif later_batches and self.key:
            df = get_latest_records(
                df.repartition(*self.gather_by) if self.gather_by else df,
                self.key,
                "batch",
            )
        return df if with_batch else df.drop("batch")

    def read_all(self) -> DataFrame:
        """Return the rows of every `batch` in the latest run, including superseded rows."""
        return self._scan(self.runs()[-1], None)

    def read_bucketed(self) -> tuple[DataFrame, int]:
        """Return the current rows and their bucket count, which is 0 unless the run is a single bucketed batch."""
        df, (first_batch, *later_batches) = self.read(), self.batches()
        folder = f"{self.path}/run={self.runs()[-1]}/batch={first_batch}"
        bucket_count_file = Location(self.spark, folder) / _BUCKETS
        if later_batches or not bucket_count_file.exists():
            return df, 0
        buckets = int(bucket_count_file.read_text())
        return scan_buckets(self.spark, df.schema, folder, self.key, buckets), buckets

    def overwrite(
        self,
        df: DataFrame,
        batch_id: int = 0,
        gate: ExpectationValidator | None = None,
        gathered: bool = False,
        buckets: int = 0,
    ) -> DataFrame:
        """Write a full snapshot as a new run and return the stored rows. Nothing is committed if `gate` rejects them.

        Set `gathered` if the input is already partitioned by `split_by`, to write it without a shuffle.
        For an unpartitioned table, set `buckets` to the input's partition count to preserve its partitioning by key.
        """
        run_id = max(self.runs(), default=-1) + 1
        with scratch_folder(self.spark, f"{self.path}/_pending") as staging_dir:
            self._schemas[run_id] = self._write(
                df, f"{staging_dir}/batch={batch_id}", gate, gathered, buckets
            )
            if gate:
                gate.check()
            Location(self.spark, staging_dir).move_to(
                Location(self.spark, f"{self.path}/run={run_id}")
            )
        return self._scan(run_id, batch_id).drop("batch")

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch, by default with the next ID, and return its stored rows. An existing batch is left unchanged."""
        if not (run_ids := self.runs()):
            return self.overwrite(df, batch_id or 0)
        folder = f"{self.path}/run={run_ids[-1]}"
        batch_ids = self._numbers(folder, "batch")
        batch_id = batch_ids[-1] + 1 if batch_id is None else batch_id
        if batch_id > batch_ids[-1]:
            with scratch_folder(self.spark, f"{self.path}/_pending") as staging_dir:
                self._schemas.setdefault(run_ids[-1], self._write(df, staging_dir))
                Location(self.spark, staging_dir).move_to(
                    Location(self.spark, f"{folder}/batch={batch_id}")
                )
        elif batch_id not in batch_ids:
            raise ValueError(f"{self.path} is already past batch {batch_id}")
        return self._scan(run_ids[-1], batch_id).drop("batch")

    def _numbers(self, folder: str, partition_col: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in Location(self.spark, folder).names(f"{partition_col}=*")
        )

    def _write(
        self,
        df: DataFrame,
        folder: str,
        gate: ExpectationValidator | None = None,
        gathered: bool = False,
        buckets: int = 0,
    ) -> StructType:
        if "batch" in map(str.lower, df.columns):
            raise ValueError(
                f"{self.path}: a column named batch would be taken for that of the folders"
            )
        partition_cols = [self.split_by] if self.split_by else []
        if partition_cols and df.schema[self.split_by].dataType == StringType():
            # Integers can be used as partition values directly, but strings need a path-safe label.
            partition_cols = [self.split_by + _FOLDER_COLUMN]
            df = df.withColumn(partition_cols[0], folder_label(col(self.split_by)))
        # Rebalancing co-locates each partition's rows, but splits a skewed partition across several tasks.
        output_df = (
            df.hint("rebalance", *partition_cols)
            if partition_cols and not gathered
            else df
        )
        options = {}
        if gate:
            output_df = gate.watch(output_df)
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.sort_by)
            options = _SMALL_PAGE_OPTIONS
        if buckets and not partition_cols:
            write_buckets(
                self.spark,
                output_df.write.options(**options),
                folder,
                self.key,
                buckets,
            )
            if Location(self.spark, folder).names("*.parquet"):
                (Location(self.spark, folder) / _BUCKETS).create_text(str(buckets))
            else:
                # Empty buckets produce no files, so write an empty file to preserve the schema.
                df.limit(0).write.mode("append").parquet(folder)
        else:
            output_df.write.options(**options).partitionBy(*partition_cols).parquet(
                folder
            )
        if partition_cols and not Location(self.spark, folder).has_subfolder():
            # An empty partitioned write produces no files, so write an empty file to preserve the schema.
            df.drop(*partition_cols).limit(0).write.parquet(
                f"{folder}/{partition_cols[0]}=0"
            )
        return _with_partition_columns(
            df.drop(*partition_cols).schema, ["batch", *partition_cols]
        )

    def _scan(self, run_id: int, batch_id: int | None) -> DataFrame:
        run_dir = f"{self.path}/run={run_id}"
        if run_id not in self._schemas:
            inferred_schema = self.spark.read.parquet(run_dir).schema
            n_data_cols = inferred_schema.names.index("batch")
            self._schemas[run_id] = _with_partition_columns(
                inferred_schema[:n_data_cols], inferred_schema.names[n_data_cols:]
            )
        reader = self.spark.read.schema(self._schemas[run_id])
        columns = self._schemas[run_id].names
        df = reader.option("basePath", run_dir).parquet(
            run_dir if batch_id is None else f"{run_dir}/batch={batch_id}"
        )
        for name in (name for name in columns if name + _FOLDER_COLUMN in columns):
            # This predicate is always true, but lets Spark derive a partition filter from a filter on the string column.
            df = df.where(
                matches_folder_label(col(name + _FOLDER_COLUMN), col(name))
            ).drop(name + _FOLDER_COLUMN)
        return df


def _with_partition_columns(
    data_schema: StructType, partition_cols: Sequence[str]
) -> StructType:
    """Append the partition columns with explicit types, which Spark would otherwise infer from their values."""
    schema = data_schema.toNullable()
    for name in partition_cols:
        schema.add(name, "string" if name.endswith(_FOLDER_COLUMN) else "long")
    return schema
