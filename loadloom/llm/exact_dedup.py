"""Exact deduplication of a growing folder of Parquet files, using a stateful streaming query.

State is keyed by digest, stored in RocksDB and never expires, so duplicates are detected however late they arrive.
It stores no text, only the id of the retained row and locators (file path and row index), which are used to fetch
and compare the contents when a digest recurs. Only built-in Spark functions are used (no UDFs).
"""

import math
import posixpath
import re
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadloom.llm.tables import WHITE_SPACE, broadcast_if_small, session_defaults
from loadloom.session import apply_runtime_defaults
from loadloom.sources.scratch import (
    resolve_output_folder,
    new_scratch_path,
    scratch_scope,
)
from loadloom.sources.table import Table

_FILES_AT_ONCE = 10_000
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "64",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def _normalize_and_rank(docs: DataFrame) -> DataFrame:
    """Return each row's `locator`, whitespace-free `content` and a `rank` that is lowest for the row to keep."""
    content = text = coalesce(col("text").cast("string"), lit(""))
    for character in WHITE_SPACE:
        content = replace(content, lit(character))
    metadata = col("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")
    rank = struct(
        (-length(text)).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        locator,
    )
    return docs.select(locator, rank.alias("rank"), content.alias("content"))


def _duplicate_group_aggs() -> list[Column]:
    return [F.min("rank").alias("keeper"), count("*").alias("group_size")]


class Deduplicator:
    """Incrementally deduplicate the Parquet files at `source`, storing state in `folder`. Files must be immutable.

    Texts are duplicates if they are identical after removing `WHITE_SPACE`, with null treated as empty. Each group
    keeps the row with the most code points, breaking ties by smallest id (nulls last). Identical rows are all
    counted, and the first by file and row index is kept. On restart, the stream reads only new files and files
    containing the first row of a recurring digest. Other columns are ignored, regardless of their names.

    Args:
        key_bytes: Number of SHA-256 digest bytes used as the state key. Results are exact for any length, since
            hash collisions are resolved by comparing contents.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        key_bytes: int = 32,
    ):
        self.spark = apply_runtime_defaults(spark)
        self.source = source
        self.folder = resolve_output_folder(spark, folder)
        self.key_bytes = key_bytes
        self._rows = Table(spark, f"{self.folder}/rows")
        self._groups = Table(spark, f"{self.folder}/groups", ["digest"])

    @classmethod
    def over(cls, docs: DataFrame, **options) -> "Deduplicator":
        """Create a deduplicator over a plain Parquet scan's files. Other DataFrames are staged in the shared folder."""
        spark = docs.sparkSession
        files = sorted(docs.inputFiles())
        is_scan = docs._jdf.queryExecution().analyzed().children().isEmpty()
        if is_scan and files and all(name.endswith(".parquet") for name in files):
            source = unquote(
                posixpath.dirname(files[0]) if len(files) > 1 else files[0]
            )
            source_df = spark.read.parquet(source)
            if (
                sorted(source_df.inputFiles()) == files
                and source_df.schema == docs.schema
            ):
                return cls(spark, source, **options)
        source = new_scratch_path(spark)
        docs.write.parquet(source)
        return cls(spark, source, **options)

    def start(self, batch_bytes: int = 256 << 30, **trigger) -> StreamingQuery:
        """Start the stream with at most `batch_bytes` of files per micro-batch. Defaults to `availableNow`."""
        reader = self.spark.readStream.schema(self._schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        folder, name = posixpath.split(self.source.rstrip("/"))
        # A glob lets the source be a single file. Both branches reuse one shuffle, so texts are hashed only once.
        rows = self._fingerprints(
            reader.parquet(posixpath.join(folder, f"{{{name}}}"))
        ).repartition("locator")
        by_digest = rows.withColumn("arrived", current_timestamp()).groupBy(
            self._key(col("text_sha256"))
        )
        state = by_digest.agg(
            *_duplicate_group_aggs(),
            F.min(struct("arrived", "locator"))["locator"].alias("witness"),
        )
        changes = rows.unionByName(
            state.where("group_size > 1"), allowMissingColumns=True
        )
        writer = changes.writeStream.outputMode("update").foreachBatch(self._record)
        # A one-off catch-up run does not need to keep state stores loaded after each commit.
        unload_config = (
            {} if trigger else {f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true"}
        )
        with session_defaults(self.spark, _STATE_STORE_CONFIG | unload_config):
            return writer.trigger(**trigger or {"availableNow": True}).start(
                checkpointLocation=f"{self.folder}/state"
            )

    def catch_up(self) -> "Deduplicator":
        """Process all currently available files, then stop."""
        self.start().awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `locator` for every processed row."""
        rows = self._rows.read().withColumn("digest", self._key(col("text_sha256")))
        groups = self._groups.read()
        joined = rows.join(broadcast_if_small(groups), "digest", "left")
        if not groups.where("collided").isEmpty():
            id_columns = {
                "doc_id": col("rank.doc_id"),
                "text_sha256": sha2("content", 256),
            }
            collided = self._fetch(joined.where("collided")).withColumns(id_columns)
            regrouped = collided.join(
                broadcast_if_small(
                    collided.groupBy("content").agg(*_duplicate_group_aggs())
                ),
                "content",
            )
            joined = joined.where("collided IS NOT TRUE").unionByName(
                regrouped, allowMissingColumns=True
            )
        is_unique = isnull("group_size")
        return joined.select(
            "doc_id",
            when(is_unique, col("doc_id"))
            .otherwise(col("keeper.doc_id"))
            .alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (is_unique | (col("locator") == col("keeper.locator"))).alias("kept"),
            "text_sha256",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the duplicates found so far."""
        docs = self.spark.read.parquet(self.source)
        duplicates = broadcast_if_small(
            self.decisions().where("NOT kept").select("locator")
        )
        metadata = docs.metadataColumn("_metadata")
        locator = duplicates["locator"]
        return docs.join(
            duplicates,
            (metadata["file_path"] == locator["file"])
            & (metadata["row_index"] == locator["row"]),
            "anti",
        )

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self.source).select("doc_id", "text").schema

    def _key(self, sha256: Column) -> Column:
        return unhex(substring(sha256, 1, 2 * self.key_bytes)).alias("digest")

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        return (
            _normalize_and_rank(docs)
            .withColumn("text_sha256", sha2("content", 256))
            .drop("content")
        )

    def _fetch(self, rows: DataFrame) -> DataFrame:
        """Fetch the contents at the rows' locators, reading only the referenced files, about `_FILES_AT_ONCE` at once."""
        locators = broadcast_if_small(rows.select("locator"))
        path = new_scratch_path(self.spark)
        files = locators.select("locator.file").distinct()
        n_buckets = max(math.ceil(files.count() / _FILES_AT_ONCE), 1)
        for bucket in range(n_buckets):
            bucket_files = files.where(
                pmod(xxhash64("file"), lit(n_buckets)) == bucket
            ).collect()
            escaped_paths = (
                re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(row.file))
                for row in bucket_files
            )
            contents = _normalize_and_rank(
                self.spark.read.schema(self._schema).parquet(*escaped_paths)
            )
            contents.join(locators, "locator", "semi").write.mode("append").parquet(
                path
            )
        return self.spark.read.schema(contents.schema).parquet(path)

    def _record(self, changes: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows and duplicate groups, flagging hash collisions against each digest's first row."""
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark)
            changes.write.parquet(path)
            changes = self.spark.read.schema(changes.schema).parquet(path)
            rows = changes.where("digest IS NULL").select(
                "locator", "rank.doc_id", "text_sha256"
            )
            groups = changes.where("digest IS NOT NULL").select(
                "digest", "keeper", "group_size", "witness"
            )
            members = rows.select("locator", self._key(col("text_sha256"))).join(
                groups, "digest", "semi"
            )
            fetched = self._fetch(
                members.select("locator").union(groups.select("witness"))
            )
            # Identical contents are deduplicated map-side, so a heavily duplicated text does not skew the shuffle.
            variants = (
                fetched.select("content")
                .distinct()
                .groupBy(self._key(sha2("content", 256)))
            )
            verified = groups.join(
                variants.agg((count("*") > 1).alias("collided")), "digest"
            )
            self._groups.append(verified.drop("witness"), batch_id)
            self._rows.append(rows, batch_id)
