"""Streaming jobs that incrementally update tables from metered loads and delivered load files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    raise_error,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields
from loadloom.operators.baseline import build_seasonal_profile
from loadloom.operators.relational import split_by_time
from loadloom.operators.versions import get_latest_records
from loadloom.plans.current import LOAD_KEY, known_loads
from loadloom.plans.ingest.load_files import extract_load_revisions
from loadloom.session import run_concurrently
from loadloom.sources.inputs import Inputs
from loadloom.sources.load_files import classify_lines, get_rejected_records
from loadloom.sources.scratch import materialize
from loadloom.sources.table import Table
from loadloom.sources.text_files import locate_lines, number_lines
from loadloom.streaming.job import BATCH_BYTES, CurrentRecords, StreamJob, near

ALERTS_AFTER = datetime(2020, 12, 31, 22, 30, tzinfo=UTC)
ALERT_THRESHOLD_RATIO = 0.25
_ALERT_TOLERANCE_MW = 1e-6


class SeasonalProfile(StreamJob):
    """Maintains the seasonal profile. Changed slots are recomputed from the current loads to avoid drift."""

    source = "load_history"

    def __init__(self, inputs: Inputs, folder: str | None = None):
        super().__init__(inputs, folder)
        # Partition by ISO week to co-locate each slot's loads across all years.
        iso_week = calendar_fields("date_utc")["iso_week"]
        self.loads = CurrentRecords(self, "loads", LOAD_KEY, "load_id", period=iso_week)
        self.profile = self.table(
            "profile", key=["series", *SLOT_COLUMNS], gather_by=["series", "iso_week"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self.loads.upsert(
            batch_df.select(*LOAD_KEY, "load_id", "load_mw"), batch_id
        )
        slot_stats_df = (
            self.loads.around(changes_df)
            .join(
                changes_df.select("period", "series").distinct(),
                ["period", "series"],
                "left_semi",
            )
            .withColumns(calendar_fields("date_utc"))
            .groupBy("period", *self.profile.key)
            .agg(
                count("load_mw").alias("n_loads"),
                avg("load_mw").alias("baseline"),
                F.max("batch").alias("batch"),
            )
        )
        self.profile.append(
            slot_stats_df.where(col("batch") == batch_id).drop("batch", "period"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.profile.read().where(col("n_loads") > 0)


class LoadAlerts(StreamJob):
    """Flags loads after a cutoff that deviate from a fixed baseline built from the loads up to that cutoff.

    A corrected load is written to the alerts table even if it is within the threshold, with a null `direction`.
    """

    source = "load_history"

    def __init__(
        self, inputs: Inputs, folder: str | None = None, after: datetime = ALERTS_AFTER
    ):
        super().__init__(inputs, folder)
        self.after = after
        self.loads = CurrentRecords(self, "loads", LOAD_KEY, "load_id")
        self.alerts = self.table("alerts", key=LOAD_KEY)
        # Persist the baseline alongside the alerts so that a restarted job compares against the same one.
        self.baseline = Table(
            self.spark,
            f"{self.folder}/baseline",
            split_by="iso_week",
            sort_by=["series"],
        )
        if not self.baseline.exists():
            history_df, _ = split_by_time(known_loads(inputs), "date_utc", after)
            self.baseline.overwrite(
                build_seasonal_profile(history_df, ["series"], "load_mw")
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _, recent_df = split_by_time(
            batch_df.select(*LOAD_KEY, "load_id", "load_mw"), "date_utc", self.after
        )
        changes_df = self.loads.upsert(recent_df, batch_id, remember=["load_id"])
        deviation = col("load_mw") - col("baseline")
        exceeds_threshold = (
            F.abs(deviation)
            > ALERT_THRESHOLD_RATIO * F.abs("baseline") + _ALERT_TOLERANCE_MW
        )
        with_slots_df = changes_df.withColumns(calendar_fields("date_utc"))
        alert_updates_df = (
            with_slots_df.join(
                near(self.baseline.read(), with_slots_df, "iso_week", "series"),
                [*SLOT_COLUMNS, "series"],
            )
            .where(exceeds_threshold | col("previous_load_id").isNotNull())
            .withColumn(
                "direction",
                when(exceeds_threshold, when(deviation > 0, "high").otherwise("low")),
            )
            .select("series", "date_utc", "load_id", "load_mw", "baseline", "direction")
        )
        self.alerts.append(alert_updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().where(col("direction").isNotNull())


class LoadFileIngest(StreamJob):
    """Maintains the latest delivered load per series and timestamp. Each batch must contain the lines of whole files."""

    source = "load_files"

    def __init__(self, inputs: Inputs, folder: str | None = None):
        super().__init__(inputs, folder)
        self.loads = self.table("delivered_loads", key=LOAD_KEY, sort_by=["date_utc"])
        self.quarantine = self.table("quarantine")
        self.files = self.table("files")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        file_ids_df = batch_df.select("file_id").distinct()
        new_file_ids_df = (
            file_ids_df.join(self.files.read(), "file_id", "left_anti")
            if self.files.exists()
            else file_ids_df
        )
        classified_df = classify_lines(
            self.files.append(new_file_ids_df, batch_id).join(batch_df, "file_id")
        )
        revisions_df = get_latest_records(
            extract_load_revisions(classified_df).withColumn(
                "file_id", col("revision.file_id")
            ),
            [*LOAD_KEY, "file_id"],
            "revision",
        ).select(*LOAD_KEY, "load_mw", "revision", lit(1).alias("n_files"))
        if self.loads.exists():
            revisions_df = materialize(revisions_df)
            revisions_df = revisions_df.unionByName(self._stored_rivals(revisions_df))
        merged_df = revisions_df.groupBy(*LOAD_KEY).agg(
            max_by("load_mw", "revision").alias("load_mw"),
            F.max("revision").alias("revision"),
            F.sum("n_files").alias("n_files"),
        )
        run_concurrently(
            self.spark,
            lambda: self.loads.append(merged_df, batch_id),
            lambda: self.quarantine.append(
                get_rejected_records(classified_df), batch_id
            ),
        )

    def _stored_rivals(self, revisions_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys match the incoming revisions, scanning only the revisions' time range."""
        time_range = revisions_df.agg(
            unix_micros(F.min("date_utc")), unix_micros(F.max("date_utc"))
        ).first()
        in_range = col("date_utc").between(
            *(timestamp_micros(lit(bound)) for bound in time_range)
        )
        return (
            self.loads.read().where(in_range).join(revisions_df, LOAD_KEY, "left_semi")
        )

    def watch_csv(self, input_dir: str, **trigger) -> StreamingQuery:
        """Stream CSV files from a directory. File names must start with their `file_id`, such as `1042-march.csv`."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        stream_df = reader.text(input_dir, lineSep="\n", pathGlobFilter="*.csv")

        def prepare_lines(batch_df: DataFrame) -> DataFrame:
            parsed_id = regexp_extract("path", r"/(\d+)[^/]*$", 1).try_cast("bigint")
            file_id = coalesce(
                parsed_id,
                raise_error(concat(lit("no file id in the name of "), "path")),
            )
            return materialize(
                number_lines(batch_df).withColumn("file_id", file_id).drop("path")
            )

        return self.start(locate_lines(stream_df), prepare_lines, **trigger)

    def result(self) -> DataFrame:
        return self.loads.read().select(
            "series", "date_utc", "load_mw", "revision.file_id", "n_files"
        )


def stream_seasonal_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the loads into the seasonal profile, retracting superseded and withdrawn values."""
    inputs = Inputs(spark, data_dir)
    return SeasonalProfile(inputs, output_dir).replay(
        inputs["load_history"], unix_seconds("received_at")
    )


def stream_load_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream recent loads and alert on those more than 25% off their baseline; corrections can retract alerts."""
    job = LoadAlerts(Inputs(spark, data_dir), output_dir)
    _, recent_df = split_by_time(job.inputs["load_history"], "date_utc", job.after)
    return job.replay(recent_df, unix_seconds("received_at"))


def stream_load_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream wide-format load files into one long-format table, keeping the latest file's value for each key."""
    inputs = Inputs(spark, data_dir)
    return LoadFileIngest(inputs, output_dir).replay(
        inputs["load_files"], col("file_id")
    )
