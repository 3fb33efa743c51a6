"""Ingest, audit and upsert load revision files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    size,
    struct,
    when,
    xxhash64,
)

from loadloom.functions.timestamps import strip_timezone
from loadloom.operators.skew import join_aggregate
from loadloom.operators.versions import get_records_to_upsert
from loadloom.plans.current import LOAD_KEY, current_loads
from loadloom.session import run_concurrently
from loadloom.sources.inputs import Inputs
from loadloom.sources.load_files import (
    get_valid_cells,
    classify_lines,
    is_bad_cell,
    is_missing_cell,
    get_rejected_records,
)
from loadloom.sources.scratch import materialize, resolve_output_folder
from loadloom.sources.table import Table

_REVISION_TYPE = "struct<file_id: bigint, line_no: int, column_no: int>"


def extract_load_revisions(classified_df: DataFrame) -> DataFrame:
    """Return the files' non-null loads. For the same series and timestamp, a higher `revision` is more recent."""
    loads_df = get_valid_cells(classified_df).where(col("load_mw").isNotNull())
    return loads_df.select(
        *LOAD_KEY,
        "load_mw",
        struct("file_id", "line_no", "column_no").alias("revision"),
    )


def ingest_wide_load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide load files with varying headers into one long table of series, UTC timestamp and load.

    Writes the loads to `delivered_loads`, and the invalid lines and cells to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir)
    classified_df = classify_lines(Inputs(spark, data_dir)["load_files"])
    wall_clock = strip_timezone("date_utc").alias("wall_clock")
    loads_df = get_valid_cells(classified_df).select(
        "file_id", "line_no", "column_no", "series", "date_utc", wall_clock, "load_mw"
    )
    stored_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/delivered_loads").overwrite(loads_df),
        lambda: Table(spark, f"{folder}/quarantine").overwrite(
            get_rejected_records(classified_df)
        ),
    )
    return stored_df


def audit_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's invalid lines and cells by reason, and identify the earlier file it duplicates, if any.

    Duplicates are detected with a 128-bit fingerprint aggregated from line hashes, so no task needs a whole file.
    """
    status = col("status")

    def count_cells(predicate) -> Column:
        return F.sum(
            when(status == "valid", size(F.filter("cells", predicate))).otherwise(0)
        )

    valid_timestamp = when(status == "valid", col("date_utc"))
    hash_aggs = (
        bit_xor(xxhash64(lit(salt), "line_no", "line_text")) for salt in range(2)
    )
    file_stats_df = materialize(
        classify_lines(Inputs(spark, data_dir)["load_files"])
        .groupBy("file_id")
        .agg(
            coalesce(F.max("n_series"), lit(0)).alias("n_series"),
            *(
                count_if(status == kind).alias(f"n_{kind}")
                for kind in ("blank", "wrong_width", "bad_date", "valid")
            ),
            count_cells(is_missing_cell).alias("n_missing_cells"),
            count_cells(is_bad_cell).alias("n_bad_cells"),
            F.min(valid_timestamp).alias("first_utc"),
            F.max(valid_timestamp).alias("last_utc"),
            array(count("*"), *hash_aggs).alias("fingerprint"),
        )
    )
    originals_df = file_stats_df.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    audit_df = join_aggregate(file_stats_df, originals_df, ["fingerprint"]).withColumn(
        "copy_of", nullif("original", "file_id")
    )
    return audit_df.drop("fingerprint", "original")


def initialize_load_table(table: Table, inputs: Inputs) -> None:
    """Initialize the upsert target table with the current metered loads."""
    table.overwrite(
        current_loads(inputs).selectExpr(
            *LOAD_KEY,
            "load_mw",
            f"CAST(NULL AS {_REVISION_TYPE}) AS revision",
            "load_mw AS previous_mw",
            "true AS metered",
        )
    )


def merge_load_files(
    table: Table, quarantine_table: Table, lines_df: DataFrame
) -> None:
    """Upsert the files' loads. Each row stores its revision, so the merge is idempotent and order-independent."""
    classified_df = classify_lines(lines_df)
    latest_df = get_records_to_upsert(
        extract_load_revisions(classified_df), table.read(), LOAD_KEY, "revision"
    )
    upserts_df = latest_df.selectExpr(
        "*", "replaces.previous_mw", "coalesce(replaces.metered, false) AS metered"
    )
    run_concurrently(
        table.spark,
        lambda: table.append(upserts_df.drop("replaces")),
        lambda: quarantine_table.append(get_rejected_records(classified_df)),
    )


def upsert_load_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert load revisions into the `loads` table, which is initialized from the load history on the first run.

    A missing cell never overwrites a stored value. The result compares each load to the metered one, `previous_mw`.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    table = Table(spark, f"{folder}/loads", key=LOAD_KEY)
    if not table.exists():
        initialize_load_table(table, inputs)
    merge_load_files(
        table,
        Table(spark, f"{folder}/quarantine", key=["file_id"], grouped=True),
        inputs["load_files"],
    )
    is_unchanged = col("load_mw").eqNullSafe(col("previous_mw"))
    outcome = (
        when(~col("metered"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return table.read().select(
        "series", "date_utc", "load_mw", "previous_mw", outcome.alias("outcome")
    )
