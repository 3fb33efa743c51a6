"""Data quality reports on the raw weather and load feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    unix_micros,
    xxhash64,
)

from loadloom.functions.timestamps import utc_date
from loadloom.operators.quantiles import approx_quantiles
from loadloom.operators.versions import summarize_duplicate_keys
from loadloom.plans.current import LOAD_KEY, READING_KEY
from loadloom.sources.inputs import Inputs

DELAY_PERMILLES = (500, 900, 990, 999)
# An HLL sketch with 2**14 buckets has a standard error of 0.8%, and is nearly exact at low cardinality.
_SKETCH_BITS = 14


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys that would cause a join to fan out.

    `conflicting` distinguishes corrections that change a value from harmless redeliveries.
    """
    inputs = Inputs(spark, data_dir)
    weather_duplicates_df = summarize_duplicate_keys(
        inputs["weather_obs"], READING_KEY, "obs_id", inputs.settings.measures
    )
    load_duplicates_df = summarize_duplicate_keys(
        inputs["load_history"], LOAD_KEY, "load_id", ["load_mw"]
    )
    report_cols = ("date_utc", "n_rows", "n_versions", "winning_id", "conflicting")
    return weather_duplicates_df.selectExpr(
        "'weather' AS feed", "numer_sta AS entity", *report_cols
    ).unionByName(
        load_duplicates_df.selectExpr(
            "'load' AS feed", "series AS entity", *report_cols
        )
    )


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reporting stations per region and month, with subtotals, to detect declining coverage.

    The reports are scanned once. Subtotals are computed by merging the HLL sketches of the finest grain.
    """
    reports_df = Inputs(spark, data_dir)["weather_obs"].where(
        col("nom_reg").isNotNull()
    )
    sketches_df = reports_df.groupBy(
        trunc(utc_date("date_utc"), "month").alias("month"), "nom_reg"
    ).agg(
        count("*").alias("reports"),
        hll_sketch_agg(xxhash64("numer_sta"), _SKETCH_BITS).alias("sketch"),
    )
    grain = lit(["region_month", "region", "month", "all"])[grouping_id().cast("int")]
    return (
        sketches_df.cube("nom_reg", "month")
        .agg(
            grain.alias("grain"),
            F.sum("reports").alias("n_reports"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_stations"),
        )
        .selectExpr(
            "grain",
            "coalesce(nom_reg, 'ALL') AS nom_reg",
            "coalesce(left(string(month), 7), 'ALL') AS year_month",
            "n_reports",
            "n_stations",
        )
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per feed and month, to decide how long a build should wait for late data.

    Corrections count as separate reports; redeliveries are deduplicated.
    """
    inputs = Inputs(spark, data_dir)
    timestamp_cols = ("date_utc", "received_at")
    reports_df = (
        inputs["weather_obs"]
        .selectExpr("obs_id AS id", *timestamp_cols)
        .distinct()
        .withColumn("feed", lit("weather"))
    ).unionByName(
        inputs["load_history"]
        .selectExpr("load_id AS id", *timestamp_cols)
        .distinct()
        .withColumn("feed", lit("load"))
    )
    delays_df = reports_df.select(
        "feed",
        trunc(utc_date("date_utc"), "month").alias("month_start"),
        ((unix_micros("received_at") - unix_micros("date_utc")) / 60e6).alias(
            "minutes"
        ),
    )
    quantiles_df = approx_quantiles(
        delays_df,
        ["month_start", "feed"],
        "minutes",
        DELAY_PERMILLES,
        1000,
        accuracy=10_000,
    )
    return quantiles_df.selectExpr(
        "feed",
        "month_start",
        "level AS permille",
        "n AS n_reports",
        "quantile AS delay_min",
    )
