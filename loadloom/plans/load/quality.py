"""Data quality jobs for missing and anomalous loads, which distort baselines and models."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields
from loadloom.functions.numeric import CONSTANT_SPREAD_THRESHOLD
from loadloom.functions.timestamps import DAY, HALF_HOUR, micros
from loadloom.operators.baseline import with_baseline
from loadloom.operators.quantiles import exact_median
from loadloom.operators.skew import KeyGroup, apply_per_key_group
from loadloom.operators.versions import get_latest_records
from loadloom.plans.current import LOAD_KEY, known_loads, get_load_records
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import materialize

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745


def _add_missing_timestamps(
    loads_df: DataFrame, key_group: KeyGroup, max_gap: timedelta
) -> DataFrame:
    """Insert a null-load row for each missing half hour between rows that are at most `max_gap` apart."""
    current_us = unix_micros("date_utc")
    next_us = unix_micros("load_id_after_at")
    step_us = lit(micros(HALF_HOUR))
    start_us = current_us + step_us - pmod(current_us, step_us)
    missing_us = when(
        (start_us < next_us) & (next_us - current_us <= micros(max_gap)),
        sequence(start_us, next_us - 1, step_us),
    )
    timestamps_us = explode(array_prepend(coalesce(missing_us, array()), current_us))
    exploded_df = key_group.with_nearest_known(
        loads_df, "date_utc", ["load_id"]
    ).withColumn("tick", timestamps_us)
    load = when(col("tick") == current_us, col("load_mw"))
    return exploded_df.select(
        "series", timestamp_micros("tick").alias("date_utc"), load.alias("load_mw")
    )


def _loads_with_neighbours(
    inputs: Inputs, value_col: str, absent_within: timedelta | None = None
) -> DataFrame:
    """Return the latest loads with their baseline and the previous and next non-null `load_mw` or `residual`."""

    def transform_group(key_group: KeyGroup) -> DataFrame:
        loads_df = get_latest_records(
            key_group.gather(key_group.rows), LOAD_KEY, "load_id"
        )
        if absent_within:
            loads_df = _add_missing_timestamps(loads_df, key_group, absent_within)
        baseline_df = with_baseline(
            loads_df.withColumns(calendar_fields("date_utc")), ["series"], "load_mw"
        )
        return key_group.with_nearest_known(baseline_df, "date_utc", [value_col])

    return apply_per_key_group(get_load_records(inputs), ["series"], transform_group)


def load_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive null loads, with the load values before and after the gap."""
    return (
        _loads_with_neighbours(Inputs(spark, data_dir), "load_mw")
        .where(col("load_mw").isNull())
        .groupBy("series", "load_mw_before_at")
        .agg(
            F.min("date_utc").alias("first_utc"),
            F.max("date_utc").alias("last_utc"),
            count("*").alias("n_rows"),
            F.max("load_mw_before").alias("before_mw"),
            F.max("load_mw_after").alias("after_mw"),
        )
        .drop("load_mw_before_at")
    )


def fill_load_gaps(
    spark: SparkSession, data_dir: str, max_gap: timedelta = DAY
) -> DataFrame:
    """Impute missing loads so that energy reports can cover meter outages.

    Interpolating the load directly would flatten the daily peak. Instead, use the baseline and add the
    interpolated residual (method "bridged") if the surrounding loads are at most `max_gap` apart. Half hours
    with no row also count as missing, unless the surrounding rows are more than `max_gap` apart.
    """
    current_us, start_us, end_us = (
        unix_micros(name)
        for name in ("date_utc", "residual_before_at", "residual_after_at")
    )
    before = col("residual_before")
    after = col("residual_after")
    interpolated_residual = when(
        end_us - start_us <= micros(max_gap),
        before + (after - before) * ((current_us - start_us) / (end_us - start_us)),
    )
    method = (
        when(col("baseline").isNull(), "none")
        .when(interpolated_residual.isNull(), "baseline")
        .otherwise("bridged")
    )
    estimate = col("baseline") + coalesce(interpolated_residual, lit(0.0))
    return (
        _loads_with_neighbours(
            Inputs(spark, data_dir), "residual", absent_within=max_gap
        )
        .where(col("load_mw").isNull())
        .select(
            "series", "date_utc", estimate.alias("estimate_mw"), method.alias("method")
        )
    )


def load_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Flag loads that deviate strongly from their seasonal baseline, such as meter spikes and dropouts.

    The score is the modified z-score of the residual (Iglewicz and Hoaglin, 1993). It uses medians to avoid
    outlier masking. Slots with a single load are excluded because they have no independent baseline.
    """
    residuals_df = materialize(
        with_baseline(known_loads(Inputs(spark, data_dir)), ["series"], "load_mw")
        .withColumn(
            "in_slot", count("*").over(Window.partitionBy(*SLOT_COLUMNS, "series"))
        )
        .where(col("in_slot") >= 2)
        .select("series", "date_utc", "load_mw", "residual")
    )
    medians_df = materialize(
        exact_median(residuals_df, ["series"], "residual", "middle")
    )
    centered_df = residuals_df.join(medians_df, "series").withColumn(
        "offset", col("residual") - col("middle")
    )
    abs_deviations_df = centered_df.withColumn("distance", F.abs("offset"))
    mad_df = exact_median(abs_deviations_df, ["series"], "distance", "spread").where(
        col("spread") >= CONSTANT_SPREAD_THRESHOLD
    )
    return (
        centered_df.join(materialize(mad_df), "series")
        .withColumn("score", NORMAL_MAD * col("offset") / col("spread"))
        .where(F.abs("score") > threshold)
        .select(*residuals_df.columns, "score")
    )
