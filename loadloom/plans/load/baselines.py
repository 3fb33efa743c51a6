"""Seasonal load baselines, residuals and backtest metrics for each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields, iso_year
from loadloom.functions.numeric import fill_missing, root_mean_square
from loadloom.models.additive import fit_additive_effects
from loadloom.operators.baseline import (
    build_seasonal_profile,
    with_baseline,
    with_prior_years_baseline,
    with_leave_one_year_out_baseline,
)
from loadloom.operators.relational import stack_variants
from loadloom.plans.current import (
    known_loads,
    series_instants,
    build_timelines,
    with_school_holidays,
)
from loadloom.plans.weather.panel import build_regional_weather
from loadloom.settings import HOLIDAY_FLAGS
from loadloom.sources.inputs import Inputs


def series_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the forecast horizon to each series' history, number the rows by timestamp and flag historical rows."""
    inputs = Inputs(spark, data_dir)
    is_history = col("date_utc") <= lit(inputs.settings.cutoff)
    return (
        build_timelines(inputs, "load_mw")
        .drop("length")
        .withColumn("is_history", is_history)
    )


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each series' load across years by ISO week, weekday and time of day."""
    return build_seasonal_profile(
        known_loads(Inputs(spark, data_dir)), ["series"], "load_mw"
    )


def load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline and residual (the training target) for every history and horizon row."""
    timeline_df = series_instants(Inputs(spark, data_dir)).withColumns(
        calendar_fields("date_utc")
    )
    return with_baseline(timeline_df, ["series"], "load_mw").select(
        "series", "date_utc", "load_mw", "baseline", "residual"
    )


def zero_filled_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regional target, applying the weather weights to load and filling missing load with zero.

    The zeros, including those in the horizon, bias the baseline downward. The forecast does not use this
    target; it exists for comparison with results that were produced using this method.
    """
    inputs = Inputs(spark, data_dir)
    weighted_load = fill_missing(col("load_mw") * col("weight_sum"), lit(0.0))

    def with_targets(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {"weighted_load": weighted_load, **calendar_fields("date_utc")}
        )
        targets_df = with_baseline(df, ["nom_reg"], "weighted_load")
        return targets_df.select(
            "nom_reg", "date_utc", "weighted_load", "baseline", "residual"
        )

    # Only the weights are needed here, so any single measure is sufficient.
    single_measure_inputs = inputs.measuring(inputs.settings.measures[0])
    return build_regional_weather(
        single_measure_inputs, renormalize=False, targets=["load_mw"], then=with_targets
    )


def with_out_of_year_residuals(loads_df: DataFrame) -> DataFrame:
    """Add `iso_year` and a leave-one-year-out baseline and residual to each non-null load."""
    with_year_df = loads_df.withColumn("iso_year", iso_year("date_utc"))
    return with_leave_one_year_out_baseline(
        with_year_df, ["series"], "load_mw", "iso_year"
    )


def out_of_year_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training targets without target leakage: each load is excluded from its own baseline."""
    residuals_df = with_out_of_year_residuals(known_loads(Inputs(spark, data_dir)))
    return residuals_df.select(
        "series", "date_utc", "iso_year", "load_mw", "n_others", "baseline", "residual"
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline per series and year, forecasting each year from prior years."""
    residuals_df = with_prior_years_baseline(
        known_loads(Inputs(spark, data_dir)), ["series"], "load_mw", "utc_year"
    )
    error = -col("residual")
    return residuals_df.groupBy("series", "utc_year").agg(
        count("*").alias("n_loads"),
        count(error).alias("n_scored"),
        avg(error).alias("bias_mw"),
        avg(F.abs(error)).alias("mae_mw"),
        root_mean_square(error).alias("rmse_mw"),
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each zone's school holidays on each series' load.

    Holiday dates vary by year, so the same seasonal slot can be compared on holidays and non-holidays.
    This controls for season and time of day.
    """
    inputs = Inputs(spark, data_dir)
    mean_exprs, columns_by_zone = [], {}
    for flag in HOLIDAY_FLAGS:
        zone = flag.rpartition("_")[2]
        mean_exprs.append(avg(when(col(flag), col("load_mw"))).alias(f"holiday_{zone}"))
        mean_exprs.append(
            avg(when(~col(flag), col("load_mw"))).alias(f"ordinary_{zone}")
        )
        columns_by_zone[zone] = {
            "holiday": col(f"holiday_{zone}"),
            "ordinary": col(f"ordinary_{zone}"),
        }
    return (
        with_school_holidays(known_loads(inputs), inputs)
        .groupBy("series", *SLOT_COLUMNS)
        .agg(*mean_exprs)
        .select("series", stack_variants("holiday_zone", columns_by_zone))
        .dropna(subset=["holiday", "ordinary"])
        .groupBy("series", "holiday_zone")
        .agg(
            count("*").alias("n_slots"),
            avg(col("holiday") - col("ordinary")).alias("effect_mw"),
            avg("ordinary").alias("ordinary_mw"),
        )
    )


def additive_seasonal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoother baseline as the sum of week, weekday and time-of-day effects.

    Each effect is shared by many slots, which stabilizes estimates for slots with few years of history.
    """
    return fit_additive_effects(seasonal_baseline(spark, data_dir))
