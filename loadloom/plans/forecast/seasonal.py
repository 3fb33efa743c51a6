"""Forecasts based only on the seasonal profile, requiring neither weather data nor a model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
)

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields, day_fields
from loadloom.operators.baseline import attach_baseline, build_seasonal_profile
from loadloom.operators.relational import split_by_time
from loadloom.operators.skew import repartition_by_keys
from loadloom.operators.timeline import build_horizon_rows
from loadloom.plans.current import known_loads
from loadloom.plans.forecast.predict import national_forecast, with_levels
from loadloom.plans.load.baselines import with_out_of_year_residuals
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import (
    materialize,
    materialize_lookup,
    materialize_with_metrics,
    resolve_output_folder,
)
from loadloom.sources.table import Table

BAND_QUANTILES = (0.05, 0.95)


def _get_horizon_baselines(inputs: Inputs) -> DataFrame:
    """Return the `baseline` and calendar fields for every series and horizon timestamp."""
    horizon_df = inputs["forecast_horizon"]
    calendar_cols = calendar_fields("date_utc")
    series_df, [n_series] = materialize_with_metrics(
        inputs["load_history"].select("series").distinct(), count("*")
    )
    grid_df = build_horizon_rows(series_df, horizon_df, "date_utc").withColumns(
        calendar_cols
    )
    n_rows = (n_series or 0) * horizon_df.count()
    # Filter the profile to the horizon's slots, so that it has no more rows than the horizon grid.
    slots_df = materialize_lookup(
        horizon_df.withColumns(calendar_cols).select(*SLOT_COLUMNS).distinct()
    )
    profile_df = build_seasonal_profile(
        known_loads(inputs), ["series"], "load_mw"
    ).join(slots_df, list(SLOT_COLUMNS), "left_semi")
    return attach_baseline(
        *(
            repartition_by_keys(df, [*SLOT_COLUMNS, "series"], n_rows)
            for df in (grid_df, profile_df)
        ),
        ["series"],
    )


def baseline_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every series and the national total from the baseline, as a fallback when no models are usable.

    `n_missing` is the number of forecasts missing from a row. Writes `baseline_forecast`.
    """
    forecasts_df = materialize(
        _get_horizon_baselines(Inputs(spark, data_dir)).selectExpr(
            "series",
            "date_utc",
            "baseline AS forecast_mw",
            "bigint(baseline IS NULL) AS n_missing",
        )
    )
    result_df = with_levels(
        forecasts_df, national_forecast(forecasts_df).where(col("n_regions") > 0)
    )
    return Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/baseline_forecast"
    ).overwrite(result_df)


def approx_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% prediction interval for the baseline forecast from past errors per series and hour of day.

    The errors are out-of-year residuals, because in-sample residuals would make the interval too narrow.
    """
    inputs = Inputs(spark, data_dir)
    error_stats_df = (
        with_out_of_year_residuals(known_loads(inputs))
        .groupBy("series", "utc_hour")
        .agg(
            count("residual").alias("n_errors"),
            percentile_approx("residual", BAND_QUANTILES, 1000).alias("band"),
        )
    )
    join_keys = ["series", "utc_hour"]
    forecasts_df = (
        _get_horizon_baselines(inputs)
        .where(col("baseline").isNotNull())
        .select(*join_keys, "date_utc", "baseline")
    )
    forecasts_df, [n_rows] = materialize_with_metrics(forecasts_df, count("*"))
    return (
        repartition_by_keys(forecasts_df, join_keys, n_rows or 0)
        .join(repartition_by_keys(error_stats_df, join_keys, n_rows or 0), join_keys)
        .withColumns(
            {
                "lower_mw": expr("baseline + band[0]"),
                "upper_mw": expr("baseline + band[1]"),
            }
        )
        .select("series", "date_utc", "baseline", "n_errors", "lower_mw", "upper_mw")
    )


def order_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(1995, 1, 1),
    cutoff: date = date(2000, 12, 31),
    last_day: date = date(2001, 8, 1),
) -> DataFrame:
    """Forecast daily order revenue per sales region and in total, using the same seasonal method as for load.

    A day without orders counts as 0. Amounts are kept in integer cents, rounding half away from zero.
    """
    inputs = Inputs(spark, data_dir)
    regions_df = inputs["region"].selectExpr(
        "r_regionkey AS n_regionkey", "r_name AS series"
    )
    nations_df = (
        inputs["nation"]
        .join(regions_df, "n_regionkey")
        .selectExpr("n_nationkey AS c_nationkey", "series")
    )
    customers_df = (
        inputs["customer"]
        .join(nations_df, "c_nationkey")
        .selectExpr("c_custkey AS o_custkey", "series")
    )
    sales_df = (
        inputs["orders"]
        .where(F.abs("o_totalprice") < float("inf"))
        .selectExpr(
            "o_custkey",
            "date(o_orderdate) AS day",
            "bigint(round(o_totalprice * 100)) AS cents",
        )
        .where(col("day").between(first_day, cutoff))
        .join(customers_df, "o_custkey")
    )
    date_spine_df = regions_df.select(
        "series", explode(sequence(lit(first_day), lit(last_day))).alias("day")
    )
    history_df, horizon_df = split_by_time(date_spine_df, "day", cutoff)
    calendar_cols = day_fields(col("day"))
    profile_df = (
        sales_df.unionByName(
            history_df.withColumn("days", lit(1)), allowMissingColumns=True
        )
        .withColumns(calendar_cols)
        .groupBy("series", *calendar_cols)
        .agg(expr("coalesce(sum(cents), 0) AS cents"), F.sum("days").alias("days"))
        .withColumn(
            "mean", expr("(2 * cents + if(cents < 0, -days, days)) div (2 * days)")
        )
    )
    return (
        horizon_df.withColumns(calendar_cols)
        .join(profile_df, ["series", *calendar_cols], "left")
        .groupingSets([["series", "day"], ["day"]], "series", "day")
        .agg(F.sum("mean").alias("forecast_cents"))
        .selectExpr(
            "coalesce(series, 'TOTAL') AS series",
            "day AS forecast_day",
            "forecast_cents",
        )
    )
