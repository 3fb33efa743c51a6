"""Forecast a horizon with unknown weather by using each historical year's weather as a scenario."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, extract, lit, min_by, struct

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields
from loadloom.functions.names import is_metro_series
from loadloom.functions.timestamps import utc_date
from loadloom.operators.weights import hierarchy_total
from loadloom.plans.features.build import (
    Features,
    build_features,
    get_feature_input_tables,
)
from loadloom.plans.features.dataset import Dataset
from loadloom.plans.forecast.predict import TOTAL_LABELS, forecast_rows, with_levels
from loadloom.plans.training.saved import usable_models
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import materialize, resolve_output_folder, scratch_scope
from loadloom.sources.table import Table


def _build_weather_year_scenarios(dataset: Dataset) -> DataFrame:
    """Repeat each horizon row per `weather_year`, with the weather of that year's first complete row in the same slot.

    A row whose slot has no history appears once, with a null year.
    """
    measures = dataset.features.settings.weather_measures
    calendar_cols = calendar_fields("date_utc")
    weather_year = extract(lit("YEAROFWEEK"), utc_date("date_utc")).alias(
        "weather_year"
    )
    past_weather = dataset.history.withColumns(calendar_cols).groupBy(
        *SLOT_COLUMNS, "series", weather_year
    )
    past_weather = past_weather.agg(
        *(min_by(name, "date_utc").alias(name) for name in measures)
    )
    return (
        dataset.horizon.drop(*measures)
        .withColumns(calendar_cols)
        .join(past_weather, [*SLOT_COLUMNS, "series"], "left")
        .drop(*calendar_cols)
    )


def compute_weather_year_ranges(
    stored_features: Features, models_df: DataFrame, folder: str
) -> DataFrame:
    """Return the min, mean and max forecast across weather years. Writes each year's to `weather_year_forecasts`.

    Regions are summed per weather year, since their coldest years may differ. A year contributes to the total
    only if every region has a forecast for it.
    """
    dataset = Dataset.of(stored_features)
    scenario_keys = ["date_utc", "weather_year"]
    scored_df = forecast_rows(
        _build_weather_year_scenarios(dataset),
        usable_models(models_df, dataset.scalers),
        keep=scenario_keys,
    )
    scored_df = materialize(
        scored_df.selectExpr(
            "series",
            *scenario_keys,
            "nvl2(weather_year, forecast_mw, NULL) AS forecast_mw",
        )
    )
    scenarios_df = scored_df.withColumn("scenario", struct(*scenario_keys))
    totals_df = hierarchy_total(
        scenarios_df,
        "series",
        "scenario",
        "forecast_mw",
        ~is_metro_series(col("series")),
    )
    forecasts_df = with_levels(
        scored_df,
        totals_df.selectExpr(*TOTAL_LABELS, "scenario.*", "total AS forecast_mw"),
    )
    return (
        Table(models_df.sparkSession, f"{folder}/weather_year_forecasts")
        .overwrite(forecasts_df)
        .groupBy("series_level", "series", "date_utc")
        .agg(
            count("forecast_mw").cast("int").alias("n_years"),
            F.min("forecast_mw").alias("low_mw"),
            avg("forecast_mw").alias("mean_mw"),
            F.max("forecast_mw").alias("high_mw"),
        )
    )


def forecast_weather_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return low, mean and high horizon forecasts by running the saved models on each historical year's weather."""
    inputs = Inputs(spark, data_dir).check("saved_models", *get_feature_input_tables())
    folder = resolve_output_folder(spark, output_dir)
    with scratch_scope(spark):
        return compute_weather_year_ranges(
            build_features(inputs).materialized(), inputs["saved_models"], folder
        )
