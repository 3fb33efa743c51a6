"""Forecast with per-series fallbacks instead of failing the whole job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from loadloom.functions.calendar import calendar_fields
from loadloom.operators.baseline import build_seasonal_profile
from loadloom.operators.relational import split_by_time
from loadloom.plans.current import LOAD_KEY
from loadloom.plans.features.build import get_feature_input_tables, build_panel_features
from loadloom.plans.features.dataset import get_scalers_and_horizon
from loadloom.plans.forecast.predict import (
    forecast_rows,
    national_forecast,
    with_levels,
)
from loadloom.plans.training.saved import usable_models
from loadloom.plans.weather.panel import Panel
from loadloom.settings import TARGET
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import materialize, resolve_output_folder
from loadloom.sources.table import Table

TIME_OF_WEEK = ("iso_weekday", "utc_hour", "utc_minute")
# Forecast methods in priority order.
METHODS = ("model", "baseline", "weekly")


def forecast_with_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each row with the best available `method`, so a missing model or input does not make the total null.

    Prefers the saved model, then the baseline, then the mean load for the same time of week.
    Series without weather data are included. Writes `fallback_forecast`.
    """
    inputs = Inputs(spark, data_dir).check("saved_models", *get_feature_input_tables())
    panel = Panel.build(inputs, "all", ["load_mw", "baseline", TARGET])
    features = build_panel_features(panel, inputs)
    scalers_df, scoring_df = get_scalers_and_horizon(features)
    predictions_df = forecast_rows(
        scoring_df, features.gather(usable_models(inputs["saved_models"], scalers_df))
    )

    timeline_df = panel.timeline.withColumns(calendar_fields("date_utc"))
    history_df, horizon_df = split_by_time(
        timeline_df, "date_utc", inputs.settings.cutoff
    )
    weekly_df = build_seasonal_profile(
        history_df, ["series"], "load_mw", TIME_OF_WEEK
    ).withColumnRenamed("baseline", "weekly")
    method = coalesce(*(when(col(name).isNotNull(), name) for name in METHODS))
    forecasts_df = materialize(
        horizon_df.join(weekly_df, ["series", *TIME_OF_WEEK], "left")
        .join(
            predictions_df.selectExpr(*LOAD_KEY, "forecast_mw AS model"),
            LOAD_KEY,
            "left",
        )
        .select(
            "series",
            "date_utc",
            coalesce(*METHODS).alias("forecast_mw"),
            method.alias("method"),
        )
    )
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/fallback_forecast"
    )
    return table.overwrite(with_levels(forecasts_df, national_forecast(forecasts_df)))
