"""The restartable end-to-end forecast pipeline and its preflight readiness check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields
from loadloom.functions.names import is_metro_series
from loadloom.models.store import COMPACT_CONFIG, Recipe, open_model_store
from loadloom.models.training import Execution
from loadloom.operators.versions import get_latest_wide_records
from loadloom.plans.current import READING_KEY, current_loads
from loadloom.plans.features.build import (
    FeatureStore,
    get_feature_input_tables,
    prepare_features,
)
from loadloom.plans.forecast.predict import (
    FORECAST_FILE,
    predict_from_features,
    publish_forecast,
)
from loadloom.plans.training.networks import train_from_features
from loadloom.sources.forecast_csv import Template, template_path
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import resolve_output_folder
from loadloom.sources.stages import StageTracker
from loadloom.sources.table import Table


def forecast_from_store(feature_store: FeatureStore, folder: str) -> DataFrame:
    """Forecast with the folder's `models`, whichever job wrote them. Writes the outputs of `predict_from_features`."""
    return predict_from_features(
        feature_store.read(),
        open_model_store(feature_store.rows.spark, f"{folder}/models").read(),
        folder,
    )


def forecast_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Recipe = COMPACT_CONFIG,
    execution: Execution = Execution(),
) -> DataFrame:
    """Go from the raw tables to `features`, `models`, the `forecast` table and `forecast.csv`.

    Each stage reads only what the one before it has written to the output folder. It is skipped if it has
    finished there on the same input. So a stopped run is resumed by starting it again, a new recipe
    reuses the features, and new data redoes everything that depends on it.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    settings = inputs.settings
    template = Template.of_inputs(inputs)
    feature_store = FeatureStore(spark, folder, settings)
    model_store = open_model_store(spark, f"{folder}/models")
    forecast_table = Table(spark, f"{folder}/forecast")
    raw_paths = [inputs.path(name) for name in get_feature_input_tables()]
    manifest_path = feature_store.manifest.path
    models_path = model_store.path
    forecast_path = forecast_table.path

    stages = StageTracker(spark, folder)
    stages.run(
        "prepare",
        lambda: prepare_features(inputs, folder),
        raw_paths,
        [manifest_path],
        settings,
    )
    stages.run(
        "train",
        lambda: train_from_features(feature_store, folder, config, execution),
        [manifest_path],
        [models_path],
        config,
    )
    stages.run(
        "predict",
        lambda: forecast_from_store(feature_store, folder),
        [manifest_path, models_path],
        [forecast_path],
    )
    stages.run(
        "publish",
        lambda: publish_forecast(template, forecast_table.read(), folder),
        reads=[forecast_path, template_path(inputs)],
        writes=[f"{folder}/{FORECAST_FILE}"],
    )
    return forecast_table.read().selectExpr(
        "series_level",
        "series",
        "date_utc",
        "baseline",
        "forecast_mw IS NOT NULL AS has_forecast",
        "forecast_mw",
    )


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series named in any table has load, weather, a station mapping, a model and a baseline.

    A name that is spelled differently in two tables appears as two incomplete series.
    """
    inputs = Inputs(spark, data_dir)
    horizon_df = inputs["forecast_horizon"].distinct()
    horizon_slots_df = (
        horizon_df.withColumns(calendar_fields("date_utc"))
        .groupBy(*SLOT_COLUMNS)
        .agg(count("*").alias("instants"))
    )
    load_coverage_df = (
        current_loads(inputs)
        .withColumns(calendar_fields("date_utc"))
        .groupBy("series", *SLOT_COLUMNS)
        .agg(count("load_mw").alias("loads"))
        .join(horizon_slots_df, list(SLOT_COLUMNS), "left")
        .selectExpr("series", "loads", "if(loads > 0, instants, 0) AS covered")
    )
    latest_obs_df = get_latest_wide_records(
        inputs["weather_obs"].select(*READING_KEY, "obs_id", "nom_reg"),
        READING_KEY,
        "obs_id",
    )
    stations_df = (
        latest_obs_df.select("nom_reg", "numer_sta")
        .dropna()
        .distinct()
        .withColumn("reports", lit(True))
    )
    metros_df = inputs["metro_stations"].join(
        stations_df, ["nom_reg", "numer_sta"], "left"
    )

    combined_df = load_coverage_df
    for flags_df in (
        stations_df.selectExpr("nom_reg AS series", "reports AS region_reports"),
        metros_df.selectExpr(
            "metro AS series", "true AS mapped", "reports AS station_reports"
        ),
        inputs["saved_models"].selectExpr("series", "true AS model"),
    ):
        combined_df = combined_df.unionByName(flags_df, allowMissingColumns=True)
    return (
        combined_df.groupBy("series")
        .agg(
            is_metro_series(col("series")).alias("is_metro"),
            expr("count(mapped) > 0 AS is_mapped"),
            expr("count(model) > 0 AS has_model"),
            expr(
                "if(count(mapped) > 0, count(station_reports), count(region_reports)) > 0 AS has_weather"
            ),
            expr("coalesce(sum(loads), 0) AS n_loads"),
            expr("coalesce(sum(covered), 0) AS covered"),
        )
        .withColumn(
            "n_without_baseline", horizon_df.agg(count("*")).scalar() - col("covered")
        )
        .drop("covered")
    )
