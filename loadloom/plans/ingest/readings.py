"""Ingest and validate weather station reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loadloom.operators.relational import stack_variants
from loadloom.plans.current import current_readings, resolve_reports
from loadloom.plans.weather.population import join_weights, compute_population_weights
from loadloom.session import run_concurrently
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import (
    materialize,
    materialize_lookup,
    resolve_output_folder,
)
from loadloom.sources.table import Table

# The physically possible range of each measure, with inclusive bounds.
VALID_RANGES = {
    "temp_c": (-60, 60),
    "humidity": (0, 100),
    "wind_ms": (0, 120),
    "pressure_hpa": (850, 1100),
    "cloud_pct": (0, 100),
}


def ingest_weather_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings by station and timestamp, add population weights, and write them partitioned by region.

    Writes the result to `readings`, and the duplicate and superseded reports to `set_aside_reports`.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    readings_df, weights_df = run_concurrently(
        spark,
        lambda: resolve_reports(inputs, folder),
        lambda: materialize_lookup(
            compute_population_weights(inputs).select("coddep", "ratio")
        ),
    )
    id_cols = ("numer_sta", "date_utc", "obs_id", "code_dep", "nom_reg")
    weighted_df = join_weights(readings_df, weights_df).select(
        *id_cols, *inputs.settings.measures, "mois_de_l_annee", "ratio"
    )
    return Table(spark, f"{folder}/readings", split_by="nom_reg").overwrite(weighted_df)


def quarantine_impossible_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine physically impossible values so that interpolation does not propagate them.

    Writes those values to `quarantine`, which is returned, and all readings to `plausible_readings`, with those
    values set to null.
    """
    folder = resolve_output_folder(spark, output_dir)
    readings_df = materialize(current_readings(Inputs(spark, data_dir)))
    range_checks = {}
    cleaned_cols = {}
    is_out_of_range = lit(False)
    for name, (low, high) in VALID_RANGES.items():
        value = col(name)
        range_checks[name] = {
            "bad_value": value,
            "reason": when(value < low, "too_low").when(value > high, "too_high"),
        }
        cleaned_cols[name] = when(value.between(low, high), value)
        is_out_of_range |= (value < low) | (value > high)
    invalid_df = (
        readings_df.where(is_out_of_range)
        .select("*", stack_variants("measure", range_checks))
        .where(col("reason").isNotNull())
        .select("numer_sta", "date_utc", "measure", "obs_id", "bad_value", "reason")
    )
    quarantine_df, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/quarantine").overwrite(invalid_df),
        lambda: Table(spark, f"{folder}/plausible_readings").overwrite(
            readings_df.withColumns(cleaned_cols)
        ),
    )
    return quarantine_df
