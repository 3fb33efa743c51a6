"""Load shapes for each series: annual load duration curves and daily load profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from loadloom.functions.timestamps import is_on_grid
from loadloom.models.clustering import cluster_vectors
from loadloom.operators.quantiles import approx_quantiles
from loadloom.plans.current import known_loads
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import resolve_output_folder
from loadloom.sources.table import Table

DURATION_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
HALF_HOURS_PER_DAY = 48


def approx_load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' load duration curve per year, from base load to near-peak load."""
    loads_df = known_loads(Inputs(spark, data_dir))
    quantiles_df = approx_quantiles(
        loads_df,
        ["series", "utc_year"],
        "load_mw",
        DURATION_PERCENTS,
        100,
        accuracy=1000,
    )
    return quantiles_df.selectExpr(
        "series", "utc_year", "level AS pct", "n AS n_loads", "quantile AS load_mw"
    )


def compute_daily_shapes(loads_df: DataFrame) -> DataFrame:
    """Compute each series' daily `shape`: its 48 half-hourly mean loads, normalized by their overall mean."""
    half_hourly_df = (
        loads_df.where(is_on_grid("date_utc"))
        .groupBy("series", "utc_hour", "utc_minute")
        .agg(avg("load_mw").alias("mean_mw"))
    )
    sorted_means = sort_array(collect_list(struct("utc_hour", "utc_minute", "mean_mw")))
    return (
        half_hourly_df.groupBy("series")
        .agg(sorted_means.mean_mw.alias("curve"))
        .withColumn(
            "level",
            aggregate("curve", lit(0.0), lambda acc, x: acc + x) / HALF_HOURS_PER_DAY,
        )
        .where((size("curve") == HALF_HOURS_PER_DAY) & (col("level") > 0))
        .select(
            "series",
            transform("curve", lambda mean: mean / col("level")).alias("shape"),
        )
    )


def cluster_load_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster series by normalized daily load shape to find those that could share a model.

    Each cluster is named after its alphabetically first series. Centers are written to `cluster_centers`.
    """
    shapes_df = compute_daily_shapes(known_loads(Inputs(spark, data_dir)))
    assignments_df, centers_df = cluster_vectors(shapes_df, "series", "shape", clusters)
    names_df = assignments_df.groupBy("cluster").agg(
        F.min("series").alias("cluster_name"), count("*").alias("n_series")
    )
    centers_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/cluster_centers"
    )
    named_centers_df = centers_table.overwrite(names_df.join(centers_df, "cluster"))
    return assignments_df.join(named_centers_df, "cluster").select(
        "series", "cluster_name", "distance"
    )
