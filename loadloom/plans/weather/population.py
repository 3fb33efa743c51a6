"""Department weights for computing population-weighted regional weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, try_divide, when

from loadloom.operators.relational import filter_in_list
from loadloom.operators.weights import add_group_share
from loadloom.plans.current import get_regional_readings
from loadloom.sources.inputs import Inputs


def compute_population_weights(inputs: Inputs) -> DataFrame:
    """Return each covered department with `ratio`, its share of its region's covered population."""
    covered = filter_in_list(
        inputs["departments"], "coddep", inputs["covered_departments"]
    )
    shares = add_group_share(
        covered, "codreg", "ptot", total="covered_ptot", share="ratio"
    )
    return shares.select("coddep", "codreg", "ptot", "covered_ptot", "ratio")


def join_weights(readings: DataFrame, weights: DataFrame) -> DataFrame:
    """Left join the department `ratio` to each reading; it is null for unknown or uncovered departments."""
    return readings.join(
        weights.select(col("coddep").alias("code_dep"), "ratio"), "code_dep", "left"
    )


def department_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each covered department by its share of its region's covered population."""
    return compute_population_weights(Inputs(spark, data_dir))


def region_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's sum of station weights, which should be one, and its population coverage.

    Regional weather is a weighted sum, so unweighted stations and stations that share a department
    bias it. A station's department is taken from its latest reading in the region.
    """
    inputs = Inputs(spark, data_dir)
    departments = (
        get_regional_readings(inputs)
        .groupBy("nom_reg", "numer_sta", "code_dep")
        .agg(F.max("date_utc").alias("last_seen"))
        .groupBy("nom_reg", "numer_sta")
        .agg(max_by("code_dep", "last_seen").alias("coddep"))
        .groupBy("nom_reg", "coddep")
        .agg(count("*").alias("stations"))
        .join(compute_population_weights(inputs), "coddep", "left")
    )
    station_count = col("stations")
    is_shared = col("coddep").isNotNull() & (station_count > 1)
    region_stats = departments.groupBy("nom_reg").agg(
        F.sum(station_count).alias("n_stations"),
        F.sum(when(col("ratio").isNull(), station_count).otherwise(0)).alias(
            "n_unweighted"
        ),
        F.sum(when(is_shared, station_count).otherwise(0)).alias("n_sharing"),
        coalesce(F.sum(col("ratio") * station_count), lit(0.0)).alias("ratio_sum"),
        coalesce(F.sum("ptot"), lit(0)).alias("station_ptot"),
    )
    census = (
        inputs["region_census"]
        .groupBy(col("reg").alias("nom_reg"))
        .agg(F.sum("ptot").alias("people"))
    )
    coverage = try_divide("station_ptot", "people").alias("coverage")
    return region_stats.join(census, "nom_reg", "left").select(
        *region_stats.columns, coverage
    )
