"""Temperature sensitivity and weather normalization of regional load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lit,
    posexplode,
    row_number,
    var_pop,
    when,
)

from loadloom.functions.calendar import SLOT_COLUMNS, calendar_fields, season_flag
from loadloom.functions.numeric import CONSTANT_SPREAD_THRESHOLD
from loadloom.models.robust_line import fit_robust_lines
from loadloom.plans.weather.panel import Step, build_partitioned_regional_weather
from loadloom.sources.inputs import Inputs

HEATING_THRESHOLDS = tuple(half_degrees / 2 for half_degrees in range(20, 41))
MIN_PAIRS = 30
# Temperatures within this margin of a threshold count as neither below nor above it.
THRESHOLD_MARGIN = 0.001
RMSE_TIE_MW = 1e-6


def build_temperature_load_pairs(
    inputs: Inputs, transform: Step = lambda df: df
) -> tuple[DataFrame, int]:
    """Build non-null pairs of mean temperature and load by region and timestamp, then apply `transform` per region.

    Also returns the partition count, which is 0 if any region's timeline is too long to partition by region.
    """

    def select_pairs(df: DataFrame) -> DataFrame:
        return transform(df.select("nom_reg", "date_utc", "temp_c", "load_mw").dropna())

    return build_partitioned_regional_weather(
        inputs.measuring("temp_c"),
        renormalize=True,
        targets=["load_mw"],
        then=select_pairs,
    )


def robust_temperature_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's winter load per degree, using least absolute deviations for robustness to spikes."""
    is_winter = season_flag(calendar_fields("date_utc")["utc_month"])
    pairs_df, n_partitions = build_temperature_load_pairs(
        Inputs(spark, data_dir), lambda df: df.where(is_winter)
    )
    fits_df = fit_robust_lines(
        pairs_df,
        "nom_reg",
        "temp_c",
        "load_mw",
        min_points=MIN_PAIRS,
        min_span=1.0,
        tasks=n_partitions,
    )
    return fits_df.selectExpr(
        "nom_reg",
        "n AS n_pairs",
        "intercept AS intercept_mw",
        "slope AS slope_mw_per_c",
        "mae AS mae_mw",
    )


def fit_heating_thresholds(pairs_df: DataFrame) -> DataFrame:
    """Return each region's best least-squares fit of `load = base + rate * max(0, threshold - temperature)`.

    Every candidate curve is linear between adjacent thresholds. A single pass therefore aggregates the
    pairs into moments per temperature bin, and all thresholds are fitted from those few rows.
    """
    thresholds = lit(list(HEATING_THRESHOLDS))
    temp = col("temp_c")
    load = col("load_mw")
    bin_stats_df = pairs_df.groupBy(
        "nom_reg",
        sum((temp > threshold).cast("int") for threshold in HEATING_THRESHOLDS).alias(
            "passed"
        ),
        sum(
            (temp - threshold > THRESHOLD_MARGIN).cast("int")
            for threshold in HEATING_THRESHOLDS
        ).alias("cleared"),
        sum(
            (threshold - temp <= THRESHOLD_MARGIN).cast("int")
            for threshold in HEATING_THRESHOLDS
        ).alias("reached"),
    ).agg(
        count("*").alias("n"),
        avg(temp).alias("temp"),
        avg(load).alias("load"),
        var_pop(temp).alias("temp_var"),
        var_pop(load).alias("load_var"),
        covar_pop(temp, load).alias("covariance"),
    )
    window_sql = "OVER (PARTITION BY nom_reg, step)"
    candidates_df = (
        bin_stats_df.select("*", posexplode(thresholds).alias("step", "threshold_c"))
        .selectExpr(
            "*",
            "int(passed <= step) AS heats",
            "if(passed <= step, threshold_c - temp, 0) AS cold",
        )
        .selectExpr(
            "*",
            f"sum(n * cold) {window_sql} / sum(n) {window_sql} AS mean_cold",
            f"sum(n * load) {window_sql} / sum(n) {window_sql} AS mean_load",
        )
        .groupBy("nom_reg", "step", "threshold_c", "mean_cold", "mean_load")
        .agg(
            expr("sum(n) AS n_pairs"),
            expr("sum(if(reached <= step, n, 0)) AS n_below"),
            expr("sum(if(cleared > step, n, 0)) AS n_above"),
            expr("sum(n * (pow(cold - mean_cold, 2) + heats * temp_var)) AS sxx"),
            expr(
                "sum(n * ((cold - mean_cold) * (load - mean_load) - heats * covariance)) AS sxy"
            ),
            expr("sum(n * (pow(load - mean_load, 2) + load_var)) AS syy"),
        )
        .where((col("n_below") >= MIN_PAIRS) & (col("n_above") >= MIN_PAIRS))
        .selectExpr(
            "nom_reg",
            "n_pairs",
            "threshold_c",
            "mean_load - sxy / sxx * mean_cold AS base_mw",
            "sxy / sxx AS mw_per_degree",
            "sqrt(greatest(syy - sxy * sxy / sxx, 0) / n_pairs) AS rmse_mw",
        )
    )
    region_window = Window.partitionBy("nom_reg")
    return (
        candidates_df.withColumn("lowest", F.min("rmse_mw").over(region_window))
        .where(col("rmse_mw") <= col("lowest") + RMSE_TIE_MW)
        .withColumn("rank", row_number().over(region_window.orderBy("threshold_c")))
        .where(col("rank") == 1)
        .select(*candidates_df.columns)
    )


def heating_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's heating threshold temperature and the additional load per degree below it."""
    pairs_df, _ = build_temperature_load_pairs(Inputs(spark, data_dir))
    return fit_heating_thresholds(pairs_df)


def weather_normalized_load(
    spark: SparkSession, data_dir: str, threshold_c: float = 15.0
) -> DataFrame:
    """Weather-normalize each region's annual mean load to separate real growth from the effect of a cold year.

    Load and heating degrees are both expressed as deviations from their slot's mean across years.
    Regressing the former on the latter gives `mw_per_degree`, controlling for season and time of day.
    """
    slot_window = Window.partitionBy(*SLOT_COLUMNS, "nom_reg")
    region_window = Window.partitionBy("nom_reg")
    value_exprs = {
        "cold": greatest(threshold_c - col("temp_c"), lit(0.0)),
        "load": col("load_mw"),
    }

    def with_deviations(df: DataFrame) -> DataFrame:
        deviations = {
            f"extra_{name}": value - avg(value).over(slot_window)
            for name, value in value_exprs.items()
        }
        return df.withColumns(calendar_fields("date_utc")).withColumns(deviations)

    pairs_df, _ = build_temperature_load_pairs(Inputs(spark, data_dir), with_deviations)
    annual_df = pairs_df.groupBy("nom_reg", "utc_year").agg(
        count("*").alias("n_pairs"),
        avg("load_mw").alias("mean_mw"),
        avg("extra_cold").alias("extra_cold_c"),
        expr("sum(extra_cold * extra_cold) AS sxx"),
        expr("sum(extra_cold * extra_load) AS sxy"),
    )
    sxx = F.sum("sxx").over(region_window)
    sxy = F.sum("sxy").over(region_window)
    return (
        annual_df.withColumn(
            "mw_per_degree", when(sxx > CONSTANT_SPREAD_THRESHOLD, sxy / sxx)
        )
        .withColumn(
            "normalized_mw", expr("mean_mw - coalesce(mw_per_degree, 0) * extra_cold_c")
        )
        .drop("sxx", "sxy")
    )
