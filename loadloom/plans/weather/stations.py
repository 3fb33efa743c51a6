"""Coverage and data quality reports for the weather stations used in the forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
    year,
)

from loadloom.functions.timestamps import WEEK, is_on_grid, time_bucket, utc_date
from loadloom.operators.bloom import BloomFilter
from loadloom.operators.relational import join_copartitioned
from loadloom.operators.skew import (
    KeyGroup,
    repartition_by_keys,
    join_aggregate,
    apply_per_key_group,
)
from loadloom.operators.timeline import align_observations, join_timeline_columns
from loadloom.plans.current import (
    known_loads,
    get_regional_readings,
    series_instants,
    build_timelines,
)
from loadloom.plans.weather.panel import get_series_in_scope
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import materialize, materialize_all

_ROUNDING_TOLERANCE_C = 1e-6


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's temperature readings on its region's timeline that exceed the fill limit.

    In these gaps, metro weather stays null and regional weather is unreliable. Gaps are computed from
    consecutive readings, without building the full grid.
    """
    inputs = Inputs(spark, data_dir)
    station_keys = ["series", "numer_sta"]
    readings, timeline = materialize_all(
        get_regional_readings(inputs).selectExpr(
            "nom_reg AS series", "numer_sta", "date_utc", "temp_c"
        ),
        build_timelines(inputs, only=get_series_in_scope(inputs, "regions")),
    )
    n_rows = readings.count() + timeline.count()

    def copartition_with_timeline(df: DataFrame, join_key: str) -> list[DataFrame]:
        return [
            repartition_by_keys(side, [join_key, "series"], n_rows)
            for side in (df, timeline)
        ]

    def add_previous_position(group: KeyGroup) -> DataFrame:
        return group.with_nearest_known(group.gather(group.rows), "pos", ["pos"])

    non_null = readings.where(col("temp_c").isNotNull())
    bloom = BloomFilter(timeline, "date_utc")
    aligned = align_observations(
        *copartition_with_timeline(non_null, "date_utc"),
        ["series"],
        "date_utc",
        instants=bloom
    )
    # A sentinel row just past the end of the timeline closes each station's trailing gap.
    sentinels = timeline.where(col("pos") == 1).selectExpr(
        "series", "length + 1 AS pos"
    )
    positions = aligned.select(*station_keys, "pos").unionByName(
        readings.select(*station_keys).distinct().join(sentinels, "series")
    )
    gaps = (
        apply_per_key_group(materialize(positions), station_keys, add_previous_position)
        .selectExpr(
            *station_keys,
            "coalesce(pos_before, 0) + 1 AS first_pos",
            "pos - 1 AS last_pos"
        )
        .withColumn("n_rows", col("last_pos") - col("first_pos") + 1)
        .where(col("n_rows") > inputs.settings.fill_limit)
    )
    bounds = gaps.withColumn("pos", explode(array("first_pos", "last_pos")))
    timestamped_bounds = join_timeline_columns(
        *copartition_with_timeline(bounds, "pos"), ["series"]
    )
    is_leading = col("first_pos") == 1
    is_trailing = col("last_pos") == col("length")
    kind = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    return (
        timestamped_bounds.groupBy(*gaps.columns, "length")
        .agg(F.min("date_utc").alias("first_utc"), F.max("date_utc").alias("last_utc"))
        .withColumn("kind", kind.otherwise("inner"))
        .selectExpr(
            "series AS nom_reg", "numer_sta", "first_utc", "last_utc", "n_rows", "kind"
        )
    )


def station_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per station that exact timestamp alignment keeps and discards.

    A discarded reading is either off the half-hour grid or outside its region's timeline.
    """
    inputs = Inputs(spark, data_dir)
    timeline = materialize(
        series_instants(inputs).selectExpr("series AS nom_reg", "date_utc")
    )
    timeline_lengths = timeline.groupBy("nom_reg").agg(count("*").alias("n_timeline"))
    flagged_timeline = timeline.withColumn("aligned", lit(True))
    is_unmatched = col("aligned").isNull()
    return (
        get_regional_readings(inputs)
        .join(flagged_timeline, ["date_utc", "nom_reg"], "left")
        .groupBy("nom_reg", "numer_sta")
        .agg(
            count("aligned").alias("n_aligned"),
            count_if(is_unmatched & ~is_on_grid("date_utc")).alias("n_off_grid"),
            count_if(is_unmatched & is_on_grid("date_utc")).alias("n_outside"),
        )
        .join(timeline_lengths, "nom_reg", "left")
        .fillna(0, "n_timeline")
        .select(
            "nom_reg", "numer_sta", "n_timeline", "n_aligned", "n_off_grid", "n_outside"
        )
        .withColumn("aligned_share", try_divide("n_aligned", "n_timeline"))
    )


def best_stations_per_region(
    spark: SparkSession, data_dir: str, top: int = 3, min_pairs: int = 30
) -> DataFrame:
    """Rank each region's stations by the correlation of temperature with load, most negative first.

    The top-ranked stations are candidate proxies for a metro's weather.
    """
    inputs = Inputs(spark, data_dir)
    week = time_bucket("date_utc", WEEK).alias("week")
    partition_keys = ["week", "nom_reg"]
    readings = (
        get_regional_readings(inputs).where(col("temp_c").isNotNull()).select("*", week)
    )
    loads = known_loads(inputs).select(
        col("series").alias("nom_reg"), "date_utc", "load_mw", week
    )
    # Partition by week and region: a station's weekly rows compress well, and a large region is still split up.
    pairs = join_copartitioned(
        readings,
        loads,
        partition_keys,
        "date_utc",
        lambda df: df.repartition(*partition_keys),
    )
    both_vary = (F.min("temp_c") < F.max("temp_c")) & (
        F.min("load_mw") < F.max("load_mw")
    )
    stddev_product = when(both_vary, stddev_pop("temp_c") * stddev_pop("load_mw"))
    # Spark's built-in `corr` would fail on a station where either column is constant.
    correlation = try_divide(covar_pop("temp_c", "load_mw"), stddev_product)
    rank_window = Window.partitionBy("nom_reg").orderBy(
        F.round("correlation", 9), "numer_sta"
    )
    return (
        pairs.where(col("load_mw").isNotNull())
        .groupBy("nom_reg", "numer_sta")
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
        .where((col("n_pairs") >= min_pairs) & col("correlation").isNotNull())
        .withColumn("station_rank", row_number().over(rank_window))
        .where(col("station_rank") <= top)
        .select("nom_reg", "station_rank", "numer_sta", "n_pairs", "correlation")
    )


def station_temperature_bias(
    spark: SparkSession, data_dir: str, far_c: float = 10.0
) -> DataFrame:
    """Compute each station's yearly bias against the mean of its region's other stations at the same timestamps.

    A `bias_c` that changes between years suggests a drifting or relocated sensor. `n_far` counts outliers that
    deviate by more than `far_c`, which a range check cannot catch. Each comparison needs at least two other stations.
    """
    readings = get_regional_readings(Inputs(spark, data_dir)).select(
        "nom_reg", "numer_sta", "date_utc", "temp_c"
    )
    readings = materialize(readings.dropna())
    group_keys = ["date_utc", "nom_reg"]
    region_totals = readings.groupBy(*group_keys).agg(
        count("*").alias("n"), F.sum("temp_c").alias("total")
    )
    deviation = expr("temp_c - (total - temp_c) / (n - 1)")
    return (
        join_aggregate(readings, region_totals, group_keys)
        .where(col("n") >= 3)
        .groupBy("nom_reg", "numer_sta", year(utc_date("date_utc")).alias("utc_year"))
        .agg(
            count("*").alias("n_compared"),
            avg(deviation).alias("bias_c"),
            stddev_pop(deviation).alias("spread_c"),
            count_if(F.abs(deviation) > far_c + _ROUNDING_TOLERANCE_C).alias("n_far"),
        )
    )
