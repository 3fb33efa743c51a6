"""Weather jobs for irregularly sampled readings, whose timestamps may not align with a timeline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.functions.timestamps import DAY, WEEK
from loadloom.operators.timeline import align_nearest
from loadloom.operators.trailing import with_trailing_means
from loadloom.plans.current import (
    current_readings,
    get_regional_readings,
    series_instants,
)
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import materialize


def snap_station_readings(
    spark: SparkSession, data_dir: str, tolerance: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Match each timestamp in a region's timeline to each station's nearest reading within `tolerance`.

    An exact join drops all readings from a station whose clock is a minute late. Here all measures come from the
    nearest reading, with ties going to the earlier one. `offset_s` is the reading's delay in seconds.
    """
    inputs = Inputs(spark, data_dir)
    station_keys = ["nom_reg", "numer_sta"]
    measures = inputs.settings.measures
    timeline_df = materialize(
        series_instants(inputs).selectExpr("series AS nom_reg", "date_utc")
    )
    readings_df = get_regional_readings(inputs).select(
        *station_keys, "date_utc", *measures
    )
    aligned_df = align_nearest(
        readings_df, timeline_df, ["nom_reg"], ["numer_sta"], "date_utc", tolerance
    )
    return aligned_df.select(
        *station_keys, "date_utc", (col("offset_us") / 1e6).alias("offset_s"), *measures
    )


def trailing_temperatures(
    spark: SparkSession, data_dir: str, short: timedelta = DAY, long: timedelta = WEEK
) -> DataFrame:
    """Add each station's rolling mean temperature over the past day and week, since heating load lags temperature.

    Each window includes the current reading and excludes its start time. The counts indicate window coverage.
    """
    readings_df = current_readings(Inputs(spark, data_dir)).select(
        "numer_sta", "date_utc", "temp_c"
    )
    return with_trailing_means(
        readings_df, ["numer_sta"], "date_utc", "temp_c", {"short": short, "long": long}
    )
