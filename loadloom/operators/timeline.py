"""Operators for building per-key timelines and aligning other data to them."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    row_number,
    sequence,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from loadloom.functions.timestamps import HALF_HOUR, WEEK, micros, time_bucket, utc_date
from loadloom.operators.bloom import BloomFilter
from loadloom.operators.ordered import (
    QUANTILE_BLOCK_COLUMN,
    with_row_numbers,
    with_quantile_blocks,
)
from loadloom.sources.scratch import materialize_lookup


def cross_join_axis(
    keys_df: DataFrame, axis_df: DataFrame, block_expr: Column
) -> DataFrame:
    """Cross join `keys_df` with a shared axis, such as the forecast timestamps.

    Keys are exploded over the ids of coarse axis blocks, then equi-joined to each block's rows. Spark's size
    estimate for the keys ignores the explode, so it must not be allowed to broadcast them.
    """
    blocked_axis = materialize_lookup(axis_df.withColumn("_block", block_expr))
    block_ids = blocked_axis.agg(collect_set("_block")).scalar()
    # The keys are small before the explode. An explicit count stops Spark from coalescing them into one partition.
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        keys_df.repartition(num_partitions, *keys_df.columns)
        .withColumn("_blocks", block_ids)
        .select(*keys_df.columns, explode("_blocks").alias("_block"))
        .join(blocked_axis, "_block")
        .drop("_block")
    )


def build_horizon_rows(keys_df: DataFrame, horizon: DataFrame, ts: str) -> DataFrame:
    """Return one row per key and distinct horizon timestamp. The keys must already be distinct."""
    return cross_join_axis(
        keys_df, horizon.select(ts).distinct(), time_bucket(ts, WEEK)
    )


def append_horizon(
    history: DataFrame, keys_df: DataFrame, horizon: DataFrame, ts: str
) -> DataFrame:
    """Append the horizon to the history of each key, with nulls in the other columns.

    Timestamps present in both are not deduplicated.
    """
    return history.unionByName(
        build_horizon_rows(keys_df, horizon, ts), allowMissingColumns=True
    )


def repartition_with_encoded_time(
    df: DataFrame, ts: str, repartition_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Shuffle rows with `repartition_fn`, which must not partition by the timestamp column.

    During the shuffle, each timestamp is losslessly encoded as a half-hour count and a remainder. Adjacent timestamps
    then differ in fewer bytes than they do as microseconds, so the shuffle data compresses better.
    """
    step_us = micros(HALF_HOUR)
    encoded_cols = {
        ts: expr(f"unix_micros({ts}) div {step_us}"),
        "_rest": unix_micros(ts) % step_us,
    }
    decoded_ts = timestamp_micros(col(ts) * step_us + col("_rest"))
    return (
        repartition_fn(df.withColumns(encoded_cols))
        .withColumn(ts, decoded_ts)
        .drop("_rest")
    )


def add_time_positions(
    df: DataFrame, keys: Sequence[str], ts: str, divide: bool = True
) -> DataFrame:
    """Number each key's rows in time order, with `pos` running from 1 to the key's `length`.

    Each key is split into quantile blocks. Set `divide` to False to skip this when all keys are known to be small.
    """
    if not divide:
        return with_row_numbers(df, keys, [ts], None)
    return with_row_numbers(
        with_quantile_blocks(df, keys, ts), keys, [ts], col(QUANTILE_BLOCK_COLUMN)
    ).drop(QUANTILE_BLOCK_COLUMN)


def align_observations(
    readings: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    ts: str,
    timeline_cols: Sequence[str] = (),
    instants: BloomFilter | None = None,
) -> DataFrame:
    """Inner-join readings to the timeline on key and exact timestamp, adding `pos` and `timeline_cols`.

    A Bloom filter of the timeline's timestamps drops non-matching readings at scan time. Pass `instants` to reuse
    an existing filter.
    """
    candidates = readings.where(
        (instants or BloomFilter(timeline, ts)).might_contain(ts)
    )
    return candidates.join(
        timeline.select(*keys, ts, "pos", *timeline_cols), [ts, *keys]
    )


def align_nearest(
    readings: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    source_cols: Sequence[str],
    ts: str,
    tolerance: timedelta,
) -> DataFrame:
    """Match each timestamp on a key's timeline to the nearest reading from each source within the tolerance.

    Ties go to the earlier reading. `offset_us` is the reading time minus the timeline timestamp. One reading can match
    several nearby timestamps. Each source must have at most one reading per timestamp.

    Time is binned into cells as wide as the tolerance window, so a window overlaps at most two. A Bloom filter drops
    readings in cells that no window overlaps. The rest are shuffled once, by key and block of 256 cells. A timestamp
    is assigned to the block of its first cell, so each block also receives the readings of one extra cell.
    """
    if tolerance < timedelta(0):
        raise ValueError(f"the tolerance must not be negative: {tolerance}")
    cell_width = 2 * tolerance + timedelta(microseconds=1)
    tolerance_us = micros(tolerance)
    first_cell, last_cell = (
        time_bucket(timestamp_micros(unix_micros(ts) + shift), cell_width)
        for shift in (-tolerance_us, tolerance_us)
    )

    def get_block_id(cell_id: Column) -> Column:
        return shiftright(cell_id, 8)

    cell_cols = get_block_id(first_cell).alias("_stretch"), explode(
        sequence(first_cell, last_cell)
    ).alias("_cell")
    targets = timeline.dropna(subset=list(keys)).select(
        *keys, col(ts).alias("_instant"), *cell_cols
    )
    in_target_cell = BloomFilter(targets, "_cell").might_contain("_cell")
    block_ids = explode(
        sequence(get_block_id(col("_cell") - 1), get_block_id(col("_cell")))
    )
    candidates = (
        readings.withColumn("_cell", time_bucket(ts, cell_width))
        .where(in_target_cell)
        .withColumn("_stretch", block_ids)
    )
    matches = (
        candidates.unionByName(targets, allowMissingColumns=True)
        .repartition("_stretch", *keys)
        .withColumn(
            "_instants",
            collect_list("_instant").over(
                Window.partitionBy("_cell", "_stretch", *keys)
            ),
        )
        .where("_instant IS NULL")
        .withColumn("_instant", explode("_instants"))
        .withColumn("offset_us", unix_micros(ts) - unix_micros("_instant"))
        .where(F.abs("offset_us") <= tolerance_us)
    )
    distance_window = Window.partitionBy(
        "_instant", "_stretch", *keys, *source_cols
    ).orderBy(F.abs("offset_us"), "offset_us")
    nearest = matches.withColumn("_rank", row_number().over(distance_window)).where(
        col("_rank") == 1
    )
    return nearest.withColumn(ts, col("_instant")).select(
        *readings.columns, "offset_us"
    )


def join_timeline_columns(
    df: DataFrame, timeline: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the timeline's columns, such as timestamp and load, onto rows keyed by `pos`."""
    return df.join(timeline, ["pos", *keys])


def join_day_calendar(
    df: DataFrame, calendar: DataFrame, ts: str, date_col: str
) -> DataFrame:
    """Left-join a calendar with one row per UTC day. Its columns are null for days it does not cover."""
    return (
        df.withColumn(date_col, utc_date(ts))
        .join(materialize_lookup(calendar), date_col, "left")
        .drop(date_col)
    )
