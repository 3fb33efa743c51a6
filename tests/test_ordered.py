"""Order-dependent operators return the same result regardless of how a key is partitioned."""

import random
from itertools import accumulate

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from loadloom.operators.bloom import BloomFilter
from loadloom.operators.interpolate import interpolate_tracks, interpolate
from loadloom.operators.ordered import (
    BLOCK_ROWS,
    with_running_total,
    with_nearest_known,
)
from loadloom.operators.skew import KeyGroup, split_heavy_keys
from loadloom.operators.timeline import (
    align_observations,
    append_horizon,
    add_time_positions,
)
from tests.support import (
    assert_same_rows,
    utc_time,
    capture_spark_events,
    collect_sorted_rows,
)

_ = None


def fill_with_spark(spark, tracks: list[list], limit=None, **options) -> list[list]:
    known = [
        (k, len(xs), pos, float(x))
        for k, xs in enumerate(tracks)
        for pos, x in enumerate(xs, 1)
        if x is not None
    ]
    readings = spark.createDataFrame(
        known, "key int, length bigint, pos bigint, x double"
    )
    lengths = spark.createDataFrame(
        [(key, len(track)) for key, track in enumerate(tracks)],
        "key int, length bigint",
    )
    rows = collect_sorted_rows(
        interpolate_tracks(readings, lengths, ["key"], ["x"], limit, **options),
        "key",
        "pos",
        "x",
    )
    return [
        [x for row_key, _, x in rows if row_key == key] for key in range(len(tracks))
    ]


def fill_with_pandas(track: list, limit=None) -> list:
    options = {"limit_direction": "both"} if limit is None else {"limit": limit}
    return [
        None if pd.isna(x) else pytest.approx(x)
        for x in pd.Series(track, dtype=float).interpolate(**options)
    ]


def test_interpolation_without_limit_fills_all_gaps(spark):
    tracks = [[_, 10, _, _, _, 18, _, _, _], [_, 5, _], [_, _, _], [7]]
    assert fill_with_spark(spark, tracks) == [
        [10, 10, 12, 14, 16, 18, 18, 18, 18],
        [5, 5, 5],
        [_, _, _],
        [7],
    ]


def test_interpolation_limit_caps_rows_filled_after_each_value(spark):
    assert fill_with_spark(spark, [[_, 10, _, _, _, 18, _, _, _]], 2) == [
        [_, 10, 12, 14, _, 18, 18, 18, _]
    ]
    assert fill_with_spark(spark, [[0, *[_] * 12, 13]], 10) == [[*range(11), _, _, 13]]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.none() | st.integers(-50, 50), min_size=5, max_size=40),
        min_size=1,
        max_size=15,
    ),
    st.none() | st.integers(1, 4),
)
def test_interpolation_matches_pandas_with_and_without_blocks(spark, tracks, limit):
    expected = [fill_with_pandas(track, limit) for track in tracks]
    assert fill_with_spark(spark, tracks, limit) == expected
    assert fill_with_spark(spark, tracks, limit, block_rows=3) == expected


@pytest.mark.parametrize("limit", [None, 10])
def test_interpolates_long_track_across_empty_blocks(spark, limit):
    long_track = [_] * (7 * BLOCK_ROWS + 5)
    for pos in (
        BLOCK_ROWS + 1,
        2 * BLOCK_ROWS - 3,
        4 * BLOCK_ROWS,
        4 * BLOCK_ROWS + 1,
        6 * BLOCK_ROWS - 2,
    ):
        long_track[pos - 1] = pos % 97
    tracks = [long_track, [_, 3, _, 5], [_] * BLOCK_ROWS]
    assert fill_with_spark(spark, tracks, limit, block_rows=BLOCK_ROWS) == [
        fill_with_pandas(track, limit) for track in tracks
    ]


@pytest.mark.parametrize("length", [9, 5 * BLOCK_ROWS])
def test_interpolation_deduplicates_tracks(spark, length):
    readings = spark.createDataFrame(
        [(1, length, 3, 2.0)], "key int, length bigint, pos bigint, x double"
    )
    tracks = spark.createDataFrame([(1, length)] * 2, "key int, length bigint")
    assert collect_sorted_rows(
        interpolate_tracks(readings, tracks, ["key"], ["x"]), "pos", "x"
    ) == [(n + 1, 2) for n in range(length)]


def test_interpolates_each_column_by_row_position(spark):
    rows = [
        ("a", utc_time("2021-01-01", step), x, y)
        for step, x, y in [(6, 6.0, _), (0, 0.0, _), (1, _, 2.0)]
    ]
    df = spark.createDataFrame(rows, "key string, ts timestamp, x double, y double")
    assert collect_sorted_rows(
        interpolate(df, ["key"], "ts", ["x", "y"]), "x", "y"
    ) == [(0, 2), (3, 2), (6, 2)]


@pytest.fixture(scope="module")
def walks(spark):
    rng = random.Random(1)
    rows = [
        (key, step, rng.choice([_, _, _, step % 7]))
        for key in "ab"
        for step in rng.sample(range(-99, 300), 80)
    ]
    return spark.createDataFrame(rows, "key string, step int, x int")


@pytest.mark.parametrize("width", [1, 13, 1000])
def test_running_totals_are_independent_of_block_size(walks, width):
    totals_df = with_running_total(
        walks, ["key"], ["step"], floor(col("step") / width), F.abs("step")
    )
    steps, running, total = zip(
        *collect_sorted_rows(totals_df.where("key = 'b'"), "step", "running", "total")
    )
    assert list(running) == list(accumulate(map(abs, steps)))
    assert set(total) == {running[-1]}


@pytest.mark.parametrize("width", [None, 1, 13])
def test_nearest_known_values_are_independent_of_block_size(walks, width):
    rows, expected = collect_sorted_rows(walks), []
    for key, step, x in rows:
        known = [
            (value, row_step)
            for row_key, row_step, value in rows
            if row_key == key and value is not None
        ]
        before = [k for k in known if k[1] < step] or [(_, _)]
        after = [k for k in known if k[1] > step] or [(_, _)]
        expected.append((key, step, x, *before[-1], *after[0]))
    block = width and floor(col("step") / width)
    assert (
        collect_sorted_rows(with_nearest_known(walks, ["key"], "step", block, ["x"]))
        == expected
    )


def test_split_heavy_keys_isolates_skewed_key_and_preserves_rows(spark):
    df = spark.range(450_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id % 1000)) AS key"
    )
    regular, skewed = split_heavy_keys(df, ["key"])
    assert (
        collect_sorted_rows(skewed.keys) == [("hot",)]
        and skewed.heavy
        and not regular.heavy
    )
    assert_same_rows(regular.rows.union(skewed.rows).select("id", "key"), df)
    assert len(split_heavy_keys(regular.rows, ["key"])) == 1


def test_skewed_key_within_one_day_is_processed_in_multiple_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Timestamps are skewed toward the start of the day.
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", "timestamp_micros(id * id * 200) AS ts", "id"
    )
    numbered_df = add_time_positions(df, ["key"], "ts").where(
        "pos = id + 1 AND length = 20000"
    )
    group = KeyGroup(df.select("key").distinct(), df, heavy=True)
    neighbours_df = group.with_nearest_known(df, "ts", ["id"]).where(
        "nvl(id_before, -1) = id - 1"
    )
    for valid_df in (numbered_df, neighbours_df):
        partition_sizes = [
            count
            for _, count in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 20_000
            and len(partition_sizes) > 2
            and max(partition_sizes) < 11_000
        )


def test_unmatched_readings_are_filtered_before_shuffle(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    timeline = spark.range(2000).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id div 2 * 1800) AS ts", "id AS pos"
    )
    readings = spark.range(60_000).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id div 2 * 60) AS ts", "id AS x"
    )
    aligned_df = align_observations(readings, timeline, ["key"], "ts")
    tasks = (
        event.get("Task Metrics")
        for event in capture_spark_events(
            spark, tmp_path / "events", aligned_df.collect
        )
    )
    assert (
        4000
        <= sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in tasks
            if task
        )
        < 4020
    )
    assert_same_rows(aligned_df, readings.join(timeline, ["ts", "key"]))
    saturated_filter = BloomFilter(timeline, "ts", words=16)
    assert_same_rows(
        align_observations(
            readings, timeline, ["key"], "ts", instants=saturated_filter
        ),
        aligned_df,
    )


def test_append_horizon_adds_each_timestamp_once_per_key(spark):
    past_ts = utc_time("2022-01-01")
    future_ts = utc_time("2022-09-01")
    history = spark.createDataFrame(
        [("a", past_ts, 1.0)], "key string, ts timestamp, x double"
    )
    keys = spark.createDataFrame([("a",), ("b",)], "key string")
    horizon = spark.createDataFrame([(future_ts,), (future_ts,)], "ts timestamp")
    extended_df = append_horizon(history, keys, horizon, "ts")
    assert collect_sorted_rows(extended_df) == [
        ("a", past_ts, 1),
        ("a", future_ts, _),
        ("b", future_ts, _),
    ]


def test_alignment_requires_exact_timestamp_match(spark):
    def make_df(*steps):
        return spark.createDataFrame(
            [("a", utc_time("2021-01-01", step)) for step in steps],
            "key string, ts timestamp",
        )

    timeline = add_time_positions(make_df(0, 1, 900), ["key"], "ts")
    assert collect_sorted_rows(
        align_observations(make_df(0.3, 2, 900), timeline, ["key"], "ts"), "pos"
    ) == [(3,)]
