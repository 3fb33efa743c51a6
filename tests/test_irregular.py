"""Validate nearest-timestamp alignment and trailing means against hand-computed and brute-force results."""

import random
from datetime import timedelta
from statistics import fmean

import pytest

from loadloom.operators.timeline import align_nearest
from loadloom.operators.trailing import with_trailing_means
from tests.support import capture_spark_events, collect_sorted_rows


def make_timestamped_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema).selectExpr(
        "* EXCEPT (second)", "timestamp_seconds(second) AS ts"
    )


def collect_nearest_readings(spark, readings, timeline_rows, tolerance_seconds):
    readings = make_timestamped_df(
        spark, readings, "key string, source int, second long, value double"
    )
    timeline_df = make_timestamped_df(spark, timeline_rows, "key string, second long")
    aligned_df = align_nearest(
        readings,
        timeline_df,
        ["key"],
        ["source"],
        "ts",
        timedelta(seconds=tolerance_seconds),
    )
    return collect_sorted_rows(
        aligned_df.selectExpr(
            "key", "source", "unix_seconds(ts)", "offset_us div 1000000", "value"
        )
    )


def collect_trailing_means(spark, rows, window_seconds):
    df = make_timestamped_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "id int, key string, second long, value double",
    )
    means_df = with_trailing_means(
        df, ["key"], "ts", "value", {"past": timedelta(seconds=window_seconds)}
    )
    return [
        row[1:] for row in collect_sorted_rows(means_df, "id", "n_past", "mean_past")
    ]


def test_tolerance_is_inclusive_and_ties_prefer_earlier_reading(spark):
    readings = [
        ("a", 1, -5, 1.0),
        ("a", 1, 5, 2.0),
        ("a", 1, 110, None),
        ("a", 2, 111, 4.0),
        (None, 1, 0, 5.0),
    ]
    assert collect_nearest_readings(
        spark, readings, [("a", 0), ("a", 100), ("b", 0)], 10
    ) == [
        ("a", 1, 0, -5, 1.0),
        ("a", 1, 100, 10, None),
    ]
    assert collect_nearest_readings(spark, readings, [], 10) == []


@pytest.mark.parametrize("seconds", [0, 7])
def test_nearest_readings_match_brute_force(spark, seconds):
    rng = random.Random(seconds)
    time_range = range(-200, 200)
    source_keys = [(key, source) for key in "ab" for source in (1, 2)]
    readings = [
        (*source_key, second, rng.random())
        for source_key in source_keys
        for second in rng.sample(time_range, 40)
    ]
    timeline_rows = [
        (key, second) for key in "ab" for second in rng.sample(time_range, 60)
    ]
    expected = []
    for key, ts in timeline_rows:
        for source in (1, 2):
            candidates = [
                (row[2] - ts, row[3]) for row in readings if row[:2] == (key, source)
            ]
            distance, *nearest = min(
                (abs(offset), offset, value) for offset, value in candidates
            )
            expected += [(key, source, ts, *nearest)] * (distance <= seconds)
    assert (
        collect_nearest_readings(spark, readings, timeline_rows, seconds)
        == sorted(expected)
        != []
    )


def test_trailing_window_excludes_start_and_keeps_precision_after_outlier(spark):
    values = {0: 1e15, 10: 0.25, 15: None, 19: 0.5, 20: 1.0, 40: float("nan")}
    actual = collect_trailing_means(spark, [("a", *row) for row in values.items()], 10)
    assert actual == [(1, 1e15), (1, 0.25), (1, 0.25), (2, 0.375), (2, 0.75), (0, None)]
    assert collect_trailing_means(spark, [], 10) == []


def test_trailing_means_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), rng.randrange(-150, 150), rng.uniform(-20, 40))
        for _ in range(500)
    ]
    windows = [
        [
            value
            for row_key, ts, value in rows
            if row_key == key and end - 45 < ts <= end
        ]
        for key, end, _ in rows
    ]
    counts, means = zip(*collect_trailing_means(spark, rows, 45))
    assert list(counts) == list(map(len, windows)) and means == pytest.approx(
        list(map(fmean, windows)), abs=1e-10
    )


def test_hot_key_within_one_window_is_split_across_tasks(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(8000).selectExpr(
        "'hot' AS key", "timestamp_millis(id) AS ts", "double(id) AS value"
    )
    means_df = with_trailing_means(
        df, ["key"], "ts", "value", {"day": timedelta(days=1)}
    )
    actual = []
    events = capture_spark_events(
        spark,
        tmp_path / "log",
        lambda: actual.extend(means_df.select("n_day", "mean_day").collect()),
    )
    tasks = [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    records_per_task = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    assert sorted(actual) == [(n + 1, n / 2) for n in range(8000)]
    assert (
        max(records_per_task) < 0.7 * sum(records_per_task)
        and sum(records_per_task) < 2.1 * 8000
    )
