"""Tests that shuffle volume stays low and partition counts scale with input size. All data is synthetic."""

import random
from collections.abc import Callable
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from loadloom.operators import scaling, timeline, versions
from loadloom.plans import current
from loadloom.sources import scratch
from loadloom.sources.inputs import Inputs
from loadloom.streaming import loads
from tests.support import (
    assert_same_rows,
    utc_time,
    capture_spark_events,
    collect_sorted_rows,
)
from tests.world import write_tables

STEPS, REGIONS, STATIONS = 1000, 2, 12


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write inputs with half-hourly regional loads and station reports every 90 minutes, plus a few corrected reports."""
    rng, reports = random.Random(1), []
    for station, step in product(range(STATIONS), [*range(0, STEPS, 3), 30, 600]):
        metadata = {
            "numer_sta": f"{station:08d}",
            "code_dep": str(station),
            "nom_reg": f"Region {station % REGIONS}",
        }
        values = {
            name: rng.randrange(100) / 10 for name in ("temp_c", "humidity", "wind_ms")
        }
        reports.append(
            {
                "obs_id": len(reports),
                "date_utc": utc_time("2021-01-01", step),
                **metadata,
                **values,
            }
        )
    load_keys = enumerate(product(range(REGIONS), range(STEPS)))
    rows_by_table = {
        "weather_obs": reports,
        "load_history": [
            (n, f"Region {region}", n % 97, utc_time("2021-01-01", step))
            for n, (region, step) in load_keys
        ],
        "departments": [
            {"coddep": str(n), "codreg": str(n % REGIONS), "ptot": n + 1}
            for n in range(STATIONS)
        ],
        "covered_departments": [(str(n),) for n in range(STATIONS)],
        "forecast_horizon": [(utc_time("2022-01-01"),)],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)


@pytest.fixture
def shuffled_kb(spark, tmp_path, setting) -> Callable:
    """Measure an action's shuffle writes in kB, with a 1-byte broadcast threshold to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "1")

    def measure(action: Callable) -> float:
        tasks = (
            event.get("Task Metrics")
            for event in capture_spark_events(spark, tmp_path / "events", action)
        )
        return (
            sum(
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                for task in tasks
                if task
            )
            / 1000
        )

    return measure


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("words", [1, 1000])
def test_deduplication_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("loadloom.operators.bloom.MOST_WORDS", words)
    df = spark.range(900).selectExpr(
        "id", "id % 800 AS step", "nullif(id % 4, 0) AS owner", "string(id) AS x"
    )
    duplicated_df = df.union(df.where("id % 50 = 0"))
    key_cols = ["step", "owner"]
    assert_same_rows(
        versions.get_latest_wide_records(duplicated_df, key_cols, "id"),
        df.where("id >= 100"),
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "LOOKUP_BYTES", 1000)
    small_join, large_join = (
        spark.range(5).join(scratch.materialize_lookup(spark.range(n)), "id")
        for n in (10, 100)
    )
    assert "Broadcast" in get_executed_plan(
        small_join
    ) and "Broadcast" not in get_executed_plan(large_join)


def test_standardize_joins_scalers_without_shuffling_input(spark, shuffled_kb):
    df = spark.range(20_000).selectExpr("id % 10 AS key", "sqrt(id) AS x")
    scalers = scaling.fit_standard_scalers(df, ["key"], ["x"])
    assert (
        shuffled_kb(lambda: scaling.standardize(df, scalers, ["key"], ["x"]).toArrow())
        < 20
    )


def test_cross_join_with_long_axis_does_not_broadcast_keys(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "10k")
    joined_df = timeline.cross_join_axis(
        spark.range(20).toDF("key"), spark.range(3000).toDF("line"), col("line")
    )
    assert (
        joined_df.toArrow().num_rows == 60_000
        and "BuildLeft" not in get_executed_plan(joined_df)
    )


@pytest.mark.parametrize(
    ("kind", "most_kb"),
    [
        (loads.SeasonalProfile, 85),
    ],
)
def test_incremental_merge_stays_within_shuffle_budget(
    spark, tables, tmp_path, shuffled_kb, kind, most_kb
):
    job = kind(Inputs(spark, tables), tmp_path / "job")
    source_df = job.inputs[kind.source]
    in_first_batch = expr("unix_seconds(date_utc) div 86400 % 2 = 0")
    job.apply(source_df.where(in_first_batch), 1)
    assert shuffled_kb(lambda: job.apply(source_df.where(~in_first_batch), 2)) < most_kb


def test_upsert_requires_newer_version_than_latest_stored(spark):
    schema = "key string, id bigint, x string"
    stored_df = spark.createDataFrame(
        [("a", 1, "p"), ("a", 5, "q"), ("b", 1, "r"), ("b", 2, None)], schema
    )
    incoming_df = spark.createDataFrame(
        [("a", 3, "s"), ("b", 3, "t"), ("b", 4, "u"), *[("c", 1, "v")] * 2], schema
    )
    upserts_df = versions.get_records_to_upsert(incoming_df, stored_df, ["key"], "id")
    assert collect_sorted_rows(upserts_df) == [
        ("b", 4, "u", {"id": 2, "x": None}),
        ("c", 1, "v", None),
    ]


@pytest.mark.parametrize(
    "step",
    [
        current.current_loads,
        current.series_instants,
    ],
)
def test_partition_count_scales_with_load_row_count(spark, tables, monkeypatch, step):
    monkeypatch.setattr("loadloom.operators.skew.GATHERED_ROWS", 100)
    assert step(Inputs(spark, tables)).rdd.getNumPartitions() == REGIONS * STEPS // 100
