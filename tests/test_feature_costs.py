"""Check that wide rows are not shuffled and task size stays bounded as tables grow. All data is synthetic."""

import random
from collections.abc import Callable
from itertools import product

import pytest
from pyspark.sql.functions import expr
from loadloom.operators import timeline, versions
from loadloom.plans import current
from loadloom.plans.features.dataset import Dataset
from loadloom.plans.weather.panel import Panel
from loadloom.settings import Settings
from loadloom.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    utc_time,
    capture_spark_events,
    collect_sorted_rows,
)
from tests.world import random_network, write_tables

STEPS, HORIZON, REGIONS, STATIONS = 1500, 40, 4, 8


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write input tables with one metro and two stations per region, each reporting every three hours."""
    rng, reports = random.Random(1), []
    for station, step in product(range(STATIONS), range(0, STEPS, 6)):
        site = {
            "numer_sta": str(station),
            "code_dep": str(station),
            "nom_reg": f"Region {station % REGIONS}",
        }
        values = {name: rng.randrange(100) / 10 for name in Settings().measures}
        reports.append(
            {
                "obs_id": len(reports),
                "date_utc": utc_time("2021-01-01", step),
                **site,
                **values,
            }
        )
    load_keys = enumerate(
        product([*(f"Region {n}" for n in range(REGIONS)), "Métropole 0"], range(STEPS))
    )
    flags = {f"vacances_zone_{zone}": zone == "a" for zone in "abc"}
    layers = random_network(random.Random(2), [2, 4, 1])
    model = {
        "saved_at": utc_time("2021-12-01"),
        "feature_names": ["temp_c", "baseline"],
        "layers": layers,
    }
    rows_by_table = {
        "weather_obs": reports,
        "load_history": [
            (n, series, rng.randrange(999), utc_time("2021-01-01", step))
            for n, (series, step) in load_keys
        ],
        "departments": [
            {"coddep": str(n), "codreg": str(n % REGIONS), "ptot": n + 1}
            for n in range(STATIONS)
        ],
        "covered_departments": [(str(n),) for n in range(STATIONS)],
        "metro_stations": [("Métropole 0", "Region 0", "0")],
        "school_holidays": [
            {"date_day": utc_time("2021-01-01", 48 * day).date(), **flags}
            for day in range(400)
        ],
        "forecast_horizon": [
            (utc_time("2022-01-10", step),) for step in range(HORIZON)
        ],
        "saved_models": [{"series": f"Region {n}", **model} for n in range(REGIONS)],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)


@pytest.fixture
def task_metrics(spark, tmp_path, setting) -> Callable:
    """Return a function that collects an action's task metrics, with auto-broadcast off to mimic large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "1")

    def collect_metrics(action: Callable) -> list[dict]:
        events = capture_spark_events(spark, tmp_path / "events", action)
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_metrics


def shuffled_kb(tasks: list[dict]) -> float:
    return (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        / 1000
    )


def shuffled_rows(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def written_rows(tasks: list[dict]) -> int:
    return sum(task["Output Metrics"]["Records Written"] for task in tasks)


def test_stored_features_are_grouped_by_series_without_a_shuffle(
    spark, tables, task_metrics
):
    counts_df = Dataset.build(Inputs(spark, tables)).history.groupBy("series").count()
    assert shuffled_kb(task_metrics(counts_df.collect)) == 0
    assert collect_sorted_rows(counts_df) == [
        (f"Region {n}", STEPS) for n in range(REGIONS)
    ]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_metro_panel_stores_only_metro_stations_but_selects_measures_by_region(
    spark, tables
):
    inputs = Inputs(spark, tables)
    reports_df = inputs["weather_obs"].selectExpr(
        "* EXCEPT (wind_ms)", "if(numer_sta = '0', wind_ms, NULL) AS wind_ms"
    )
    panel = Panel.build(inputs.replacing(weather_obs=reports_df), "metros")
    assert set(panel.manifest.first().measures) == set(Settings().measures) - {
        "wind_ms"
    }
    assert set(collect_sorted_rows(panel.readings, "numer_sta")) == {("0",)}


def test_timestamp_encoding_preserves_microsecond_precision(spark):
    df = spark.range(-50, 50).selectExpr(
        "id", "timestamp_micros(nullif(id, 7) * 987654321012345) AS ts"
    )
    assert_same_rows(
        timeline.repartition_with_encoded_time(
            df, "ts", lambda encoded_df: encoded_df.repartition(3, "id")
        ),
        df,
    )


def test_timestamp_encoding_reduces_shuffle_size(spark, task_metrics):
    def repartition_by_key(df):
        return df.repartition(2, "key")

    input_df = spark.range(STEPS, numPartitions=1).selectExpr(
        "id div 500 AS key", "timestamp_seconds(id * 10800) AS ts"
    )
    tasks = task_metrics(
        lambda: [
            df.toArrow()
            for df in (
                repartition_by_key(input_df),
                timeline.repartition_with_encoded_time(
                    input_df, "ts", repartition_by_key
                ),
            )
        ]
    )
    plain_kb, encoded_kb = filter(None, (shuffled_kb([task]) for task in tasks))
    assert encoded_kb < 0.8 * plain_kb


def test_load_timelines_stay_within_shuffle_budget(spark, tables, task_metrics):
    assert (
        shuffled_kb(
            task_metrics(
                current.build_timelines(Inputs(spark, tables), "residual").toArrow
            )
        )
        < 110
    )


def test_deduplication_avoids_shuffling_every_report(spark, tables, task_metrics):
    inputs = Inputs(spark, tables)
    tasks = task_metrics(lambda: current.current_readings(inputs).toArrow())
    assert shuffled_rows(tasks) < inputs["weather_obs"].count() / 10


@pytest.mark.parametrize("step_us", [1, 600_000_000, 3_600_000_000, 3_600_000_001])
def test_selects_latest_record_for_any_version_count_and_timestamp(spark, step_us):
    ts_expr = f"timestamp_micros(nullif(id div 2, 25) * {step_us}) AS ts"
    latest_df = (
        spark.range(-900, 900)
        .where("id != -1")
        .selectExpr("id", ts_expr, "nullif(pmod(id, 2), 0) AS owner")
    )
    age_expr = expr("explode(sequence(0, if(id % 51 = 0, pmod(id div 51, 6), 0)))")
    records_df = latest_df.withColumn("age", age_expr).withColumn(
        "id", expr("id - age")
    )
    assert_same_rows(
        versions.get_latest_wide_records(records_df, ["ts", "owner"], "id").drop("age"),
        latest_df,
    )


def test_split_region_readings_are_shuffled_once(
    spark, tables, task_metrics, monkeypatch
):
    monkeypatch.setattr("loadloom.plans.weather.panel.WHOLE_BLOCKS", 0)
    grid_df = Panel.build(
        Inputs(spark, tables).measuring("temp_c"), "regions"
    ).station_grid()
    assert shuffled_rows(task_metrics(grid_df.toArrow)) < 1.1 * STATIONS * STEPS / 6
