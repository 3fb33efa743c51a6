"""Tests that rows read per micro-batch do not grow with stored history. All data is synthetic."""

from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pytest

from loadloom.sources.inputs import Inputs
from loadloom.streaming.loads import LoadAlerts, SeasonalProfile
from tests.support import utc_time, capture_spark_events
from tests.world import write_tables

STATION = {"numer_sta": "1", "nom_reg": "R", "code_dep": "A", "mois_de_l_annee": 1}


def count_rows_read(spark, folder: Path, action: Callable) -> int:
    """Return the number of rows an action reads from files, according to the Spark event log."""
    events = capture_spark_events(spark, folder, action)
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def make_tables(weeks: int) -> dict[str, list]:
    """Build inputs for a region and its metro, with `weeks` weeks of history in each of two years.

    Each year includes its last four weeks; any remaining weeks start in January.
    """
    steps = [*range(4 * 336), *range((56 - weeks) * 336, 52 * 336)]
    timestamps = [
        utc_time(f"{year}-12-31 22:30", -step)
        for year in (2020, 2021)
        for step in steps
    ]
    load_keys = [(series, ts) for series in ("R", "Métropole") for ts in timestamps]
    return {
        "weather_obs": [
            {"obs_id": n, "date_utc": ts, "temp_c": n % 9, **STATION}
            for n, ts in enumerate(timestamps)
        ],
        "load_history": [
            (n, series, n % 50, ts) for n, (series, ts) in enumerate(load_keys)
        ],
        "forecast_horizon": [(utc_time("2022-01-01", step),) for step in range(10)],
        "metro_stations": [("Métropole", "R", "1")],
        "departments": [{"coddep": "A", "codreg": "1", "ptot": 5}],
        "covered_departments": [("A",)],
        "school_holidays": [
            (date(2020, 1, 1) + timedelta(days), False, False, False)
            for days in range(740)
        ],
        "saved_models": [
            {
                "series": "R",
                "feature_names": ["temp_c"],
                "layers": [{"weight": [1.0], "bias": [0.0]}],
            }
        ],
    }


@pytest.mark.parametrize("kind", [SeasonalProfile, LoadAlerts])
def test_single_row_batch_read_cost_does_not_grow_with_history(spark, tmp_path, kind):
    new_records = {
        "weather_obs": [
            {
                "obs_id": 10**6,
                "date_utc": utc_time("2022-01-01", 3),
                "temp_c": 4,
                **STATION,
            }
        ],
        "load_history": [(10**6, "R", 999, utc_time("2021-12-30"))],
    }
    batch_df = Inputs(spark, write_tables(tmp_path / "batch", new_records))[kind.source]
    rows_read = []
    for weeks in (4, 40):
        inputs = Inputs(
            spark, write_tables(tmp_path / f"tables{weeks}", make_tables(weeks))
        )
        job = kind(inputs, tmp_path / f"job{weeks}")
        job.apply(inputs[kind.source], 1)
        rows_read.append(
            count_rows_read(
                spark, tmp_path / f"events{weeks}", lambda: job.apply(batch_df, 2)
            )
        )
    assert 0 < rows_read[1] < 1.1 * rows_read[0]
