"""Tests for streaming jobs with out-of-order data, redelivery and crashes. All file contents are synthetic."""

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from loadloom.sources.inputs import Inputs
from loadloom.streaming.loads import LoadAlerts, LoadFileIngest, SeasonalProfile
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    utc_time,
    collect_sorted_rows,
    run_statement_arrow,
    stopping_before_commit,
)
from tests.world import NORTH_REGION, write_tables


def report(obs_id: int, ts, **values) -> dict:
    base_fields = {"obs_id": obs_id, "date_utc": ts, "received_at": ts}
    return {
        "numer_sta": "002",
        "nom_reg": NORTH_REGION,
        "code_dep": "2A",
        **base_fields,
        **values,
    }


def make_batch(spark, folder, table_name: str, rows: list[dict]):
    return Inputs(spark, write_tables(folder, {table_name: rows}))[table_name]


def test_stream_compacts_into_new_runs_and_recovers_from_crashes(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(SeasonalProfile, "batches_per_run", 3)
    inputs = Inputs(spark, awkward)
    batch_id_col = pmod(xxhash64("load_id"), lit(7)) + 1
    crashes = {
        3: stopping_before_commit("profile"),
        6: stopping_before_commit("profile", batch=6),
    }
    for batch_id in range(1, 8):
        batch_df = inputs["load_history"].where(batch_id_col == batch_id)
        if batch_id in crashes:
            with crashes[batch_id], pytest.raises(SimulatedCrash):
                SeasonalProfile(inputs, tmp_path).process(batch_df, batch_id)
        (job := SeasonalProfile(inputs, tmp_path)).process(batch_df, batch_id)
    for table in (job.profile, job.loads.table):
        assert (table.runs(), table.batches()) == ([0, 1, 2], [5, 6, 7])
    assert_same_rows(
        job.result(), run_statement_arrow("stream_seasonal_baseline", awkward)
    )


def test_correction_retracts_alert_and_stale_record_is_ignored(
    spark, awkward, tmp_path
):
    job = LoadAlerts(Inputs(spark, awkward), tmp_path)
    updates = [
        (5, 99_999.0, [(5, "high")]),
        (7, None, []),
        (6, -99_999.0, []),
        (8, -99_999.0, [(8, "low")]),
    ]
    for batch_id, (load_id, load, expected) in enumerate(updates, start=1):
        record = {
            "load_id": load_id,
            "series": NORTH_REGION,
            "date_utc": utc_time("2021-01-05"),
            "load_mw": load,
        }
        job.apply(
            make_batch(spark, tmp_path / str(batch_id), "load_history", [record]),
            batch_id,
        )
        assert collect_sorted_rows(job.result(), "load_id", "direction") == expected


def test_ingests_csv_files_from_watched_directory(spark, awkward, tmp_path):
    job = LoadFileIngest(Inputs(spark, awkward), tmp_path)
    landing_dir = tmp_path / "csv"
    landing_dir.mkdir()
    csv_files = {
        "12-new.csv": 'date,"Ys, Nord"\r\n2021-01-01 01:00:00+01:00,5\r\nbroken\r\n',
        "7 old.csv": 'date,Ker,"Ys, Nord"\n2021-01-01 00:00:00,1,2\n',
        "12-again.csv": 'date,"Ys, Nord"\r\n2021-01-01 01:00:00+01:00,5\r\nbroken\r\n',
    }
    for name, text in csv_files.items():
        (landing_dir / name).write_bytes(text.encode())
        job.watch_csv(str(landing_dir), availableNow=True).awaitTermination()
    assert collect_sorted_rows(job.result()) == [
        ("Ker", utc_time("2021-01-01"), 1, 7, 1),
        ("Ys, Nord", utc_time("2021-01-01"), 5, 12, 2),
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "file_id", "line_no", "reason"
    ) == [(12, 2, "wrong_width")]
