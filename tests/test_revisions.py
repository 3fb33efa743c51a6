"""Tests for forecast file compression and comparison. All file contents are synthetic."""

import bz2
import gzip
import zlib

import pytest

from loadloom import cli
from loadloom.plans.forecast.revisions import compare_forecast_csvs
from loadloom.sources.table import Table
from tests.support import utc_time, collect_sorted_rows

CODECS = {
    "gz": (gzip.decompress, lambda: zlib.decompressobj(wbits=31)),
    "bz2": (bz2.decompress, bz2.BZ2Decompressor),
}


def test_comparison_joins_on_series_and_timestamp(spark, tmp_path):
    old_lines = [
        "when,pred_Ys,pred_Ker,pred_Gone,note",
        "2022-01-01 00:00:00,10,5,1,",
        "2022-01-01 00:30:00,20,,,",
        "2022-01-01 01:00:00,30,7,,only here",
        "soon,0,0,0,",
    ]
    new_lines = [
        "pred_New,pred_Ker,pred_Ys,when",
        ",999,999,2022-01-01 00:30:00",
        ",6,16,2022-01-01 01:30:00+01:00",
        ",5.0000000001,12,2022-01-01T00:00:00Z",
    ]
    for name, lines in {"old": old_lines, "new": new_lines}.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(
        compare_forecast_csvs(
            spark, f"{tmp_path}/old.csv", f"{tmp_path}/new.csv", tmp_path, "when"
        )
    ) == [
        ("Gone", True, False, 0, 0, 0, 1, None, None),
        (
            "Ker",
            True,
            True,
            1,
            0,
            1,
            1,
            pytest.approx(0, abs=1e-9),
            pytest.approx(0, abs=1e-9),
        ),
        ("New", False, True, 0, 0, 0, 0, None, None),
        ("Ys", True, True, 2, 2, 0, 1, -1, 4),
    ]
    assert collect_sorted_rows(Table(spark, tmp_path / "revised_cells").read()) == [
        ("Gone", utc_time("2022-01-01"), 1, None, "withdrawn"),
        ("Ker", utc_time("2022-01-01", 1), None, 6, "added"),
        ("Ker", utc_time("2022-01-01", 2), 7, None, "withdrawn"),
        ("Ys", utc_time("2022-01-01"), 10, 12, "changed"),
        ("Ys", utc_time("2022-01-01", 1), 20, 16, "changed"),
        ("Ys", utc_time("2022-01-01", 2), 30, None, "withdrawn"),
    ]


def test_cli_compares_header_only_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    for name in ("Ker", "Ys"):
        (tmp_path / f"{name}.csv").write_text(f"date_text,pred_{name}\n")
    cli.main(
        ["compare", f"{tmp_path}/Ker.csv", f"{tmp_path}/Ys.csv", f"--output={tmp_path}"]
    )
    report = Table(spark, tmp_path / "forecast_revisions").read()
    assert collect_sorted_rows(report, "series", "in_old", "in_new", "n_added") == [
        ("Ker", True, False, 0),
        ("Ys", False, True, 0),
    ]
