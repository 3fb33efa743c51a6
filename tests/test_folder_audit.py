"""Tests for detecting malformed lines in feature files. All files and errors are synthetic."""

import pytest

from loadloom import cli
from loadloom.sources.table import Table
from tests.support import utc_time, collect_sorted_rows


def write_files(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_line_numbers_are_correct_when_file_spans_partitions(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.files.maxPartitionBytes", "20k")
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    lines = [
        f"{n},{utc_time('2021-01-01', n):%F %T},{n if n % 700 else 'x'}"
        for n in range(1, 3001)
    ]
    cli.main(
        [
            "audit",
            write_files(tmp_path / "csv", {"Ys": [",date,x", *lines]}),
            f"--output={tmp_path}",
        ]
    )
    assert collect_sorted_rows(
        Table(spark, tmp_path / "bad_lines").read(), "line_no"
    ) == [(700,), (1400,), (2100,), (2800,)]
