"""Tests for column expressions."""

import csv
import io
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from loadloom.functions.calendar import (
    calendar_fields,
    cyclic_encode,
    iso_year,
    season_flag,
)
from loadloom.functions.names import (
    decode_file_stem,
    encode_file_stem,
    folder_label,
    is_shortened,
    series_level,
)
from loadloom.functions.numeric import fill_missing, recompose_forecast, residual
from loadloom.functions.timestamps import (
    DAY,
    local_day_minutes,
    parse_timestamp,
    strip_timezone,
    truncate_time,
)
from tests.support import utc_time


def evaluate(spark, column_fn, values, data_type):
    """Evaluate a single-column expression on each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


def test_parse_timestamp_converts_valid_strings_to_utc(spark):
    cases = {
        "2021-01-03T12:30:00+01:00": utc_time("2021-01-03 11:30"),
        "2021-10-31 02:30:00+02:00": utc_time("2021-10-31 00:30"),
        "2021-10-31 02:30:00+01:00": utc_time("2021-10-31 01:30"),
        "2020-02-29 23:59:59-00:30": utc_time("2020-03-01 00:29:59"),
        "2021-06-01 08:00:00Z": utc_time("2021-06-01 08:00"),
        "2021-06-01 08:00:00": utc_time("2021-06-01 08:00"),
    }
    assert evaluate(spark, parse_timestamp, cases, "string") == list(cases.values())


def test_parse_timestamp_returns_null_for_invalid_strings(spark):
    out_of_range = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 00:00:60",
        "2021-01-01 00:00:00+25:00",
    ]
    malformed = [
        "2021-01-01",
        "2021-1-1 00:00:00",
        " 2021-01-01 00:00:00",
        "2021-01-01 00:00:00\n",
        "now",
        "",
        None,
    ]
    invalid_values = [
        *out_of_range,
        *malformed,
        "2021-01-01 00:00:00.5",
        "2021-01-01 00:00:00+0100",
    ]
    assert evaluate(spark, parse_timestamp, invalid_values, "string") == [None] * len(
        invalid_values
    )


def test_calendar_fields_match_python_datetime(spark):
    timestamps = [
        utc_time("1969-12-25") + step * timedelta(days=9, hours=7, seconds=61.5)
        for step in range(2200)
    ]
    timestamps += [
        utc_time("2021-01-03 23:59:59.999999"),
        utc_time("2018-12-31"),
        utc_time("1969-12-31 23:59:59.5"),
    ]
    fields = evaluate(
        spark,
        lambda x: array(*calendar_fields(x).values(), iso_year(x)),
        timestamps,
        "timestamp",
    )
    assert fields == [
        [
            t.year,
            t.month,
            t.isocalendar().week,
            t.isoweekday(),
            t.hour,
            t.minute,
            t.isocalendar().year,
        ]
        for t in timestamps
    ]


def test_truncate_time_and_strip_timezone_use_utc(spark):
    timestamps = [utc_time("2021-05-01 01:30:07.123456"), utc_time("1969-12-31 23:00")]
    days = evaluate(spark, lambda x: truncate_time(x, DAY), timestamps, "timestamp")
    assert days == [utc_time("2021-05-01"), utc_time("1969-12-31")]
    assert evaluate(spark, strip_timezone, timestamps, "timestamp")[0] == datetime(
        2021, 5, 1, 1, 30, 7, 123456
    )


def test_local_day_minutes_handles_dst_transitions(spark):
    days = [date(2021, 3, 28), date(2021, 3, 29), date(2021, 10, 31)]
    assert evaluate(
        spark, lambda x: local_day_minutes(x, "Europe/Paris"), days, "date"
    ) == [1380, 1440, 1500]


def test_season_flag_can_span_year_boundary(spark):
    months = range(1, 13)
    assert evaluate(spark, season_flag, months, "int") == [
        month in (11, 12, 1, 2, 3, 4) for month in months
    ]
    assert evaluate(spark, lambda x: season_flag(x, 6, 8), months, "int") == [
        month in (6, 7, 8) for month in months
    ]


def test_cyclic_encoding_is_a_sine(spark):
    assert evaluate(
        spark, lambda x: cyclic_encode(x, 24), [2, 6, 10, 24], "int"
    ) == pytest.approx([0.5, 1, 0.5, 0])


def test_only_missing_values_are_filled(spark):
    assert evaluate(
        spark, lambda x: fill_missing(x, lit(9.0)), [0.0, None, float("nan")], "double"
    ) == [0, 9, 9]


def test_recompose_forecast_inverts_residual(spark):
    def round_trip(load):
        return recompose_forecast(lit(100.0), residual(load, lit(100.0)))

    assert evaluate(spark, round_trip, [-5.0, 130.0, None], "double") == [-5, 130, None]


def test_metro_marker_is_case_sensitive(spark):
    names = ["Ker Métropole", "métropole", "Metropole"]
    assert evaluate(spark, series_level, names, "string") == [
        "metro",
        "region",
        "region",
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(max_size=150), max_size=20))
def test_file_stems_are_valid_unique_and_reversible_unless_truncated(spark, names):
    names = [
        *names,
        "",
        "..",
        "_a",
        "a/b:c",
        "100%25",
        "%/",
        "%2Eipynb_checkpoints",
        "a.ipynb_checkpoints",
        "é" * 400,
    ]
    stems = evaluate(spark, encode_file_stem, names, "string")
    decoded, truncated = (
        evaluate(spark, column_fn, stems, "string")
        for column_fn in (decode_file_stem, is_shortened)
    )
    assert all(
        is_truncated or actual == name
        for name, actual, is_truncated in zip(names, decoded, truncated)
    ) and not any(truncated[-9:-1])
    assert len(set(stems)) == len(set(names))
    assert all(
        len(f"{stem}.csv".encode()) <= 255 and not {"/", ":", "\0"} & set(stem)
        for stem in stems
    )


def test_folder_labels_do_not_collide_for_similar_names(spark):
    labels = evaluate(
        spark,
        folder_label,
        ["07", "7", "é", "è", "", None, "none", "x" * 999],
        "string",
    )
    assert len(set(labels)) == 8 and max(map(len, labels)) < 64
