"""Shared test helpers."""

import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadloom.sources.files import Location
from loadloom.statements import load_statement

TOLERANCE = 1e-8


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc_time(timestamp: str, half_hours: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC, optionally offset by a number of half hours."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC) + timedelta(
        minutes=30 * half_hours
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_statement_arrow(name: str, folder: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `folder` and return an Arrow table."""
    with connect_duckdb(folder) as connection:
        return connection.sql(load_statement(name)).to_arrow_table()


def run_statement_pandas(name: str, folder: str) -> pd.DataFrame:
    return run_statement_arrow(name, folder).to_pandas()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table: str, batch: int | None = None) -> Iterator[None]:
    """Simulate a crash after a batch of `table` is written, but before the folder rename that commits it."""
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if f"/{table}/run=" in str(target) and (
            batch is None or str(target).endswith(f"/batch={batch}")
        ):
            raise SimulatedCrash(table)
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        yield


def capture_spark_events(spark, folder: Path, action: Callable) -> list[dict]:
    """Run `action` and return the Spark event log entries it produces."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    folder.mkdir()
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), log_uri, log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return list(
        map(json.loads, (folder / "log").read_text(encoding="utf-8").splitlines())
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by their columns from left to right, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*range(1, len(selected_df.columns) + 1)).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    excluded_type_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in excluded_type_checks)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, TOLERANCE, TOLERANCE, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats must match within `TOLERANCE` and not be NaN."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])
