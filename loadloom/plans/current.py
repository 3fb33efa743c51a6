"""Current state of the weather and load feeds after applying corrections and removing duplicates."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadloom.functions.calendar import calendar_fields
from loadloom.operators.baseline import with_baseline
from loadloom.operators.relational import (
    filter_from_date,
    filter_in_list,
    project_columns,
)
from loadloom.operators.skew import (
    KeyGroup,
    apply_per_key_group,
    split_heavy_keys,
    get_partition_count,
)
from loadloom.operators.timeline import (
    append_horizon,
    repartition_with_encoded_time,
    join_day_calendar,
    add_time_positions,
)
from loadloom.operators.versions import (
    get_latest_wide_records,
    get_latest_records,
    split_latest_records,
)
from loadloom.sources.inputs import Inputs
from loadloom.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_lookup,
)
from loadloom.sources.table import Table

# The timestamp comes first because Spark sorts fastest when the leading column is numeric.
READING_KEY = ["date_utc", "numer_sta"]
LOAD_KEY = ["date_utc", "series"]
# Station report columns that are not used by any feature.
UNUSED_WEATHER_COLUMNS = (
    "code_reg",
    "latitude",
    "longitude",
    "dd",
    "temps_present",
    "received_at",
)


def get_weather_reports(inputs: Inputs) -> DataFrame:
    """Return all station reports without the unused columns."""
    return inputs["weather_obs"].drop(*UNUSED_WEATHER_COLUMNS)


def get_load_records(inputs: Inputs) -> DataFrame:
    """Return all load records without the `received_at` column."""
    return project_columns(inputs["load_history"], drop=["received_at"])


def current_readings(inputs: Inputs) -> DataFrame:
    """Return the report with the highest id per station and timestamp, even if an older one is more complete."""
    return get_latest_wide_records(get_weather_reports(inputs), READING_KEY, "obs_id")


def get_regional_readings(inputs: Inputs) -> DataFrame:
    """Return the current readings that have a non-null region."""
    return current_readings(inputs).where(col("nom_reg").isNotNull())


def current_loads(inputs: Inputs) -> DataFrame:
    """Return the record with the highest id per series and timestamp, even if its load is null."""
    return apply_per_key_group(
        get_load_records(inputs),
        ["series"],
        lambda group: get_latest_records(group.gather(group.rows), LOAD_KEY, "load_id"),
    )


def known_loads(inputs: Inputs) -> DataFrame:
    """Return the current non-null loads with their calendar fields."""
    return (
        current_loads(inputs)
        .where(col("load_mw").isNotNull())
        .withColumns(calendar_fields("date_utc"))
    )


def resolve_reports(inputs: Inputs, folder: str) -> DataFrame:
    """Return the current readings and write duplicate and superseded reports to the `set_aside_reports` table."""
    readings, discarded_df = split_latest_records(
        get_weather_reports(inputs), READING_KEY, "obs_id"
    )
    Table(inputs.spark, f"{folder}/set_aside_reports").overwrite(discarded_df)
    return readings


def write_discarded_loads(inputs: Inputs, folder: str) -> None:
    """Write duplicate and superseded load records to the `set_aside_loads` table."""
    _, discarded_df = split_latest_records(
        get_load_records(inputs), LOAD_KEY, "load_id"
    )
    Table(inputs.spark, f"{folder}/set_aside_loads").overwrite(discarded_df)


def _get_latest_loads(inputs: Inputs, group: KeyGroup) -> DataFrame:
    df = append_horizon(group.rows, group.keys, inputs["forecast_horizon"], "date_utc")
    return get_latest_records(
        repartition_with_encoded_time(df, "date_utc", group.gather), LOAD_KEY, "load_id"
    ).drop("load_id")


def series_instants(inputs: Inputs) -> DataFrame:
    """Return one row per series and history or horizon timestamp, with the current load if there is one."""
    return apply_per_key_group(
        get_load_records(inputs),
        ["series"],
        lambda group: _get_latest_loads(inputs, group),
    )


def _materialize_series_filter(only: DataFrame | None) -> DataFrame | None:
    return None if only is None else materialize_lookup(only.select("series"))


def _build_group_timelines(
    inputs: Inputs, columns: Sequence[str], only: DataFrame | None, group: KeyGroup
) -> DataFrame:
    if only is not None:
        keys_df, records = (
            filter_in_list(df, "series", only) for df in (group.keys, group.rows)
        )
        group = group._replace(keys=keys_df, rows=records)
    numbered_df = add_time_positions(
        _get_latest_loads(inputs, group), ["series"], "date_utc", divide=group.heavy
    )
    baseline_df = with_baseline(
        numbered_df.withColumns(calendar_fields("date_utc")), ["series"], "load_mw"
    )
    return baseline_df.select("series", "date_utc", "pos", "length", *columns)


def build_timelines(
    inputs: Inputs, *columns: str, only: DataFrame | None = None
) -> DataFrame:
    """Return each series' timestamps, numbered in time order by `pos` from 1 to the series' `length`.

    Args:
        columns: Which of `load_mw`, `baseline` and `residual` to include.
        only: The `series` to include. Defaults to all series.
    """
    return apply_per_key_group(
        get_load_records(inputs),
        ["series"],
        partial(
            _build_group_timelines, inputs, columns, _materialize_series_filter(only)
        ),
    )


class StoredTimelines(NamedTuple):
    """Materialized timelines, as a plain scan (`rows`) and `bucketed` by series into `buckets` partitions."""

    rows: DataFrame
    bucketed: DataFrame
    buckets: int


def store_timelines(
    inputs: Inputs, *columns: str, only: DataFrame | None = None, room: int = 1
) -> StoredTimelines:
    """Materialize the result of `build_timelines`, keeping the partitioning of non-heavy series as buckets.

    Args:
        room: Expected number of rows per load record in the tasks that read the buckets.
    """
    build_group = partial(
        _build_group_timelines, inputs, columns, _materialize_series_filter(only)
    )
    normal_group, *heavy_groups = split_heavy_keys(get_load_records(inputs), ["series"])
    normal_group = normal_group._replace(n_rows=room * normal_group.n_rows)
    num_buckets = get_partition_count(inputs.spark, normal_group.n_rows)
    df, bucketed_df = materialize_bucketed(
        build_group(normal_group), ["series"], num_buckets
    )
    for heavy_df in map(materialize, map(build_group, heavy_groups)):
        df = df.union(heavy_df)
        bucketed_df = bucketed_df.union(heavy_df.repartition(num_buckets, "series"))
    return StoredTimelines(df, bucketed_df, num_buckets)


def with_school_holidays(df: DataFrame, inputs: Inputs) -> DataFrame:
    """Add the three zones' holiday flags, which are null before `holidays_from` or on days missing from the calendar."""
    calendar = filter_from_date(
        inputs["school_holidays"], "date_day", inputs.settings.holidays_from
    )
    return join_day_calendar(df, calendar, "date_utc", "date_day")
