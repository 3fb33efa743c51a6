"""Parsing, truncation and bucketing of UTC timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    convert_timezone,
    date_add,
    date_from_unix_date,
    expr,
    length,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_micros,
    unix_micros,
    when,
)

HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_WALL_CLOCK_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"


def micros(span: timedelta) -> int:
    """Convert a duration to whole microseconds, the resolution of Spark timestamps."""
    return span // timedelta(microseconds=1)


def parse_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS` with an optional offset or `Z`, defaulting to UTC.

    `T` is also accepted as the separator. Any other format, or an invalid date or time, returns null.
    """
    with_offset = when(
        length(text) == _WALL_CLOCK_LENGTH, concat(text, lit("Z"))
    ).otherwise(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), with_offset.try_cast("timestamp_ltz"))


def parse_fractional_timestamp(text: Column) -> Column:
    """Like `parse_timestamp`, but also accept fractional seconds."""
    fraction_pattern = r"(?<=:\d\d)\.(\d+)"
    base_ts = parse_timestamp(regexp_replace(text, fraction_pattern, ""))
    return timestamp_micros(
        unix_micros(base_ts)
        + rpad(regexp_extract(text, fraction_pattern, 1), 6, "0").cast("int")
    )


def parse_timestamp_strict(text: Column) -> Column:
    """Like `parse_fractional_timestamp`, but fail the job instead of returning null."""
    return coalesce(
        parse_fractional_timestamp(text),
        raise_error(concat_ws(" ", lit("not a date text:"), text)),
    )


def time_bucket(ts: Column | str, span: timedelta) -> Column:
    """Return the index of the `span`-wide bucket containing a timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(ts)
    bucket_micros = lit(micros(span))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def truncate_time(ts: Column | str, span: timedelta) -> Column:
    """Truncate a timestamp to the start of its `span`-wide bucket, such as a second or a day."""
    return timestamp_micros(time_bucket(ts, span) * micros(span))


def is_on_grid(ts: Column | str, step: timedelta = HALF_HOUR) -> Column:
    """Check whether a timestamp is aligned to an exact multiple of `step`."""
    return pmod(unix_micros(ts), lit(micros(step))) == 0


def strip_timezone(ts: Column | str) -> Column:
    """Convert a timestamp to a `TIMESTAMP_NTZ` with its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + unix_micros(ts) * expr("INTERVAL '0.000001' SECOND")


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def local_date(ts: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return convert_timezone(lit("UTC"), lit(time_zone), strip_timezone(ts)).cast("date")


def local_day_minutes(day: Column, time_zone: str) -> Column:
    """Return the length of a local day in minutes, which differs from 1,440 on DST transitions."""
    start, end = (
        convert_timezone(lit(time_zone), lit("UTC"), midnight.cast("timestamp_ntz"))
        for midnight in (day, date_add(day, 1))
    )
    return ((end - start).cast("interval minute")).cast("int")
