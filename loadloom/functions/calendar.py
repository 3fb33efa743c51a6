"""Calendar features derived from timestamps, always in UTC."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    extract,
    lit,
    pmod,
    sin,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

from loadloom.functions.timestamps import utc_date

# A slot identifies a time of year, independent of the year. It is the key for seasonal profiles.
SLOT_COLUMNS = ("iso_week", "iso_weekday", "utc_hour", "utc_minute")

# Maps each cyclic feature to the calendar field it encodes and that field's period.
CYCLES = {
    "cyclic_hour": ("utc_hour", 24),
    "cyclic_day": ("iso_weekday", 7),
    "cyclic_week": ("iso_week", 52),
    "cyclic_month": ("utc_month", 12),
}


def day_fields(day: Column) -> dict[str, Column]:
    """Return the ISO week and weekday (Monday = 1, Sunday = 7) of a date."""
    return {"iso_week": weekofyear(day), "iso_weekday": weekday(day) + 1}


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Return the year, month and slot columns of a timestamp. Spark prunes any that are unused."""
    day = utc_date(ts)
    minute_of_day = (pmod(unix_seconds(ts), lit(86_400)) / 60).cast("int")
    return {
        "utc_year": year(day),
        "utc_month": F.month(day),
        **day_fields(day),
        "utc_hour": (minute_of_day / 60).cast("int"),
        "utc_minute": minute_of_day % 60,
    }


def iso_year(ts: Column | str) -> Column:
    """Return the ISO week-numbering year of a timestamp."""
    return extract(lit("YEAROFWEEK"), utc_date(ts))


def cyclic_encode(value: Column, period: int) -> Column:
    """Sine-encode a periodic field, so the end of a cycle is close to its start."""
    return sin(value * math.tau / period)


def weekend_flags(iso_weekday: Column) -> dict[str, Column]:
    """Return separate Saturday and Sunday flags, since load differs between the two days."""
    return {"is_saturday": iso_weekday == 6, "is_sunday": iso_weekday == 7}


def season_flag(month: Column, start: int = 11, end: int = 4) -> Column:
    """Check whether a month is between `start` and `end` inclusive, wrapping around the year end."""
    return pmod(month - start, lit(12)) <= (end - start) % 12
