"""Labels derived from series names, and path-safe encoding of those names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    when,
    xxhash64,
)

from loadloom.settings import FORECAST_PREFIX, METRO_MARKER

# Paths containing this string are notebook artifacts, never series.
NOTEBOOK_CHECKPOINTS = ".ipynb_checkpoints"
# Hadoop paths cannot contain a colon.
_ESCAPES = {
    "/": "%2F",
    ":": "%3A",
    "\0": "%00",
    NOTEBOOK_CHECKPOINTS: f"%2E{NOTEBOOK_CHECKPOINTS[1:]}",
}
# File names are limited to 255 bytes including the extension, and a character takes up to four bytes.
_MAX_STEM_BYTES, _SHORTENED_CHARS = 251, 50


def is_metro_series(series: Column, marker: str = METRO_MARKER) -> Column:
    """Check whether a series is a metro. Metros are part of regions, so totals must exclude them."""
    return series.contains(marker)


def series_level(series: Column) -> Column:
    """Return the hierarchy level of a series: "metro" or "region"."""
    return when(is_metro_series(series), "metro").otherwise("region")


def forecast_column_name(series: Column, prefix: str = FORECAST_PREFIX) -> Column:
    """Return the column name for a series in the forecast file."""
    return concat(lit(prefix), series)


def series_labels(series: Column) -> dict[str, Column]:
    """Return the label columns derived from the series name alone."""
    return {
        "is_metro": is_metro_series(series),
        "pred_column": forecast_column_name(series),
    }


def _escape_path_segment(name: Column) -> Column:
    escaped = regexp_replace(name, "%(?=25|2E|2F|3A|00|~)", "%25")
    for literal, escape_code in _ESCAPES.items():
        escaped = replace(escaped, lit(literal), lit(escape_code))
    return escaped


def encode_file_stem(name: Column) -> Column:
    """Encode a name as a file stem, escaping only invalid or ambiguous sequences.

    Names over the file system limit are truncated and given a hash suffix. The metro marker is preserved.
    """
    stem = _escape_path_segment(name)
    marker = when(is_metro_series(name), f" {METRO_MARKER}").otherwise("")
    truncated = concat(left(stem, lit(_SHORTENED_CHARS)), marker, lit("%~"), md5(name))
    return when(octet_length(stem) > _MAX_STEM_BYTES, truncated).otherwise(stem)


def is_shortened(stem: Column) -> Column:
    """Check whether a stem was truncated, in which case the full name must be stored elsewhere."""
    return stem.rlike(r"%~[0-9a-f]{32}\z")


def decode_file_stem(stem: Column) -> Column:
    """Invert `encode_file_stem` for untruncated names. Stems it could not have produced are returned unchanged."""
    name = stem
    for literal, escape_code in (_ESCAPES | {"%": "%25"}).items():
        name = replace(name, lit(escape_code), lit(literal))
    return when(_escape_path_segment(name) == stem, name).otherwise(stem)


def folder_label(name: Column) -> Column:
    """Return a short, readable, path-safe partition value for a name that may be null, empty or very long."""
    slug = regexp_replace(coalesce(name, lit("none")), "[^A-Za-z0-9]+", "-")
    return concat_ws("-", left(slug, lit(40)), F.hex(xxhash64(name)))


def matches_folder_label(label: Column, name: Column) -> Column:
    """Check whether a `folder_label` value matches a name, comparing only the hash suffix for speed."""
    return substring_index(label, "-", -1) == F.hex(xxhash64(name))
