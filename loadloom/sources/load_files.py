"""Parsing of wide-format load files, supplied as numbered lines: a date, then one column per series.

Each file has its own header, so lines are joined to their header rather than read with a fixed
schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from loadloom.functions.csv_text import split_fields, without_carriage_return
from loadloom.functions.timestamps import parse_timestamp

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_missing_cell(cell: Column) -> Column:
    return cell.isin("", "NA")


def is_bad_cell(cell: Column) -> Column:
    return ~is_missing_cell(cell) & ~cell.rlike(_NUMBER_PATTERN)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into fields and validate it against its file's header.

    Returns:
        The lines with their `cells`, `date_utc`, the header's series `names`, and a `status`: "header",
        "blank", "wrong_width" (also used when the file has no header), "bad_date" or "valid".
    """
    text = without_carriage_return(col("line_text"))
    series_fields = expr("slice(fields, 2, size(fields))")
    headers = (
        lines.where(col("line_no") == 0)
        .withColumn("fields", split_fields(text))
        .select(
            "file_id",
            series_fields.alias("names"),
            (size("fields") - 1).alias("n_series"),
        )
    )
    status = (
        when(col("line_no") == 0, "header")
        .when(text == "", "blank")
        .when(~size("cells").eqNullSafe(col("n_series")), "wrong_width")
        .when(col("date_utc").isNull(), "bad_date")
        .otherwise("valid")
    )
    # Exploding a single-element array stops Spark from inlining the split into every downstream filter.
    return (
        lines.join(headers, "file_id", "left")
        .withColumn("fields", explode(array(split_fields(text))))
        .withColumns(
            {"cells": series_fields, "date_utc": parse_timestamp(col("fields")[0])}
        )
        .withColumn("status", status)
        .drop("fields")
    )


def _explode_cells(classified_df: DataFrame) -> DataFrame:
    pairs = posexplode(arrays_zip("names", "cells")).alias("place", "pair")
    return (
        classified_df.where(col("status") == "valid")
        .select("file_id", "line_no", "date_utc", pairs)
        .selectExpr(
            "file_id",
            "line_no",
            "place + 1 AS column_no",
            "pair.names AS series",
            "date_utc",
            "pair.cells AS text",
        )
    )


def get_valid_cells(classified_df: DataFrame) -> DataFrame:
    """Return one row per numeric or missing cell of a valid line, parsed as `load_mw`. `column_no` is 1-based."""
    text = col("text")
    load = when(~is_missing_cell(text), text.try_cast("double"))
    return (
        _explode_cells(classified_df)
        .where(~is_bad_cell(text))
        .withColumn("load_mw", load)
        .drop("text")
    )


def get_rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return each invalid line and malformed cell with its `reason`. `column_no` is null for rejected lines."""
    lines = classified_df.where(~col("status").isin("header", "valid")).selectExpr(
        "file_id",
        "line_no",
        "int(NULL) AS column_no",
        "status AS reason",
        "line_text AS text",
    )
    cells = (
        _explode_cells(classified_df)
        .where(is_bad_cell(col("text")))
        .withColumn("reason", lit("bad_cell"))
    )
    return lines.unionByName(cells.select(*lines.columns))
