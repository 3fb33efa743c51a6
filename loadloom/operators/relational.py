"""Validated projections, filters, joins and reshaping."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    shiftright,
    struct,
    try_add,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import DataType, NumericType, TimestampType


def _require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"unknown columns {missing_cols}; the frame has {df.columns}")


def _quoted_col(name: str) -> Column:
    """Reference a column by its escaped name, since series names can contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and rename columns. Unlike Spark's `drop` and renames, this raises on unknown columns."""
    keep, rename = df.columns if keep is None else keep, rename or {}
    _require_columns(df, [*keep, *drop, *rename])
    return df.select(
        *(
            _quoted_col(name).alias(rename.get(name, name))
            for name in keep
            if name not in drop
        )
    )


def select_by_type(
    df: DataFrame,
    types: tuple[type[DataType], ...] = (NumericType,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the columns of the given types, plus those named in `keep`."""
    _require_columns(df, keep)
    selected_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) or field.name in keep
    ]
    return project_columns(df, selected_cols)


def cast_columns(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast the given columns, preserving column order."""
    _require_columns(df, types)
    return df.withColumns(
        {name: _quoted_col(name).cast(data_type) for name, data_type in types.items()}
    )


def filter_in_list(
    df: DataFrame, column: str, values: DataFrame | Sequence
) -> DataFrame:
    """Keep rows whose `column` is in `values`. For a large list, pass a DataFrame with that column to semi-join."""
    if isinstance(values, DataFrame):
        return df.join(values.select(column), column, "left_semi").select(*df.columns)
    return df.where(col(column).isin(*values))


def filter_from_date(df: DataFrame, column: str, start_date: date) -> DataFrame:
    """Keep rows dated on or after `start_date`."""
    return df.where(col(column) >= lit(start_date))


def split_by_time(
    df: DataFrame, ts_col: str, cutoff: datetime | date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows at or before the cutoff and rows after it."""
    return df.where(col(ts_col) <= lit(cutoff)), df.where(col(ts_col) > lit(cutoff))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    renamed_df = right_df.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"{key} <=> _of_{key}" for key in keys))
    return left_df.join(renamed_df, join_condition, how).drop(
        *(f"_of_{key}" for key in keys)
    )


def join_copartitioned(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Null-safe left join on `keys` and `order_col`, a timestamp or integer. `right_df` must be unique on them.

    Spark's own join shuffles both sides by all join keys. Here they only need to be co-partitioned by a subset of the
    keys, either already or through `repartition_fn`, and the result keeps that partitioning for downstream steps.
    """
    right_cols = [name for name in right_df.columns if name not in (*keys, order_col)]
    combined_df = left_df.unionByName(
        right_df.withColumn("_other", lit(True)), allowMissingColumns=True
    )
    # A single leading numeric sort key is fast to sort by, and keeps each key's rows contiguous and in order.
    ordinal = (
        unix_micros(order_col)
        if combined_df.schema[order_col].dataType == TimestampType()
        else col(order_col)
    )
    sort_key = try_add(shiftright(xxhash64(*keys), 2), ordinal)
    join_window = Window.partitionBy("_place", order_col, *keys)
    return (
        (repartition_fn(combined_df) if repartition_fn else combined_df)
        .withColumn("_place", sort_key)
        .select(
            *left_df.columns,
            *(F.max(name).over(join_window).alias(name) for name in right_cols),
            "_other",
        )
        .where("_other IS NULL")
        .drop("_other")
    )


def cogroup(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by key. Re-aliasing one side avoids ambiguous columns when they share lineage."""
    return left_df.groupBy(*keys).cogroup(
        right_df.toDF(*right_df.columns).groupBy(*keys)
    )


def unpivot_series(
    wide_df: DataFrame, id_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot all columns except `id_cols` into rows of `series` and `value_col`, keeping nulls."""
    series_cols = [
        _quoted_col(name).cast("double").alias(name)
        for name in wide_df.columns
        if name not in id_cols
    ]
    return wide_df.select(*id_cols, *series_cols).unpivot(
        list(id_cols), None, "series", value_col
    )


def stack_variants(
    label_col: str, variants: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Build a generator that emits one row per variant, with its name in `label_col` and its expressions as columns."""
    row_structs = (
        struct(
            lit(variant).alias(label_col),
            *(expr.alias(name) for name, expr in columns.items()),
        )
        for variant, columns in variants.items()
    )
    return inline(array(*row_structs))
