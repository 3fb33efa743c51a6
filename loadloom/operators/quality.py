"""Null profiling and per-group column selection.

All groups share one schema, so a column is dropped for a group by setting it to null. A manifest with one
row per group lists the columns retained for that group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from loadloom.operators.relational import join_null_safe


def count_non_null(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return each group's row count `n_readings` and, under each column's name, its non-null count."""
    return df.groupBy(group_col).agg(
        count("*").alias("n_readings"), *(count(name).alias(name) for name in columns)
    )


def merge_counts(counts_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Sum two results of `count_non_null` per group."""
    group_col, *columns = counts_df.columns
    combined_df = counts_df.union(other_df.select(*counts_df.columns))
    return combined_df.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in columns)
    )


def counts_to_null_profile(counts_df: DataFrame, max_missing_pct: int) -> DataFrame:
    """Convert a result of `count_non_null` to the `null_profile` format."""
    group_col, _, *columns = counts_df.columns
    entries = (
        f"struct('{name}' AS measure, n_readings, n_readings - {name} AS n_missing,"
        f" (n_readings - {name}) * 100 <= n_readings * {max_missing_pct} AS kept)"
        for name in columns
    )
    profiles_df = counts_df.selectExpr(
        group_col, f"array({', '.join(entries)}) AS profile"
    )
    return profiles_df.selectExpr(
        "*", "filter(profile, entry -> entry.kept).measure AS measures"
    )


def null_profile(
    df: DataFrame, group_col: str, columns: Sequence[str], max_missing_pct: int
) -> DataFrame:
    """Count each group's missing values.

    Returns:
        One row per group. `profile` has one entry per column, with its counts and a `kept` flag that is true
        if the column is null in at most `max_missing_pct` percent of rows. `measures` lists the kept columns.
    """
    return counts_to_null_profile(
        count_non_null(df, group_col, columns), max_missing_pct
    )


def _with_column_flags(
    manifest_df: DataFrame, allowlist_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add `_has_<column>` flags before the join, so the array is searched once per group rather than per row."""
    return manifest_df.selectExpr(
        "*",
        *(
            f"array_contains({allowlist_col}, '{name}') AS _has_{name}"
            for name in columns
        ),
    )


def prune_sparse_columns(
    df: DataFrame,
    manifest_df: DataFrame,
    join_keys: Sequence[str],
    allowlist_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Null-safe join the manifest and set columns that are not in its `allowlist_col` array to null."""
    masked_cols = {name: expr(f"if(_has_{name}, {name}, NULL)") for name in columns}
    joined_df = join_null_safe(
        df, _with_column_flags(manifest_df, allowlist_col, columns), join_keys
    )
    return joined_df.withColumns(masked_cols).drop(
        *(f"_has_{name}" for name in columns)
    )


def assemble_features(
    df: DataFrame,
    manifest_df: DataFrame,
    join_keys: Sequence[str],
    allowlist_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join the manifest and add `features`, an array of the `columns` named in `allowlist_col`, nulls included.

    `is_complete` is true if none of those features is null. A plain `dropna` would instead remove every row of a
    group with a pruned column.
    """
    feature_arrays_sql = ", ".join(
        f"if(_has_{name}, array(double({name})), array())" for name in columns
    )
    is_complete_sql = " AND ".join(
        f"({name} IS NOT NULL OR NOT _has_{name})" for name in columns
    )
    joined_df = df.join(
        _with_column_flags(manifest_df, allowlist_col, columns), list(join_keys)
    )
    new_cols = {
        "features": expr(f"concat({feature_arrays_sql})"),
        "is_complete": expr(is_complete_sql),
    }
    return joined_df.withColumns(new_cols).drop(*(f"_has_{name}" for name in columns))
