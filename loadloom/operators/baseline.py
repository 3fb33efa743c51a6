"""Seasonal baselines: the mean value of a key at the same time of year.

All baselines partition by key and seasonal slot, which spreads even a skewed key over thousands of groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from loadloom.functions.calendar import SLOT_COLUMNS
from loadloom.functions.numeric import residual


def build_seasonal_profile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slot_cols: Sequence[str] = SLOT_COLUMNS,
) -> DataFrame:
    """Aggregate non-null values per key and slot into their count `n_loads` and mean `baseline`."""
    non_null_df = df.where(col(value_col).isNotNull())
    return non_null_df.groupBy(*keys, *slot_cols).agg(
        F.count("*").alias("n_loads"), avg(value_col).alias("baseline")
    )


def attach_baseline(
    df: DataFrame,
    profile_df: DataFrame,
    keys: Sequence[str],
    slot_cols: Sequence[str] = SLOT_COLUMNS,
) -> DataFrame:
    """Left-join `baseline` from a seasonal profile. It is null for slots missing from the profile."""
    return df.join(
        profile_df.select(*keys, *slot_cols, "baseline"), [*slot_cols, *keys], "left"
    )


def with_baseline(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slot_cols: Sequence[str] = SLOT_COLUMNS,
) -> DataFrame:
    """Add `baseline`, the mean per key and slot including the current row, and `residual`."""
    baseline = avg(value_col).over(Window.partitionBy(*slot_cols, *keys))
    return _with_residual(df.withColumn("baseline", baseline), value_col)


def with_prior_years_baseline(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    year_col: str,
    slot_cols: Sequence[str] = SLOT_COLUMNS,
) -> DataFrame:
    """Like `with_baseline`, but use only prior years to avoid look-ahead bias."""
    prior_years = (
        Window.partitionBy(*slot_cols, *keys)
        .orderBy(year_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return _with_residual(
        df.withColumn("baseline", avg(value_col).over(prior_years)), value_col
    )


def with_leave_one_year_out_baseline(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    year_col: str,
    slot_cols: Sequence[str] = SLOT_COLUMNS,
) -> DataFrame:
    """Like `with_baseline`, but exclude the row's own year. `n_others` counts the values used."""
    by_year = Window.partitionBy(*slot_cols, *keys).orderBy(year_col)
    # Sum earlier and later years: subtracting from a total would retain rounding error from an excluded outlier.
    windows = by_year.rangeBetween(Window.unboundedPreceding, -1), by_year.rangeBetween(
        1, Window.unboundedFollowing
    )
    count = sum(F.count(value_col).over(window) for window in windows)
    total = sum(coalesce(F.sum(value_col).over(window), lit(0.0)) for window in windows)
    return _with_residual(
        df.withColumns({"n_others": count, "baseline": try_divide(total, count)}),
        value_col,
    )


def _with_residual(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("residual", residual(col(value_col), col("baseline")))
