"""Min-max scaling and standardization per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    map_filter,
    map_from_entries,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from loadloom.functions.numeric import CONSTANT_SPREAD_THRESHOLD, min_max_scale
from loadloom.operators.skew import join_aggregate
from loadloom.sources.scratch import materialize_lookup


def minmax_scale(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, which is `input_col` scaled to [0, 1] per key, or null if the key's values are constant."""
    ranges_df = df.groupBy(*keys).agg(
        F.min(input_col).alias("_low"), F.max(input_col).alias("_high")
    )
    scaled = min_max_scale(col(input_col), col("_low"), col("_high"))
    return (
        join_aggregate(df, ranges_df, keys)
        .withColumn(output_col, scaled)
        .drop("_low", "_high")
    )


def _safe_scale(stddev: Column) -> Column:
    return when(stddev < CONSTANT_SPREAD_THRESHOLD, 1.0).otherwise(stddev)


def stddev_scale(column: Column | str) -> Column:
    """Return an aggregate expression for the population standard deviation, or 1 for a constant column."""
    return _safe_scale(stddev_pop(column))


def fit_standard_scalers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with `n_rows` and `scalers`, a map from column name to its `center` and `scale`.

    The map follows the order of `columns` and omits columns that are entirely null for the key.
    """
    entries = (
        struct(
            lit(name),
            struct(avg(name).alias("center"), stddev_scale(name).alias("scale")),
        )
        for name in columns
    )
    scalers_df = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), map_from_entries(array(*entries)).alias("scalers")
    )
    return scalers_df.withColumn(
        "scalers", map_filter("scalers", lambda _, scaler: scaler.center.isNotNull())
    )


def column_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with `moments`: each column's `name`, non-null count `n`, `mean` and `variance`."""
    moment_exprs = (
        f"struct('{name}' AS name, double(count({name})) AS n, avg({name}) AS mean, var_pop({name}) AS variance)"
        for name in columns
    )
    return df.groupBy(*keys).agg(expr(f"array({', '.join(moment_exprs)}) AS moments"))


def merge_moments_into_scalers(
    first_df: DataFrame, second_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge the `column_moments` of two disjoint parts of a table into combined `scalers` (Chan et al., 1979)."""
    n = col("n")
    mean = col("mean")
    total_count = F.sum("n")
    between_variance = (
        F.min(n) * F.max(n) * ((F.max(mean) - F.min(mean)) / total_count) ** 2
    )
    stddev = sqrt(F.sum(n * col("variance")) / total_count + between_variance)
    scaler = struct(
        (F.sum(n * mean) / total_count).alias("center"),
        _safe_scale(stddev).alias("scale"),
    )
    grouped_moments = (
        first_df.unionByName(second_df)
        .select(*keys, inline("moments"))
        .where(n > 0)
        .groupBy(*keys, "name")
    )
    entries = collect_list(struct("name", "scaler"))
    return (
        grouped_moments.agg(scaler.alias("scaler"))
        .groupBy(*keys)
        .agg(map_from_entries(entries).alias("scalers"))
    )


def standardize(
    df: DataFrame, scalers_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace columns with their unclipped z-scores. Rows whose key has no scalers are dropped.

    Each column's scaler is included in the result as `<column>_center` and `<column>_scale`.
    """
    scaler_exprs = (
        f"scalers['{name}'].{field} AS {name}_{field}"
        for name in columns
        for field in ("center", "scale")
    )
    z_scores = {
        name: expr(f"({name} - {name}_center) / {name}_scale") for name in columns
    }
    return df.join(
        materialize_lookup(scalers_df.selectExpr(*keys, *scaler_exprs)), list(keys)
    ).withColumns(z_scores)


def unstandardize(z_score: Column, column: str) -> Column:
    """Convert a z-score back to the original units of `column`, using the scaler columns added by `standardize`."""
    return z_score * col(f"{column}_scale") + col(f"{column}_center")
