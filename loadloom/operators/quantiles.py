"""Quantiles of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    median,
    percentile_approx,
    when,
)

from loadloom.sources.scratch import materialize


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 100_000,
) -> DataFrame:
    """Compute the exact median of a column per key, averaging the two middle values for an even count.

    Spark's exact median holds all distinct values of a group in memory. Groups with more than `accuracy`
    rows are therefore first clamped to bounds around the median, estimated with a quantile sketch. This
    preserves the median and leaves only a few distinct values for every `accuracy` rows.
    """
    keys = list(keys)
    large_keys_df = materialize(
        df.groupBy(*keys).count().where(col("count") > accuracy).drop("count")
    )
    if not large_keys_df.isEmpty():
        probabilities = [max(0.0, 0.5 - 3 / accuracy), min(1.0, 0.5 + 3 / accuracy)]
        bounds = percentile_approx(value_col, probabilities, accuracy).alias("_bracket")
        bounds_df = materialize(
            df.join(large_keys_df, keys, "left_semi").groupBy(*keys).agg(bounds)
        )
        lower = col("_bracket")[0]
        upper = col("_bracket")[1]
        value = col(value_col)
        clamped = when(value < lower, lower).when(value > upper, upper).otherwise(value)
        df = df.join(bounds_df, keys, "left").withColumn(value_col, clamped)
    return df.groupBy(*keys).agg(median(value_col).alias(output_col))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Sequence[int],
    denominator: int,
    accuracy: int,
) -> DataFrame:
    """Return one row per key and `level`, with the exact count `n` and the `quantile` at `level / denominator`.

    Each quantile is an observed value with a rank error of at most `n / accuracy`.
    """
    quantiles = percentile_approx(
        value_col, [level / denominator for level in levels], accuracy
    )
    summary_df = df.groupBy(*keys).agg(
        count(value_col).alias("n"), quantiles.alias("quantile")
    )
    with_levels_df = summary_df.withColumn("level", lit(list(levels)))
    return with_levels_df.select(*keys, "n", inline(arrays_zip("level", "quantile")))
