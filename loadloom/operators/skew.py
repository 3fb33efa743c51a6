"""Data skew handling, so that a heavy key with a large share of all rows is not processed by a single task."""

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadloom.operators.ordered import (
    QUANTILE_BLOCK_COLUMN,
    with_quantile_blocks,
    with_nearest_known,
)
from loadloom.operators.relational import join_null_safe
from loadloom.sources.scratch import materialize, materialize_with_metrics

# Maximum rows of a single key per task: seven years of half-hourly data, or about 20 MB of features.
ROWS_PER_TASK = 131_072
# Below this row count, splitting a key costs more than it saves.
_MIN_HEAVY_KEY_ROWS = 16_384
# Target average rows per partition, across all of its keys, when repartitioning by key.
GATHERED_ROWS = 4 * ROWS_PER_TASK


class KeyGroup(NamedTuple):
    """A set of distinct `keys`, their `rows`, and whether each key is too large for one task (`heavy`).

    `n_rows` is an upper bound on the row count, if the rows were counted.
    """

    keys: DataFrame
    rows: DataFrame
    heavy: bool
    n_rows: int = 0

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key once for all downstream steps. Rows of heavy keys are returned unchanged."""
        return (
            df
            if self.heavy
            else repartition_by_keys(df, self.keys.columns, self.n_rows)
        )

    def with_nearest_known(
        self, df: DataFrame, order_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Apply `ordered.with_nearest_known` to rows of this group, splitting heavy keys into quantile blocks."""
        keys = self.keys.columns
        if not self.heavy:
            return with_nearest_known(df, keys, order_col, None, columns)
        blocked_df = with_quantile_blocks(df, keys, order_col)
        return with_nearest_known(
            blocked_df, keys, order_col, col(QUANTILE_BLOCK_COLUMN), columns
        ).drop(QUANTILE_BLOCK_COLUMN)


def get_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for `n_rows` that keeps the partition size bounded as the data grows."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, 2 + n_rows // _MIN_HEAVY_KEY_ROWS
    )
    return max(min_partitions, ceil(n_rows / GATHERED_ROWS))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by key, deriving the partition count from `n_rows`."""
    return df.repartition(get_partition_count(df.sparkSession, n_rows), *keys)


def task_row_limit(
    spark: SparkSession, total_rows: int, min_threshold: int = _MIN_HEAVY_KEY_ROWS
) -> int:
    """Return the row count above which a key would cause a straggler task: the rows per core, within bounds."""
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    return min(ROWS_PER_TASK, max(rows_per_core, min_threshold))


def split_heavy_keys(
    df: DataFrame, keys: Sequence[str], min_threshold: int = _MIN_HEAVY_KEY_ROWS
) -> list[KeyGroup]:
    """Count rows per key and return the group of normal keys, followed by the group of heavy keys if there are any.

    `min_threshold` is the lower bound passed to `task_row_limit`.
    """
    keys = list(keys)
    key_counts, (total_rows, max_key_rows) = materialize_with_metrics(
        df.groupBy(*keys).count(), F.sum("count"), F.max("count")
    )
    threshold = task_row_limit(df.sparkSession, total_rows or 0, min_threshold)
    if (max_key_rows or 0) <= threshold:
        return [
            KeyGroup(key_counts.select(*keys), df, heavy=False, n_rows=total_rows or 0)
        ]
    is_heavy = col("count") > threshold
    normal_keys = key_counts.where(~is_heavy).select(*keys)
    heavy_keys = materialize(key_counts.where(is_heavy).select(*keys))
    return [
        KeyGroup(
            normal_keys,
            df.join(heavy_keys, keys, "left_anti"),
            heavy=False,
            n_rows=total_rows,
        ),
        KeyGroup(
            heavy_keys,
            df.join(heavy_keys, keys, "left_semi"),
            heavy=True,
            n_rows=total_rows,
        ),
    ]


def apply_per_key_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[KeyGroup], DataFrame],
    min_threshold: int = _MIN_HEAVY_KEY_ROWS,
) -> DataFrame:
    """Apply `transform` to the normal and heavy key groups separately and union the results."""
    return reduce(
        DataFrame.union, map(transform, split_heavy_keys(df, keys, min_threshold))
    )


def join_aggregate(df: DataFrame, agg_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join an aggregate with one row per key onto a potentially skewed DataFrame.

    Spark only splits a skewed join if both sides come directly from a shuffle, which is not true of an aggregate
    on the join key. Null-safe equality forces another shuffle of the aggregate and also lets null keys match.
    """
    return join_null_safe(df, agg_df, keys, "left")
