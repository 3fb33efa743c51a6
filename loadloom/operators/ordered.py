"""Skew-resistant window operations that avoid sending all rows of a key to one task.

Rows are windowed within blocks of a key, and a summary with one row per block propagates values across
block boundaries. The `block_expr` must be non-decreasing in the sort order. It only partitions the work
and does not affect results. Callers that have checked that all keys are small can pass `None` to use
a plain window. Keys must not be null.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loadloom.sources.scratch import materialize

# Recommended block size for rows that already have row numbers.
BLOCK_ROWS = 4096
QUANTILE_BLOCK_COLUMN = "_even_block"
_MAX_BISECTIONS = 12


def with_quantile_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add `QUANTILE_BLOCK_COLUMN`, which buckets each key evenly by its quantiles of a numeric or timestamp column.

    Each key gets about two blocks per shuffle partition, capped at a few thousand. The quantiles are materialized so
    that all stages and task retries see the same boundaries. Rows are assigned to blocks by binary search.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bisections = min(num_partitions.bit_length(), _MAX_BISECTIONS)
    num_blocks = 2**num_bisections
    probabilities = ", ".join(f"{i / num_blocks}D" for i in range(1, num_blocks))
    quantiles = F.expr(
        f"percentile_approx({order_col}, array({probabilities}), {10 * num_blocks}) AS _bounds"
    )
    blocked_df = df.join(
        materialize(df.groupBy(*keys).agg(quantiles)), list(keys)
    ).withColumn(QUANTILE_BLOCK_COLUMN, lit(0))
    for step in (2**power for power in reversed(range(num_bisections))):
        increment = f"if(_bounds[{QUANTILE_BLOCK_COLUMN} + {step - 1}] < {order_col}, {step}, 0)"
        blocked_df = blocked_df.withColumn(
            QUANTILE_BLOCK_COLUMN, F.expr(f"{QUANTILE_BLOCK_COLUMN} + {increment}")
        )
    return blocked_df.select(*df.columns, QUANTILE_BLOCK_COLUMN)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_expr: Column | None,
    amount: Column,
) -> DataFrame:
    """Add `running`, the cumulative sum of `amount` including the current row, and `total`, the sum per key."""
    if block_expr is None:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                "running": F.sum(amount).over(running_window),
                "total": F.sum(amount).over(full_window),
            }
        )

    partition_cols = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block_expr)
    block_totals_df = blocked_df.groupBy(*partition_cols).agg(
        F.sum(amount).alias("_amount")
    )
    offsets_df = with_running_total(
        block_totals_df, keys, ["_block"], None, col("_amount")
    )
    return (
        with_running_total(
            blocked_df.repartition(*partition_cols),
            partition_cols,
            order_cols,
            None,
            amount,
        )
        .drop("total")
        .join(
            offsets_df.selectExpr(
                *partition_cols, "running - _amount AS _offset", "total"
            ),
            partition_cols,
        )
        .selectExpr(*df.columns, "_offset + running AS running", "total")
    )


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_expr: Column | None,
) -> DataFrame:
    """Add `pos`, the consecutive 1-based row number within each key, and `length`, the key's row count."""
    numbered_df = with_running_total(df, keys, order_cols, block_expr, lit(1))
    return numbered_df.withColumnsRenamed({"running": "pos", "total": "length"})


def _nearest_non_null_sql(
    value_sql: str, side: str, partition_cols: Sequence[str], order_col: str
) -> str:
    """Build SQL for the nearest non-null value on one side. `first` over the following rows would be quadratic."""
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
    if side == "after":
        return f"lead({value_sql}) IGNORE NULLS OVER ({window})"
    return f"last({value_sql}) IGNORE NULLS OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _neighbour_column_specs(
    order_col: str, columns: Sequence[str]
) -> Iterator[tuple[str, str, str, str]]:
    """Yield (name, side, value SQL, position SQL) for each neighbour column to add."""
    for column in columns:
        position_sql = f"if({column} IS NULL, NULL, {order_col})"
        for side in ("before", "after"):
            yield f"{column}_{side}", side, column, position_sql
            yield f"{column}_{side}_at", side, position_sql, position_sql


def find_nearest_in_other_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and `_block`, with the `with_nearest_known` columns computed from the other blocks."""
    boundary_aggs, nearest_exprs = [], []
    for name, side, value_sql, position_sql in _neighbour_column_specs(
        order_col, columns
    ):
        boundary_aggs.append(
            F.expr(
                f"{'max_by' if side == 'before' else 'min_by'}({value_sql}, {position_sql}) AS {name}"
            )
        )
        nearest_exprs.append(
            f"{_nearest_non_null_sql(name, side, keys, '_block')} AS {name}"
        )
    return (
        df.groupBy(*keys, "_block")
        .agg(*boundary_aggs)
        .selectExpr(*keys, "_block", *nearest_exprs)
    )


def with_nearest_known(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_expr: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add the previous and next non-null value of each column, at any distance.

    For a column `x` this adds `x_before` and `x_after`, and their positions `x_before_at` and `x_after_at`.
    The current row is excluded. Within a key, a column's non-null values must have distinct `order_col` values.
    """
    partition_cols = list(keys) if block_expr is None else [*keys, "_block"]
    window_exprs = {
        name: _nearest_non_null_sql(value_sql, side, partition_cols, order_col)
        for name, side, value_sql, _ in _neighbour_column_specs(order_col, columns)
    }
    select_exprs = ["*", *(f"{expr} AS {name}" for name, expr in window_exprs.items())]
    if block_expr is None:
        return df.selectExpr(*select_exprs)

    # A non-nullable block gives both sides of the join below the same plan, so Spark reuses the shuffle.
    blocked_df = df.withColumn("_block", coalesce(block_expr, lit(0))).repartition(
        *partition_cols
    )
    cross_block_df = find_nearest_in_other_blocks(
        blocked_df, keys, order_col, columns
    ).withColumnsRenamed({name: f"_{name}" for name in window_exprs})
    nearest_exprs = (f"coalesce({name}, _{name}) AS {name}" for name in window_exprs)
    return (
        blocked_df.selectExpr(*select_exprs)
        .join(cross_block_df, partition_cols)
        .selectExpr(*df.columns, *nearest_exprs)
    )
