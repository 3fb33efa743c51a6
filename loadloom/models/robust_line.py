"""Least absolute deviations (LAD) regression, with one line per key.

A key with too many points for one task is instead fitted on the centroids of cells, which are refined
around each trial line (Park and Klabjan, 2016, "An Aggregate and Iterative Disaggregate Algorithm with
Proven Optimality in Machine Learning"). The error on the centroids is a lower bound on the true error, so
the search can detect when it has reached the optimum.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    struct,
    transform,
    width_bucket,
)

from loadloom.operators.skew import ROWS_PER_TASK
from loadloom.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_lookup,
)

_INVERSE_GOLDEN_RATIO = (np.sqrt(5) - 1) / 2
_SEARCH_STEPS = 75
_X_BINS = 64
_BINS_PER_DOUBLING = 4
_TOLERANCE = 1e-9


def fit_lad_line(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> tuple[float, float, float]:
    """Return the weighted mean absolute error, intercept and slope of the best-fitting line.

    For a given slope, the optimal intercept is a weighted median. The resulting error is convex in the
    slope, so a golden-section search finds the minimum.
    """

    def fit_at_slope(slope: float) -> tuple[float, float, float]:
        offsets = y - slope * x
        order = np.argsort(offsets)
        cum_weight = np.cumsum(weight[order])
        intercept = offsets[order[np.searchsorted(cum_weight, cum_weight[-1] / 2)]]
        return np.abs(offsets - intercept) @ weight / cum_weight[-1], intercept, slope

    zero_slope_fit, high = fit_at_slope(0.0), 1.0
    while min(fit_at_slope(-high)[0], fit_at_slope(high)[0]) < zero_slope_fit[0]:
        high *= 4
    low = -high
    left = fit_at_slope(high - _INVERSE_GOLDEN_RATIO * (high - low))
    right = fit_at_slope(low + _INVERSE_GOLDEN_RATIO * (high - low))
    for _ in range(_SEARCH_STEPS):
        if left[0] < right[0]:
            high, right = right[2], left
            left = fit_at_slope(high - _INVERSE_GOLDEN_RATIO * (high - low))
        else:
            low, left = left[2], right
            right = fit_at_slope(low + _INVERSE_GOLDEN_RATIO * (high - low))
    return min(left, right, zero_slope_fit)


def _fit_weighted_points(points: DataFrame) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        mae, intercept, slope = fit_lad_line(
            *(group[name].to_numpy() for name in ("x", "y", "weight"))
        )
        return pa.table(
            {
                "key": group["key"][:1],
                "intercept": [intercept],
                "slope": [slope],
                "mae": [mae],
            }
        )

    weighted = points.select("key", "x", "y", col("weight").cast("double"))
    return weighted.groupBy("key").applyInArrow(
        fit_group, "key string, intercept double, slope double, mae double"
    )


def _refine_lines(points: DataFrame, pending_keys: DataFrame) -> DataFrame:
    """Compute the `error` of each key's latest trial line, and fit the next line, whose `mae` is a lower bound."""

    def residual(line: Column) -> Column:
        return col("y") - line.intercept - line.slope * col("x")

    abs_error = F.abs(residual(col("trials")[0]))
    cells = materialize(
        points.join(pending_keys, "key")
        .groupBy(
            "key",
            width_bucket("x", "low", "high", _X_BINS).alias("strip"),
            floor(
                log2(greatest(abs_error, lit(_TOLERANCE))) * _BINS_PER_DOUBLING
            ).alias("band"),
            transform("trials", lambda line: residual(line) > 0).alias("sides"),
        )
        .agg(
            count("*").alias("weight"),
            avg("x").alias("x"),
            avg("y").alias("y"),
            F.sum(abs_error).alias("miss"),
        )
    )
    errors = cells.groupBy("key").agg((F.sum("miss") / F.sum("weight")).alias("error"))
    return materialize(
        pending_keys.join(errors, "key").join(_fit_weighted_points(cells), "key")
    )


def fit_robust_lines(
    df: DataFrame,
    key_col: str,
    x_col: str,
    y_col: str,
    min_points: int,
    min_span: float,
    task_points: int = ROWS_PER_TASK,
    tasks: int = 0,
) -> DataFrame:
    """Fit, per key, the `intercept` and `slope` that minimize `mae`, the mean absolute error over its `n` points.

    Keys with fewer than `min_points` points, or an x range of at most `min_span`, are omitted. If `df` is already
    partitioned by key into `tasks` partitions, the points are materialized and fitted without another shuffle.
    """
    points = df.select(
        col(key_col).alias("key"), col(x_col).alias("x"), col(y_col).alias("y")
    )
    points = (
        materialize_bucketed(points, ["key"], tasks)[1]
        if tasks
        else materialize(points)
    )
    initial_line = struct(avg("y").alias("intercept"), lit(0.0).alias("slope"))
    key_stats = materialize(
        points.groupBy("key")
        .agg(
            count("*").alias("n"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            array(initial_line).alias("trials"),
        )
        .where((col("n") >= min_points) & (col("high") - col("low") > min_span))
    )
    small_keys = materialize_lookup(
        key_stats.where(col("n") <= task_points).select("key", "n")
    )
    lines = small_keys.join(
        _fit_weighted_points(
            points.join(small_keys, "key", "left_semi").withColumn("weight", lit(1))
        ),
        "key",
    )

    pending_keys = key_stats.where(col("n") > task_points)
    while not pending_keys.isEmpty():
        refined = _refine_lines(points, pending_keys)
        is_optimal = col("error") - col("mae") <= _TOLERANCE * greatest(
            "error", lit(1.0)
        )
        converged = refined.where(is_optimal).selectExpr(
            "key", "n", "inline(slice(trials, 1, 1))", "error AS mae"
        )
        lines = lines.unionByName(converged)
        trials = array_prepend("trials", struct("intercept", "slope"))
        pending_keys = (
            refined.where(~is_optimal)
            .withColumn("trials", trials)
            .select(*key_stats.columns)
        )
    return lines.withColumnRenamed("key", key_col)
