"""Per-series ridge regression from Gram matrices that are partially aggregated before any shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    expr,
    flatten,
    posexplode,
    sort_array,
    struct,
)


def _compute_gram_matrices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and the flattened Gram matrix `gram` (sums of pairwise column products) for each series."""
    # Grouping by matrix row keeps the aggregate narrow enough for whole-stage code generation.
    products = expr(
        f"array({', '.join(f'coalesce(sum(_factor * {name}), 0)' for name in columns)})"
    )
    sorted_rows = sort_array(collect_list(struct("_row", "products")))
    return (
        df.select(
            "series", *columns, posexplode(array(*columns)).alias("_row", "_factor")
        )
        .groupBy("series", "_row")
        .agg(count("*").alias("n_rows"), products.alias("products"))
        .groupBy("series", "n_rows")
        .agg(flatten(sorted_rows.products).alias("gram"))
    )


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float = 1.0
) -> DataFrame:
    """Minimize each series' squared error plus `penalty` times its squared coefficients, with no intercept.

    Returns:
        One row per series with `n_rows`, `coefficients` in the order of `features`, and `train_mse` excluding
        the penalty. A feature that is entirely null within a series gets a coefficient of 0.
    """
    n_cols = len(features) + 1

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = (
                batch["gram"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, n_cols, n_cols)
            )
            weights = np.linalg.solve(
                gram[:, :-1, :-1] + penalty * np.eye(n_cols - 1), gram[:, :-1, -1:]
            )[:, :, 0]
            sse = gram[:, -1, -1] - np.vecdot(
                weights, gram[:, :-1, -1] + penalty * weights
            )
            fit = {
                "coefficients": list(weights),
                "train_mse": np.maximum(sse, 0) / batch["n_rows"].to_numpy(),
            }
            yield pa.record_batch(
                {"series": batch["series"], "n_rows": batch["n_rows"], **fit}
            )

    schema = (
        "series string, n_rows bigint, coefficients array<double>, train_mse double"
    )
    return _compute_gram_matrices(df, [*features, label]).mapInArrow(solve, schema)
