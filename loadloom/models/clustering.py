"""K-means that ends at a fixed point with no empty cluster, and gives the same result on any cluster."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, transform

from loadloom.sources.scratch import materialize

_POINTS_PER_TASK = 200_000
# Coordinates are rounded, so that vectors that differ only by the order of a sum are the same vector.
_DECIMALS = 9
_CONVERGENCE_TOLERANCE = 1e-11


def _centers_to_sql(centers: list[list[float]]) -> str:
    rows = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in center)})" for center in centers
    )
    return f"CAST(array({rows}) AS array<array<double>>)"


def _assign_clusters(
    points: DataFrame, vector: str, centers: list[list[float]]
) -> DataFrame:
    squares = f"zip_with({vector}, center, (a, b) -> (a - b) * (a - b))"
    distances = f"transform({_centers_to_sql(centers)}, center -> sqrt(aggregate({squares}, 0D, (a, b) -> a + b)))"
    return points.withColumn("_distances", expr(distances)).selectExpr(
        *points.columns,
        "int(array_position(_distances, array_min(_distances))) - 1 AS cluster",
        "array_min(_distances) AS distance",
    )


def cluster_vectors(
    frame: DataFrame, key: str, vector: str, clusters: int, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Divide vectors into `clusters` groups, or as many as there are distinct vectors if that is fewer.

    Returns:
        The rows with their `cluster` and `distance` to its center, and each `cluster` with its `center`.
        A center is the mean of its members, and no member is nearer to another center.
    """
    points = materialize(
        frame.select(
            key, transform(vector, lambda v: F.round(v, _DECIMALS)).alias(vector)
        )
    )
    centers, count = [], points.count()
    if count:
        # MLlib's seeding depends on how the rows are laid out, so the layout is derived from the data.
        arranged = points.repartition(
            math.ceil(count / _POINTS_PER_TASK), key
        ).sortWithinPartitions(key)
        features = arranged.select(array_to_vector(col(vector)).alias("features"))
        model = KMeans(k=clusters, seed=seed, maxIter=100).fit(features)
        centers = [center.tolist() for center in model.clusterCenters()]
    # MLlib may stop short of a fixed point or leave a cluster empty. Lloyd's steps go on until neither holds.
    while centers:
        means = expr(
            f"array({', '.join(f'avg({vector}[{axis}])' for axis in range(len(centers[0])))})"
        )
        groups = (
            _assign_clusters(points, vector, centers)
            .groupBy("cluster")
            .agg(
                means.alias("mean"), F.max(struct("distance", vector)).alias("farthest")
            )
            .collect()
        )
        moved = [group.mean for group in sorted(groups)]
        distance, outlier = max(group.farthest for group in groups)
        if len(moved) < clusters and distance > _CONVERGENCE_TOLERANCE:
            moved.append(outlier)
        elif len(moved) == len(centers) and np.allclose(
            moved, centers, rtol=_CONVERGENCE_TOLERANCE, atol=_CONVERGENCE_TOLERANCE
        ):
            break
        centers = moved
    center_rows = frame.sparkSession.sql(
        f"SELECT posexplode({_centers_to_sql(centers)}) AS (cluster, center)"
    )
    return _assign_clusters(points, vector, centers), center_rows
