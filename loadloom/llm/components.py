"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The number of iterations grows
logarithmically with component size, and a node's neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from loadloom.llm.tables import broadcast_if_small, store

_EDGES_PER_TASK = 2_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each `node` to its `root`, the smallest id in its component.

    Root nodes are omitted from the result. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("other")
    )
    edges = edges.where("node > other")
    n_partitions = max(
        edge_list.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _EDGES_PER_TASK,
    )
    while True:
        edges = store(edges.distinct().coalesce(n_partitions))
        neighbours = edges.union(edges.select("other", "node")).groupBy("node")
        node_stats = neighbours.agg(
            least("node", F.min("other")).alias("root"), count("*").alias("degree")
        )
        nodes = broadcast_if_small(node_stats.coalesce(n_partitions))
        if not nodes.where("root < node AND degree > 1").count():
            return edges.withColumnRenamed("other", "root")
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star = (
            edges.toDF("larger", "node")
            .join(nodes, "node")
            .select("larger", "root")
            .toDF("node", "other")
        )
        # Small-star: connect each node and its smaller neighbours to their minimum.
        roots = broadcast_if_small(
            large_star.groupBy("node")
            .agg(F.min("other").alias("root"))
            .coalesce(n_partitions)
        )
        relinked_node = when(col("other") == col("root"), col("node")).otherwise(
            col("other")
        )
        edges = large_star.join(roots, "node").select(
            relinked_node.alias("node"), col("root").alias("other")
        )
