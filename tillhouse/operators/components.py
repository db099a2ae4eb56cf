"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and each iteration roughly halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tillhouse.operators.frames import join_summary
from tillhouse.session import checkpoint, materialize


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node in its component.

    Root nodes have no row of their own in the output.
    """
    edges = df.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    edges = checkpoint(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(checkpoint(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("node").alias("centre"), col("root").alias("neighbour"))
    backward = struct(col("root").alias("centre"), col("node").alias("neighbour"))
    return edges.select(inline(array(forward, backward)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    nodes = _symmetrize_edges(edges).groupBy("centre")
    node_stats = nodes.agg(
        F.min("neighbour").alias("least"), count("*").alias("degree")
    )
    return node_stats.filter("least < centre AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    min_nodes = adjacency.groupBy("centre").agg(
        F.min(least("centre", "neighbour")).alias("root")
    )
    larger_neighbours = join_summary(
        adjacency.filter("neighbour > centre"), min_nodes, ["centre"]
    )
    return larger_neighbours.select(col("neighbour").alias("node"), "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, min_nodes, ["node"])
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
