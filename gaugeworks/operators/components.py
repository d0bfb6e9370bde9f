"""Connected components using alternating large-star and small-star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no step
collects a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.operators.joins import attach


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``(node, root)`` per connected node, where ``root`` is its component's smallest node.

    Root nodes have no row of their own.
    """
    oriented_edges = input_edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(oriented_edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = attach(edges, min_neighbours.withColumnRenamed("node", "root"), ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = attach(edges, min_neighbours, ["node"])
    return joined.select(new_src.alias("node"), F.col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, has_root, is_root)"
    )
    counts = endpoints.groupBy("node").agg(
        (F.sum("has_root") + F.max("is_root")).alias("roles")
    )
    return counts.filter(F.col("roles") > 1).isEmpty()
