"""Distributed connected components for graphs that do not fit on a single machine.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The edge count never grows, and each iteration shortens paths by a constant factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.joins import with_join_hint
from tripstrata.session import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    src_col, dst_col = edge_list.columns
    edges = checkpoint(
        edge_list.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while True:
        num_edges, num_unconverged = _count_edges_and_unconverged_nodes(edges)
        if not num_unconverged:
            return edges
        edges = checkpoint(_small_star(_large_star(edges, num_edges), num_edges))


def _count_edges_and_unconverged_nodes(edges: DataFrame) -> tuple[int, int]:
    """Return the number of edges and the number of unconverged nodes.

    A node has not converged if it has multiple roots, or if it both is a root and has one.
    """
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.selectExpr("sum(roots)", "count_if(roots > 0 AND edges > 1)").first()


def _get_min_roots(edges: DataFrame, num_edges: int, key_col: str) -> DataFrame:
    """Return each node (as `key_col`) with its minimum root (as `lowest`).

    `num_edges` is an upper bound on the result size, so it is used to choose the join hint.
    """
    return with_join_hint(
        edges.groupBy("node").agg(F.min("root")).toDF(key_col, "lowest"), num_edges
    )


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Reconnect each node to the minimum root of its current root, if there is one."""
    joined = edges.join(_get_min_roots(edges, num_edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    joined = edges.join(_get_min_roots(edges, num_edges, "node"), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
