"""In-memory and distributed connected components algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staywatch.operators.joins import disable_broadcast, lookup_join
from staywatch.sources.workspace import StagingFn


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge components along new edges and return the smallest node in each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def connected_components(edges: DataFrame, stage: StagingFn) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, its component's lowest id.

    Uses the large-star, small-star algorithm (Kiveris et al., 2014). It takes a logarithmic number
    of iterations, never increases the edge count, and does not build adjacency lists.
    """
    ordered = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = stage(ordered.filter("node != root").distinct())
    while not _has_converged(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_roots = _min_root_per_node(edges).toDF("root", "least")
    joined = lookup_join(edges, disable_broadcast(min_roots), ["root"])
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, disable_broadcast(_min_root_per_node(edges)), ["node"], "inner"
    )
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check if every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    node_flags = endpoints.groupBy("id").agg(
        expr("any(has_root) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0
