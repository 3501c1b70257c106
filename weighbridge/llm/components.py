"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.operators.joins import salted_join
from weighbridge.workspace import store


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``parent``.

    Root nodes have no row of their own. Alternates small-star and large-star steps (Kiveris
    et al. 2014), so paths shrink geometrically and the edge count never grows.
    """
    edges = store(edges.distinct())
    while not _has_converged(edges):
        edges = store(_large_star(store(_small_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = salted_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = salted_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(1) > 1").alias("tangled")
    )
    return not node_status.filter("tangled").count()
