"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The edge count never grows, and the number of iterations is roughly logarithmic in the component size. A node's
neighbours are only processed through aggregations and skew-aware joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.joins import join_group_values
from threadmill.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").filter(
        "node <> root"
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return join_group_values(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_group_values(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), ["node"]
    )
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every child node has exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS hangs), struct(root AS node, false AS hangs)))"
    )
    is_unconverged = F.bool_or("hangs") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
