"""Connected components via alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystar.operators.relational import skew_safe_join
from paystar.sources.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node reachable over the edges ``(a, b)``.

    Root nodes are omitted. Each iteration roughly halves the longest path and never increases the
    edge count. Neighbours are aggregated with ``min`` and never collected, so there is no limit on
    node degree.
    """
    edges = materialize(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    needs_iteration = not edges.isEmpty()
    while needs_iteration:
        updated_edges = _large_star(_small_star(edges))
        edges = materialize(
            updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        needs_iteration = not edges.filter("moved").isEmpty()
    return edges.select("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return skew_safe_join(edges, _min_neighbours(edges), "node").selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "root != lowest AS moved",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, "root", how="left").selectExpr(
        "node", "coalesce(lowest, root) AS root", "moved OR lowest IS NOT NULL AS moved"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
