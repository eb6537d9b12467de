"""Transitive closure of a parent-child hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skillmill.operators.joins import lookup_join
from skillmill.runtime import materialize_with_metrics


def build_closure_table(edges: DataFrame) -> DataFrame:
    """Expand (node, parent), one row per node, to (node, ancestor, distance).

    Each node is its own ancestor at distance 0, and traversal stops at a dangling parent reference.
    Each iteration doubles the distance covered. Only the shortest path to an ancestor is kept, so
    the loop terminates even with cycles.
    """
    nodes = edges.select(col("node").alias("parent"))
    parent_paths = edges.join(nodes, "parent", "left_semi").select(
        "node", "parent", lit(1)
    )
    paths = edges.select(
        "node", col("node").alias("ancestor"), lit(0).alias("distance")
    )
    paths = paths.union(parent_paths)
    depth = 1
    while True:
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            F.min("distance").alias("distance")
        )
        closure, metrics = materialize_with_metrics(
            shortest_paths, longest=F.max("distance")
        )
        if (metrics["longest"] or 0) < depth:
            return closure
        frontier = (
            closure.filter(col("distance") == depth)
            .drop("distance")
            .toDF("ancestor", "beyond")
        )
        extended = lookup_join(closure, frontier, "ancestor")
        paths = closure.union(
            extended.select("node", "beyond", col("distance") + depth)
        )
        depth *= 2
