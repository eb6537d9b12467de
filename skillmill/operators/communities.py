"""Modularity-based community detection for undirected weighted graphs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from skillmill.operators.components import connected_components
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.runtime import materialize_with_metrics, stash

MIN_GAIN = 0.001


def detect_communities(edges: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """Assign each ``node`` a ``community``, given edges (node, neighbour, weight) in both directions.

    Each node is first grouped with the neighbour whose edge weight most exceeds its expected value.
    Then, in a synchronous version of Louvain's local moving phase, each node moves to the community
    with the highest modularity gain, until an iteration gains less than ``min_gain``. Returns the
    best assignment found.
    """
    strengths = LookupTable(
        edges.groupBy("node").agg(F.sum("weight").alias("strength")), "node"
    )
    total_strength = float(strengths.table.agg(F.sum("strength")).first()[0] or 1)

    singletons = strengths.table.withColumn("community", col("node"))
    initial_moves = (
        _find_best_moves(edges, singletons, total_strength)
        .select("node", "community")
        .toDF("a", "b")
    )
    seeds = connected_components(initial_moves).withColumnRenamed(
        "component", "community"
    )
    assignment = stash(strengths.table.join(seeds, "node"))

    best_assignment = assignment
    best_modularity = -math.inf
    while True:
        moves = _find_best_moves(edges, assignment, total_strength)
        next_assignment, metrics = materialize_with_metrics(
            moves, stash, fit=F.sum("fit")
        )
        gain = (metrics["fit"] or 0.0) - best_modularity
        if gain > 0:
            best_assignment = assignment
            best_modularity = metrics["fit"] or 0.0
        if gain < min_gain:
            return best_assignment.select("node", "community")
        assignment = next_assignment.drop("fit")


def _find_best_moves(
    edges: DataFrame, assignment: DataFrame, total_strength: float
) -> DataFrame:
    """Return each node's best ``community`` and its current modularity contribution, ``fit``."""
    volumes = assignment.groupBy("community").agg(F.sum("strength").alias("volume"))
    members = LookupTable(lookup_join(assignment, volumes, "community"), "node")

    neighbour_communities = members.join(edges).select(
        col("neighbour").alias("node"),
        col("community").alias("option"),
        "volume",
        "weight",
    )
    current_communities = members.table.select("node", "community", "volume", lit(0))
    candidates = neighbour_communities.union(current_communities)
    weights = candidates.groupBy("node", "option", "volume").agg(
        F.sum("weight").alias("tie")
    )

    strength = col("strength")
    is_current = col("option") == col("community")
    excess_weight = col("tie") - strength / total_strength * col("volume")
    gain = excess_weight + when(
        is_current, strength / total_strength * strength
    ).otherwise(0)
    return (
        members.narrowed("strength", "community")
        .join(weights)
        .groupBy("node", "strength")
        .agg(
            max_by("option", struct(gain, is_current, "option")).alias("community"),
            F.sum(when(is_current, excess_weight / total_strength)).alias("fit"),
        )
    )
