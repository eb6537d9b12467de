"""Weighted PageRank on an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from skillmill.operators.joins import LookupTable
from skillmill.runtime import materialize_with_metrics, get_parallelism

EDGES_PER_SLICE = 10_000
MIN_EDGES_PER_TASK = 100_000

_STATE_COLUMNS = ["slices", "strength", "neighbours", "score", "residual", "direction"]


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Add each node's degree (``neighbours``) and PageRank ``score``, accurate to ``tolerance``.

    ``edges`` holds (node, neighbour, weight) rows in both directions. Edges are partitioned once,
    with high-degree nodes split into several slices, and only per-node values are shuffled after.

    On an undirected graph the fixed point solves a symmetric linear system, so the conjugate
    gradient method converges much faster than power iteration. Scores are scaled so that each
    node's teleport term is ``1 - damping``. Once no residual exceeds ``tolerance`` times that term,
    every score is within ``tolerance`` of its limit. Isolated nodes only rescale the result.
    """

    def weighted_dot(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b) / col("strength"))

    degrees = edges.groupBy("node").agg(
        count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        ceil(count("*") / edges_per_slice).alias("slices"),
    )
    degrees = LookupTable(degrees, "node")
    teleport = lit(1 - damping)
    state = degrees.table.withColumns(
        {"score": lit(0.0), "residual": teleport, "direction": teleport}
    )
    transitions = _build_transition_slices(edges, degrees).persist()
    try:
        while True:
            state, metrics = materialize_with_metrics(
                _with_matrix_vector_product(state, transitions, damping),
                worst=F.max(F.abs("residual")),
                error=weighted_dot("residual", "residual"),
                along=weighted_dot("direction", "effect"),
                effect=weighted_dot("effect", "effect"),
            )
            if (metrics["worst"] or 0.0) <= tolerance * (1 - damping):
                break
            state = _conjugate_gradient_step(state, metrics)
    finally:
        transitions.unpersist()

    scored = nodes.join(state.select("node", "neighbours", "score"), "node", "left")
    scored = scored.fillna({"neighbours": 0, "score": 1 - damping})
    scored, metrics = materialize_with_metrics(scored, total=F.sum("score"))
    return scored.withColumn("score", col("score") / (metrics["total"] or 1.0))


def _conjugate_gradient_step(state: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Take the optimal step along ``direction`` and compute the next conjugate direction.

    ``beta``, the ratio of the new to the old squared residual norm, is derived from ``metrics`` to
    avoid a second pass.
    """
    step_size = metrics["error"] / metrics["along"]
    beta = max(step_size * metrics["effect"] / metrics["along"] - 1, 0.0)
    residual = col("residual") - step_size * col("effect")
    return state.withColumns(
        {
            "score": col("score") + step_size * col("direction"),
            "residual": residual,
            "direction": residual + beta * col("direction"),
        }
    )


def _build_transition_slices(edges: DataFrame, degrees: LookupTable) -> DataFrame:
    """Build an adjacency list (``targets``) with transition probabilities per node and slice.

    Each iteration runs one task per partition, so small graphs get fewer partitions to limit
    scheduling overhead.
    """
    num_edges = degrees.table.agg(F.sum("neighbours")).first()[0] or 0
    num_partitions = min(
        get_parallelism(edges.sparkSession), 2 + num_edges // MIN_EDGES_PER_TASK
    )
    target = struct("neighbour", (col("weight") / col("strength")).alias("share"))
    slice_id = pmod(xxhash64("neighbour"), "slices")
    return (
        degrees.join(edges)
        .select("node", slice_id.alias("slice"), target.alias("target"))
        .repartition(num_partitions, "node", "slice")
        .groupBy("node", "slice")
        .agg(collect_list("target").alias("targets"))
    )


def _with_matrix_vector_product(
    state: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Add ``effect``, the decrease in each node's residual per unit step along ``direction``.

    Node state is unioned with the incoming messages, so a single aggregation combines them.
    """
    all_slice_ids = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
    senders = state.select("node", "direction", all_slice_ids).hint("shuffle_hash")
    messages = transitions.join(senders, ["node", "slice"]).select(
        "direction", inline("targets")
    )
    contributions = messages.select("neighbour", col("share") * col("direction")).toDF(
        "node", "sent"
    )
    product = F.max("direction") - damping * F.sum("sent")
    return (
        state.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in _STATE_COLUMNS),
            product.alias("effect"),
        )
    )
