"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Each vector gets one key per curve, and the keys are range-partitioned and sorted. A query is
compared with the vectors in a window around its position on each curve, plus one block for each of
its *probes* into neighbouring cells. An extra probe replicates only the query, whereas an extra
curve replicates every vector. Candidates are merged and ranked by exact score. Window and block
sizes are tuned to the minimum that reaches the target recall on a query sample, using brute-force
search as ground truth. Curves are searched in passes, so the vectors are never replicated on disk
for all curves at once.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    posexplode,
    sequence,
    size,
    spark_partition_id,
)

from skillmill.llm.arrays import concat_ranges
from skillmill.llm.frames import bounded_sample, finish_phase
from skillmill.llm.hilbert import AXES, HilbertCurves
from skillmill.runtime import (
    materialize_with_count,
    materialize_with_metrics,
    register_pickle_by_value,
    stash,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

NUM_CURVES = 8
NUM_PROBES = 16
TARGET_RECALL = 0.95
SAMPLE_VECTORS = 2048
SAMPLE_QUERIES = 256
BLOCK_VECTORS = 4096
COMPONENTS_PER_PASS = 12_000_000

_MIN_PASS_SIZE = 2
_QUERIES_PER_GROUP = 4096
_SCORES_PER_BATCH = 1 << 18
_RESULT_SCHEMA = "query_id bigint, id bigint, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    recall: float = TARGET_RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    curves: int = NUM_CURVES,
    probes: int = NUM_PROBES,
    sample_vectors: int = SAMPLE_VECTORS,
    sample_queries: int = SAMPLE_QUERIES,
    block_vectors: int = BLOCK_VECTORS,
    wave_components: int = COMPONENTS_PER_PASS,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours in ``vectors`` for each query.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the double-precision
    inner product of the original vectors. Ties are broken by smaller id, and a query never matches
    its own id. The curves are fitted on ``sample_vectors`` rows and the window is tuned on
    ``sample_queries`` rows; all rows are indexed. Rows with a null id are dropped, as are vectors
    that are null, empty, zero or contain a null or non-finite component. Duplicate ids keep the
    lexicographically smallest vector. Shorter vectors are zero-padded. Empty input returns no rows.
    Other columns are ignored.

    Each query searches ``probes`` positions per curve, including its own. Each pass searches as
    many curves as fit in a shuffle budget of ``wave_components`` vector components, with a minimum
    of two. The pass size does not affect the result.
    """
    if not 1 <= probes <= 2**AXES:
        raise ValueError(f"probes must be between 1 and {2**AXES}")
    vectors, metrics = materialize_with_metrics(
        _clean_vectors(vectors, id_col, vector_col),
        stash,
        rows=count("*"),
        width=F.max(size("vector")),
        square=F.max(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))),
    )
    queries, n_queries = materialize_with_count(
        _clean_vectors(queries, id_col, vector_col), stash
    )
    top_k = _merged(
        vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0), k, id_col
    )
    if not metrics["rows"] or not n_queries:
        return top_k

    dim = metrics["width"]
    max_norm = math.sqrt(metrics["square"])
    vector_sample = bounded_sample(
        vectors, "id", metrics["rows"], sample_vectors
    ).toArrow()
    fitted = HilbertCurves.fit(
        _project_to_sphere(_to_matrix(vector_sample["vector"], dim), max_norm), curves
    )
    positions = _compute_curve_positions(
        _compute_curve_keys(vectors, fitted, dim, max_norm, 1),
        _compute_curve_keys(queries, fitted, dim, None, probes),
    )
    positions = positions.withColumn(
        "place", positions.place - positions.curve.cast("bigint") * metrics["rows"]
    )

    query_sample = bounded_sample(queries, "id", n_queries, sample_queries).toArrow()
    radius = _find_min_search_radius(
        positions,
        _brute_force_search(query_sample, vectors, k),
        k,
        recall,
        block_vectors,
    )
    curves_per_pass = max(
        _MIN_PASS_SIZE,
        wave_components // ((metrics["rows"] + probes * n_queries) * dim),
    )
    for first_curve in range(0, curves, curves_per_pass):
        pass_positions = positions.where(
            col("curve").between(first_curve, first_curve + curves_per_pass - 1)
        )
        assignments = _assign_search_blocks(
            pass_positions, radius, min(2 * radius, block_vectors)
        )
        queries_and_vectors = _with_score_thresholds(queries, top_k, k).unionByName(
            vectors.withColumn("asks", lit(False)), allowMissingColumns=True
        )
        groups = assignments.join(queries_and_vectors, ["id", "asks"]).groupBy(
            "curve", "block", "party"
        )
        candidates = groups.applyInArrow(
            lambda group: _search_group(group, k), _RESULT_SCHEMA
        )
        top_k = finish_phase(_merged(candidates.union(top_k.drop("rank")), k, id_col))
    return top_k


def measure_recall(
    neighbours: DataFrame,
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_queries: int = 4 * SAMPLE_QUERIES,
) -> float:
    """Return recall@k of ``neighbours`` on a query sample, or 1 if there are no true neighbours."""
    queries = _clean_vectors(queries, id_col, vector_col)
    query_sample = bounded_sample(
        queries, "id", queries.count(), sample_queries
    ).toArrow()
    ground_truth = stash(
        _brute_force_search(
            query_sample, _clean_vectors(vectors, id_col, vector_col), k
        )
    )
    pairs = neighbours.select("query_id", col(id_col).alias("id"))
    n_expected = ground_truth.count()
    return (
        pairs.join(broadcast(ground_truth), ["query_id", "id"]).count() / n_expected
        if n_expected
        else 1.0
    )


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = df.id.isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    return df.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _compute_curve_keys(
    df: DataFrame, curves: HilbertCurves, dim: int, max_norm: float | None, probes: int
) -> DataFrame:
    """Return (curve, probe, key, asks, id) rows per vector. ``max_norm`` is None for queries."""

    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(
            _project_to_sphere(_to_matrix(vectors, dim), max_norm), probes
        )
        key_lists = pa.FixedSizeListArray.from_arrays(
            keys.ravel(), keys.shape[1] * probes
        )
        return key_lists.cast(pa.list_(pa.int64()))

    exploded_keys = posexplode(
        arrow_udf(compute_keys, "array<bigint>")("vector")
    ).alias("number", "key")
    return df.select(exploded_keys, "id").select(
        expr(f"number div {probes}").cast("int").alias("curve"),
        (col("number") % probes).alias("probe"),
        "key",
        lit(max_norm is None).alias("asks"),
        "id",
    )


def _compute_curve_positions(
    vector_keys: DataFrame, query_keys: DataFrame
) -> DataFrame:
    """Sort all keys and count the vectors (``place``) and queries (``turn``) preceding each row.

    Queries sort before vectors with the same key, and those vectors sort by id. This spreads
    duplicate vectors across range partitions and puts a query next to the ones that win the tie.
    """
    order = [asc("curve"), asc("key"), desc("asks"), asc("id"), asc("probe")]
    sorted_keys = (
        vector_keys.union(query_keys)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    sorted_keys = sorted_keys.select(
        "curve", "probe", "asks", "id", spark_partition_id().alias("range")
    )
    schema = f"{sorted_keys.schema.toDDL()}, place bigint, turn bigint"
    sorted_keys = finish_phase(sorted_keys.mapInArrow(_add_running_counts, schema))

    partition_counts = (
        sorted_keys.groupBy("range")
        .agg(count_if(~col("asks")), count_if("asks"))
        .collect()
    )
    shifted_counts = np.zeros(
        (max(row.range for row in partition_counts) + 2, 2), np.int64
    )
    for partition_id, *counts in partition_counts:
        shifted_counts[partition_id + 1] = counts
    global_positions = [
        (lit(offsets)[col("range")] + col(name)).alias(name)
        for name, offsets in zip(["place", "turn"], shifted_counts.cumsum(axis=0).T)
    ]
    return sorted_keys.select("curve", "probe", "asks", "id", *global_positions)


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of vectors and queries preceding each row of a sorted partition."""
    totals = {"place": 0, "turn": 0}
    for batch in batches:
        is_query = np.asarray(batch["asks"])
        for name, mask in zip(totals, [~is_query, is_query]):
            batch = batch.append_column(
                name, pa.array(totals[name] + mask.cumsum() - mask)
            )
            totals[name] += mask.sum()
        yield batch


def _find_min_search_radius(
    positions: DataFrame,
    ground_truth: DataFrame,
    k: int,
    recall: float,
    max_block_size: int,
) -> int:
    """Find the minimum radius, in curve positions, that reaches ``recall`` on the ground truth."""
    pairs = ground_truth.select("query_id", "id").toPandas()
    if pairs.empty:
        return k + 1
    ids = positions.sparkSession.createDataFrame(pa.table({"id": np.unique(pairs)}))
    sample_positions = positions.join(broadcast(ids), "id").toArrow().to_pandas()

    def pivot_positions(is_query: bool, id_col: str) -> np.ndarray:
        subset = sample_positions[sample_positions["asks"] == is_query]
        pivoted = subset.pivot(index="id", columns=["curve", "probe"], values="place")
        aligned = pivoted.sort_index(axis=1).loc[pairs[id_col]].to_numpy()
        return aligned.reshape(len(pairs), subset["curve"].nunique(), -1)

    query_pos = pivot_positions(True, "query_id")
    neighbour_pos = pivot_positions(False, "id")
    is_primary = np.arange(query_pos.shape[2]) == 0

    def estimate_recall(radius: int) -> float:
        block_size = min(2 * radius, max_block_size)
        first = (query_pos - radius * is_primary) // block_size
        last = (query_pos + radius * is_primary) // block_size
        return (
            (
                (first <= neighbour_pos // block_size)
                & (neighbour_pos // block_size <= last)
            )
            .any(axis=(1, 2))
            .mean()
        )

    radius = k + 1
    while estimate_recall(radius) < min(recall, 1):
        radius = math.ceil(1.1 * radius)
    log.info(
        "windows reach %d places each way; sampled recall %.3f",
        radius,
        estimate_recall(radius),
    )
    return radius


def _assign_search_blocks(
    positions: DataFrame, radius: int, block_size: int
) -> DataFrame:
    """Assign vectors and queries to search blocks, returning (curve, block, party, asks, id) rows.

    Queries concentrated at one position are split into groups (``party``), each with its own copy
    of the block. Blocks that no query searches are dropped.
    """

    def block_index(shift: int) -> Column:
        return expr(f"greatest(place + if(probe = 0, {shift}, 0), 0) div {block_size}")

    query_blocks = positions.where("asks").select(
        "curve",
        explode(sequence(block_index(-radius), block_index(radius))).alias("block"),
        expr(f"turn div {_QUERIES_PER_GROUP}").alias("party"),
        "asks",
        "id",
    )
    query_blocks = query_blocks.distinct()
    vector_blocks = positions.where("NOT asks").select(
        "curve", block_index(0).alias("block"), "asks", "id"
    )
    group_keys = query_blocks.select("curve", "block", "party").distinct()
    return query_blocks.unionByName(vector_blocks.join(group_keys, ["curve", "block"]))


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add ``bar``, each query's ``k``-th best score so far, as a threshold to prune candidates."""
    kth_neighbours = top_k.where(col("rank") == k)
    thresholds = kth_neighbours.select(
        col("query_id").alias("id"), col("score").alias("bar")
    )
    return queries.join(thresholds, "id", "left").withColumn("asks", lit(True))


def _brute_force_search(queries: pa.Table, vectors: DataFrame, k: int) -> DataFrame:
    """Scan ``vectors`` for the exact neighbours of a small query set, sent in the task closure."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_top_k(
                queries, pa.Table.from_batches([batch]), k
            ).to_batches()

    return _merged(vectors.mapInArrow(search_partition, _RESULT_SCHEMA), k, "id")


def _merged(candidates: DataFrame, k: int, id_col: str) -> DataFrame:
    """Keep the top ``k`` distinct candidates per query. Spark prunes by rank before the shuffle."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    )
    return ranked.where(col("rank") <= k).distinct()


def _search_group(group: pa.Table, k: int) -> pa.Table:
    is_query = np.asarray(group["asks"])
    thresholds = group["bar"].fill_null(-math.inf).to_numpy()[is_query]
    return _exact_top_k(group.filter(is_query), group.filter(~is_query), k, thresholds)


def _exact_top_k(
    queries: pa.Table,
    vectors: pa.Table,
    k: int,
    thresholds: np.ndarray | float = -math.inf,
) -> pa.Table:
    """Return each query's exact top ``k`` vectors, excluding those clearly below its threshold.

    Candidates are selected by matrix multiplication. Its rounding depends on row position, so they
    are rescored with a left-to-right sum, which gives a pair the same score in every task.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    vector_matrix = _to_matrix(vectors["vector"])
    query_matrix = _to_matrix(queries["vector"], vector_matrix.shape[1])
    ids = vectors["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    tolerance = (
        1e-9
        * np.abs(query_matrix).sum(axis=1, keepdims=True)
        * np.abs(vector_matrix).max(initial=0)
    )
    thresholds = np.broadcast_to(thresholds, len(query_ids))
    transposed = vector_matrix.T.copy()
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        not_self = query_ids[batch, None] != ids
        approx_scores = np.where(not_self, query_matrix[batch] @ transposed, -np.inf)
        kth_idx = max(len(ids) - k, 0)
        cutoffs = np.maximum(
            np.partition(approx_scores, kth_idx, axis=1)[:, kth_idx], thresholds[batch]
        )
        query_idx, vector_idx = np.nonzero(
            not_self & (approx_scores >= cutoffs[:, None] - tolerance[batch])
        )
        scores = np.zeros(len(query_idx))
        for query_values, vector_values in zip(query_matrix[batch].T, transposed):
            scores += query_values[query_idx] * vector_values[vector_idx]
        top_k = np.lexsort([ids[vector_idx], -scores, query_idx])[
            concat_ranges(0, np.bincount(query_idx)) < k
        ]
        results.append(
            (query_ids[batch][query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "id", "score"]
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``dim``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=dim or 0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def _project_to_sphere(matrix: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Project onto the unit sphere, where the nearest neighbour has the largest inner product.

    Vectors are divided by ``max_norm`` and given an extra component that makes their norm 1.
    Queries (``max_norm`` is None) are normalized to unit length (Neyshabur and Srebro, 2015).
    """
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    scale = np.maximum(norms if max_norm is None else max_norm, np.finfo(float).tiny)
    return np.hstack([matrix / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))])
