"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.runtime import (
    materialize,
    materialize_with_count,
    register_pickle_by_value,
    stash,
)

register_pickle_by_value(__name__)

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of the edges (a, b) with ``component``, a representative node id.

    Each iteration merges every node into its minimum-hash neighbour, which shrinks the graph by a
    constant factor, so a chain of n nodes takes O(log n) iterations (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Before merging, each task rewrites its local
    edges as star graphs, which reduces skew from hubs and resolves most short chains immediately.
    """
    edges = edges.select("a", "b")
    to_stars = partial(_rewrite_as_stars, limit=edges_in_memory)
    mappings = []
    for seed in count():
        hashed = edges.select(
            "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in "ab")
        )
        stars = materialize(hashed.mapInArrow(to_stars, edges.schema))
        candidates = stars.select(explode(array("a", "b")).alias("node"), "b")
        component = min_by("b", struct(xxhash64(lit(seed), "b"), "b")).alias(
            "component"
        )
        mapping = LookupTable(candidates.groupBy("node").agg(component), "node")
        mappings.append(mapping.table)
        for endpoint in "ab":
            merged = mapping.join(stars.withColumnRenamed(endpoint, "node"))
            stars = merged.drop("node").withColumnRenamed("component", endpoint)
        edges, n_edges = materialize_with_count(
            stars.filter("a != b").select("a", "b").distinct(), stash
        )
        if not n_edges:
            break

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined = lookup_join(
            prev_mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _rewrite_as_stars(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rewrite a task's edges as star graphs, about ``limit`` at a time to bound memory use."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _as_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _as_stars(pa.Table.from_batches(buffer))


def _as_stars(edges: pa.Table) -> pa.RecordBatch:
    """Link each node of the edges (a, b, hash of a, hash of b) to its minimum-hash reachable node."""
    endpoints = pa.chunked_array(edges[0].chunks + edges[1].chunks).combine_chunks()
    hash_order = np.argsort(np.concatenate([edges[2], edges[3]]), kind="stable")
    encoded = endpoints.take(hash_order).dictionary_encode()
    node_indices = np.empty(len(endpoints), dtype=np.int64)
    node_indices[hash_order] = encoded.indices.to_numpy()
    root = find_min_reachable_nodes(*np.split(node_indices, 2), len(encoded.dictionary))
    return pa.record_batch(
        {"a": encoded.dictionary, "b": encoded.dictionary.take(root)}
    )


def find_min_reachable_nodes(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable via the edges (a, b) for each node in ``range(n_nodes)``."""
    # Union-find: attach each edge's larger root to its smaller root, then compress paths.
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
