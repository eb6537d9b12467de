"""SimHash near-duplicate detection using exact, tiled Hamming distance comparisons.

A tile holds fingerprints with the same popcount. The Hamming distance is at least the difference in
popcount, so tiles whose popcounts differ by more than the radius are never paired. To keep the work
linear, tiles are formed within buckets (the ``lane`` column), keyed on a subset of bit blocks. Each
block combination has its own set of buckets, and any pair within the radius shares at least one
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). No match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from skillmill.llm.frames import (
    document_key,
    finish_phase,
    map_text_batches,
    unique_column_name,
)
from skillmill.operators.components import (
    MAX_EDGES_IN_MEMORY,
    connected_components,
    find_min_reachable_nodes,
)
from skillmill.operators.joins import lookup_join
from skillmill.operators.ordering import top_per_group
from skillmill.runtime import materialize_with_count, register_pickle_by_value, stash

register_pickle_by_value(__name__)

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BUCKET_SIZE = 8192

_HASHES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle is
    treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = [
                _fingerprint(text, shingle_words) for text in texts.to_pylist()
            ]
            yield pa.array(fingerprints, pa.int64())

    return map_text_batches(text, fingerprint_batches, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Fingerprints match when their Hamming distance is at most ``radius``. Null and empty texts have
    fingerprint 0 and match like any other. Duplicate rows are preserved. Rows with a null id are
    matched too, but ``component_id`` is null only if every id in the component is null. Texts are
    never truncated. Empty input returns no rows. Other columns are ignored.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = stash(docs.select(col(id_col).alias("id"), fingerprint))
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("first"), count("*").alias("n")
    )
    nodes, n_distinct = materialize_with_count(nodes, stash)

    edges, n_edges = materialize_with_count(
        find_spanning_edges(nodes, n_distinct, radius), finish_phase
    )
    n_partitions = max(1, math.ceil(n_edges / MAX_EDGES_IN_MEMORY))
    components = connected_components(edges.coalesce(n_partitions)).toDF(
        "fingerprint", "component"
    )
    matched = nodes.join(components, "fingerprint", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    matched = stash(
        matched.withColumn("component", coalesce("component", "fingerprint"))
    )

    min_ids = matched.groupBy("component").agg(F.min("first").alias("least"))
    labels = lookup_join(matched, min_ids, "component").select("fingerprint", "least")
    return lookup_join(fingerprints, labels, "fingerprint", "left").select(
        col("id").alias(id_col),
        "fingerprint",
        coalesce("least", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept, with nulls ordered last. Exact duplicates collapse to one
    row, as do all null and empty texts.
    """
    key = document_key(id_col, text_col)
    keyed = docs.select(key.alias("key"), col(text_col).alias("text"))
    groups = find_near_duplicate_groups(keyed, shingle_words, radius, "key")
    key_cols = {
        unique_column_name(docs, field): key[field] for field in ("id", "variant")
    }
    canonical_keys = (
        groups.filter("key = component_id").select("key.*").toDF(*key_cols).distinct()
    )

    other_cols = struct("*").dropFields(f"`{text_col}`")
    rank_col = unique_column_name(docs, "n")
    deduped = top_per_group(
        docs.withColumns(key_cols), [*key_cols], [to_json(other_cols)], 1, rank_col
    )
    # An inner join reuses the window's partitioning, so the texts are shuffled only once.
    return deduped.join(canonical_keys, [*key_cols]).drop(*key_cols, rank_col)


def find_spanning_edges(
    nodes: DataFrame, n_nodes: int, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all pairs within ``radius``.

    ``nodes`` holds ``n_nodes`` distinct values of ``fingerprint``. A skewed bucket with over twice
    ``bucket_size`` fingerprints (e.g. from a large near-duplicate cluster) is split into slices.
    Each pair of its tiles becomes a separate row, so the work can be spread across tasks.
    """
    if not 0 <= radius < 32:
        raise ValueError("radius must be between 0 and 31")
    n_buckets = max(1, math.ceil(n_nodes / bucket_size))
    masks = _block_masks(radius, n_buckets)
    masked = col("fingerprint").bitwiseAND(col("mask"))
    bucketed = nodes.select(
        "fingerprint", posexplode(lit(masks)).alias("choice", "mask")
    )
    bucketed = bucketed.select(
        "fingerprint", "choice", pmod(xxhash64(masked), n_buckets).alias("lane")
    )

    bucket_keys = ["choice", "lane"]
    slice_counts = bucketed.groupBy(*bucket_keys).agg(
        ceil(count("*") / bucket_size).alias("slices")
    )
    sliced = lookup_join(
        bucketed, slice_counts.filter("slices > 2"), bucket_keys, "left"
    ).fillna({"slices": 1})
    tiles = sliced.groupBy(
        *bucket_keys,
        "slices",
        bit_count("fingerprint").alias("bits"),
        pmod(F.hash("fingerprint"), "slices").alias("slice"),
    ).agg(collect_list("fingerprint").alias("tile"))

    probes = tiles.toDF(*bucket_keys, "slices", "own_bits", "own_slice", "guest")
    probes = probes.withColumn(
        "bits", explode(sequence("own_bits", probes.own_bits + radius))
    )
    first_slice = when(probes.bits == probes.own_bits, probes.own_slice).otherwise(0)
    probes = probes.withColumn(
        "slice", explode(sequence(first_slice, probes.slices - 1))
    )
    pairs = probes.join(tiles, [*bucket_keys, "bits", "slice"]).select(
        "choice", "guest", "tile"
    )
    return pairs.mapInArrow(
        partial(_find_tile_edges, masks=masks, radius=radius), "a bigint, b bigint"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _HASHES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "big", signed=True)


def _block_masks(radius: int, n_buckets: int) -> np.ndarray:
    """Return all masks that omit ``radius`` blocks, using the fewest blocks for ``n_buckets``."""
    n_key_blocks = 1
    while 64 * n_key_blocks / (radius + n_key_blocks) < math.log2(n_buckets) + 2:
        n_key_blocks += 1
    bounds = [
        64 * block // (radius + n_key_blocks)
        for block in range(radius + n_key_blocks + 1)
    ]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return np.array(list(map(sum, combinations(blocks, n_key_blocks))), np.uint64).view(
        np.int64
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], masks: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's tiles, periodically compacting buffered edges into a spanning forest."""
    for batch in batches:
        buffer = [np.empty((2, 0), np.uint64)]
        n_pending = 0
        for mask_index, *tiles in zip(*batch.columns):
            probe, tile = (scalar.values.to_numpy().view(np.uint64) for scalar in tiles)
            for edges in _links(
                probe, tile, masks.view(np.uint64)[: mask_index.as_py()], radius
            ):
                buffer.append(edges)
                n_pending += edges.shape[1]
                if n_pending > max(8 * _COMPARISONS_PER_BATCH, buffer[0].shape[1]):
                    buffer = [_build_spanning_forest(buffer)]
                    n_pending = 0
        yield pa.record_batch(
            list(_build_spanning_forest(buffer).view(np.int64)), ["a", "b"]
        )


def _links(
    probe: np.ndarray, tile: np.ndarray, earlier_masks: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within ``radius``, excluding those already covered by an earlier mask."""
    step = max(1, _COMPARISONS_PER_BATCH // len(tile))
    for start in range(0, len(probe), step):
        hits = np.flatnonzero(
            np.bitwise_count(probe[start : start + step, None] ^ tile) <= radius
        )
        if len(hits):
            pairs = np.stack([probe[start + hits // len(tile)], tile[hits % len(tile)]])
            difference = pairs[0] ^ pairs[1]
            yield pairs[
                :, (difference != 0) & (earlier_masks[:, None] & difference).all(axis=0)
            ]


def _build_spanning_forest(edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return one edge from each non-root fingerprint to the smallest one in its component."""
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[find_min_reachable_nodes(*endpoints.reshape(2, -1), len(nodes))]
    return np.ascontiguousarray(np.stack([nodes, roots])[:, nodes != roots])
