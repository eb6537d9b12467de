"""Pack documents into training sequences of several allowed lengths using best-fit decreasing."""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skillmill.operators.joins import salted_join
from skillmill.runtime import materialize_with_count, register_pickle_by_value, stash

register_pickle_by_value(__name__)

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 50_000

_SEQUENCES_PER_SHARD = 1 << 32
_PLACEMENT_SCHEMA = "sequence_id bigint, capacity int, filled int, position int"


def compute_sequence_costs(
    lengths: Sequence[int] = SEQUENCE_LENGTHS,
    overhead: float = 128,
    attention_span: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    Each sequence has a fixed ``overhead``, and attention doubles the per-token cost at a length of
    ``attention_span``.
    """
    return {
        length: overhead + length * (1 + length / attention_span) for length in lengths
    }


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token of ``docs`` to a sequence whose length is a key of ``costs``.

    Only documents exceeding the maximum sequence length are split, into pieces of that length plus
    a remainder. Pieces are assigned, longest first, to the open sequence with the tightest fit. If
    none fits, a new sequence is opened at the length with the lowest cost per token, given the
    tokens left to pack. Finally, each sequence is resized to the cheapest length that holds its
    contents. Pieces are hash-partitioned into shards of about ``shard_pieces`` pieces, which are
    packed independently.

    Returns one row per piece: the id, ``first_token`` and ``n_tokens`` within the document, and the
    ``sequence_id``, ``capacity``, ``filled`` token count and ``position`` within the sequence.
    Null, zero or negative token counts produce no pieces. Rows with a null or duplicate id are
    packed normally. Ties are broken by smaller id and shorter length. Empty input returns no rows.
    Other columns are ignored.
    """
    costs = _normalize_costs(costs)
    max_length = max(costs)
    counts = docs.select(
        col(id_col).alias("id"), col(tokens_col).cast("bigint").alias("total")
    )
    starts = when(counts.total > 0, sequence(lit(0), counts.total - 1, lit(max_length)))
    pieces = counts.withColumn("first_token", explode(starts))
    size = (
        least(pieces.total - pieces.first_token, lit(max_length))
        .cast("int")
        .alias("n_tokens")
    )

    # Number duplicate rows so they don't all hash to the same shard.
    pieces = pieces.groupBy("id", "first_token", size).agg(count("*").alias("copies"))
    pieces = pieces.withColumn("copy", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )
    pieces, n_pieces = materialize_with_count(pieces, stash)
    shard = pmod(xxhash64(*pieces.columns), max(1, math.ceil(n_pieces / shard_pieces)))
    sharded = pieces.withColumn("shard", shard).drop("copy")
    schema = f"{sharded.drop('shard').schema.toDDL()}, {_PLACEMENT_SCHEMA}"
    packed = sharded.groupBy("shard").applyInArrow(
        lambda group: _pack_shard(group, costs), schema
    )
    return packed.withColumnRenamed("id", id_col)


def pack_token_ids(
    docs: DataFrame,
    pad_id: int,
    costs: Mapping[int, float] | None = None,
    id_col: str = "doc_id",
    ids_col: str = "token_ids",
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build the sequences planned by ``pack_sequences`` from the token ids of ``docs``.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``filled``, ``token_ids`` padded to
    capacity with ``pad_id``, and the ordered ``pieces``. Each piece has the id, ``first_token``,
    ``n_tokens`` and ``position``, which a trainer can use to mask cross-document attention. Null or
    empty lists produce no pieces; behaviour otherwise matches ``pack_sequences``. Token lists are
    split before the shuffle, so no shuffled row is longer than a sequence.
    """
    max_length = max(_normalize_costs(costs))
    key = struct(col(id_col).alias("id"), xxhash64(ids_col).alias("variant")).alias(
        "key"
    )
    token_lists = stash(
        docs.select(key, col(ids_col).alias("ids"), F.size(ids_col).alias("total"))
    )
    placements = stash(pack_sequences(token_lists, costs, "key", "total", shard_pieces))

    def slice_piece(start: Column) -> Column:
        ids = F.slice("ids", start + 1, max_length).alias("ids")
        return struct(start.cast("bigint").alias("first_token"), ids)

    starts = when(
        token_lists.total > 0, sequence(lit(0), token_lists.total - 1, lit(max_length))
    )
    join_keys = ["key", "first_token"]
    piece_tokens = token_lists.select(
        "key", inline(transform(starts, slice_piece))
    ).dropDuplicates(join_keys)
    source = struct(col("key.id").alias(id_col), "first_token", "n_tokens", "position")
    piece = struct("position", source.alias("source"), "ids")
    sequences = (
        salted_join(placements, piece_tokens, join_keys, "inner")
        .groupBy("sequence_id", "capacity", "filled")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
    )
    padding = array_repeat(lit(pad_id), col("capacity") - col("filled"))
    return sequences.select(
        "sequence_id",
        "capacity",
        "filled",
        concat(flatten("pieces.ids"), padding).alias("token_ids"),
        col("pieces.source").alias("pieces"),
    )


def _normalize_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = dict(sorted((compute_sequence_costs() if costs is None else costs).items()))
    if not costs or min(costs) < 1:
        raise ValueError("there must be sequence lengths, and they must be positive")
    return costs


def _pack_shard(pieces: pa.Table, costs: dict[int, float]) -> pa.Table:
    order = [
        ("n_tokens", "descending"),
        ("id", "ascending"),
        ("first_token", "ascending"),
    ]
    pieces = pieces.sort_by(order)
    sequence_ids, positions, token_counts = _pack_best_fit(
        pieces["n_tokens"].to_pylist(), costs
    )
    capacities = [
        min((length for length in costs if length >= n), key=costs.get)
        for n in token_counts
    ]
    placement = {
        "sequence_id": pieces["shard"].to_numpy() * _SEQUENCES_PER_SHARD + sequence_ids,
        "capacity": np.array(capacities, np.int32)[sequence_ids],
        "filled": np.array(token_counts, np.int32)[sequence_ids],
        "position": np.array(positions, np.int32),
    }
    return pa.table(
        {name: pieces[name] for name in ("id", "first_token", "n_tokens")} | placement
    )


def _pack_best_fit(
    sizes: list[int], costs: dict[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return each piece's sequence id and position, and each sequence's token count."""
    sequence_ids, positions, token_counts = [], [], []
    free_spaces: list[int] = []
    ids_by_free_space = defaultdict(list)
    remaining_tokens = sum(sizes)
    for size in sizes:
        best_fit_idx = bisect.bisect_left(free_spaces, size)
        if best_fit_idx < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            sequence_id = ids_by_free_space[free_space].pop()
            if not ids_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        else:
            candidate_lengths = (length for length in costs if length >= size)
            free_space = min(
                candidate_lengths,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            sequence_id = len(token_counts)
            token_counts.append(0)
        sequence_ids.append(sequence_id)
        positions.append(token_counts[sequence_id])
        token_counts[sequence_id] += size
        remaining_tokens -= size
        if not ids_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        ids_by_free_space[free_space - size].append(sequence_id)
    return sequence_ids, positions, token_counts
