"""Tests for sequence packing: worked examples and invariants."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from skillmill.llm.bpe import ByteBpe
from skillmill.llm.jobs import BPE_RANKS
from skillmill.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_sequences,
    pack_token_ids,
    compute_sequence_costs,
)
from skillmill.llm.tables import get_tokenizer_path
from tests.llm.support import documents, edge_case_texts, with_clashing_columns
from tests.support.plain import group_by
from tests.support.tables import assert_rows_equal, collect_rows


def counts(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, n_tokens bigint")


def validate_and_collect_sequences(placements):
    """Return each sequence's pieces in order, asserting that they fit without gaps or overlaps."""
    sorted_pieces = sorted(
        collect_rows(placements), key=lambda piece: piece["position"]
    )
    sequences = list(
        group_by(sorted_pieces, lambda piece: piece["sequence_id"]).values()
    )
    for pieces in sequences:
        end_offsets = list(accumulate(piece["n_tokens"] for piece in pieces))
        assert [piece["position"] for piece in pieces] == [0, *end_offsets[:-1]]
        ((filled, capacity),) = {
            (piece["filled"], piece["capacity"]) for piece in pieces
        }
        assert end_offsets[-1] == filled <= capacity
    return sequences


def sequence_layouts(placements):
    return sorted(
        (s[0]["capacity"], [piece["n_tokens"] for piece in s])
        for s in validate_and_collect_sequences(placements)
    )


def test_uses_best_fit_placement(spark):
    placements = pack_sequences(counts(spark, enumerate([7, 5, 4, 1])), {10: 1.0})
    assert sequence_layouts(placements) == [(10, [5, 4, 1]), (10, [7])]


@pytest.mark.parametrize(
    "costs, expected",
    [
        ({4: 4.0, 8: 7.0}, [(4, [3]), (8, [3, 3]), (8, [6])]),
        ({4: 4.0, 8: 20.0}, [(4, [3]), (4, [3]), (4, [3]), (8, [6])]),
        ({3: 4.0, 6: 6.5, 8: 7.0}, [(3, [3]), (6, [3, 3]), (6, [6])]),
    ],
)
def test_costs_determine_initial_and_final_sequence_capacity(spark, costs, expected):
    assert (
        sequence_layouts(pack_sequences(counts(spark, enumerate([6, 3, 3, 3])), costs))
        == expected
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (4, 5), (4, 5), (5, 25)]
    placements = pack_sequences(with_clashing_columns(counts(spark, rows)), {10: 1.0})
    assert sequence_layouts(placements) == [
        (10, [5, 5]),
        (10, [5, 5]),
        (10, [10]),
        (10, [10]),
    ]
    assert_rows_equal(
        placements.select("doc_id", "first_token", "n_tokens"),
        [(None, 0, 5), (4, 0, 5), (4, 0, 5), (5, 0, 10), (5, 10, 10), (5, 20, 5)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(pack_sequences(counts(spark, [])), [])


def test_sharded_packing_is_lossless_efficient_and_partition_independent(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 1 + int(rng.lognormvariate(6.3, 1.2))) for doc_id in range(4000)
    ] + [(-1, 90)] * 2000
    placements = pack_sequences(counts(spark, rows), shard_pieces=1500)
    sequences = validate_and_collect_sequences(placements)
    tokens_by_doc = Counter()
    for piece in (piece for pieces in sequences for piece in pieces):
        tokens_by_doc[piece["doc_id"]] += piece["n_tokens"]
    assert tokens_by_doc == dict(rows) | {-1: 180_000}

    first_pieces = [pieces[0] for pieces in sequences]
    assert all(
        p["capacity"] == min(n for n in SEQUENCE_LENGTHS if n >= p["filled"])
        for p in first_pieces
    )
    assert tokens_by_doc.total() >= 0.98 * sum(
        piece["capacity"] for piece in first_pieces
    )
    costs = compute_sequence_costs()
    assert (
        sum(costs[piece["capacity"]] for piece in first_pieces)
        < tokens_by_doc.total() / 8192 * costs[8192]
    )
    repacked = pack_sequences(
        counts(spark, reversed(rows)).repartition(5), shard_pieces=1500
    )
    assert_rows_equal(repacked, collect_rows(placements))


def make_token_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")


def validate_and_unpack(packed, pad_id):
    """Validate offsets and trailing padding, and yield each piece as (doc_id, first_token, ids)."""
    for sequence in packed.collect():
        ids = sequence.token_ids
        assert ids[sequence.filled :] == [pad_id] * (
            sequence.capacity - sequence.filled
        )
        end_offsets = list(accumulate(piece.n_tokens for piece in sequence.pieces))
        assert [*(piece.position for piece in sequence.pieces), sequence.filled] == [
            0,
            *end_offsets,
        ]
        for piece, end in zip(sequence.pieces, end_offsets):
            yield piece.doc_id, piece.first_token, tuple(ids[piece.position : end])


def test_preserves_token_ids_of_edge_case_rows(spark, cluster_like):
    rows = [
        (1, None),
        (2, []),
        (None, [7]),
        (3, [1, 2]),
        (3, [8, 9]),
        (4, list(range(10, 19))),
    ]
    docs = with_clashing_columns(make_token_df(spark, rows + [(5, [5, 6, 5])] * 30))
    assert Counter(
        validate_and_unpack(pack_token_ids(docs, -1, {2: 3.0, 4: 4.0}), -1)
    ) == {
        (None, 0, (7,)): 1,
        (3, 0, (1, 2)): 1,
        (3, 0, (8, 9)): 1,
        (4, 0, (10, 11, 12, 13)): 1,
        (4, 4, (14, 15, 16, 17)): 1,
        (4, 8, (18,)): 1,
        (5, 0, (5, 6, 5)): 30,
    }


def test_pack_token_ids_handles_empty_input(spark):
    assert_rows_equal(pack_token_ids(make_token_df(spark, []), 0), [])


def test_encoded_documents_round_trip_through_packing(spark):
    bpe = ByteBpe.from_rank_file(get_tokenizer_path(BPE_RANKS))
    docs = documents(spark, enumerate(edge_case_texts())).withColumn(
        "token_ids", bpe.encode("text")
    )
    pieces_by_doc = group_by(
        sorted(validate_and_unpack(pack_token_ids(docs, 50256), 50256)),
        lambda piece: piece[0],
    )
    reassembled = {
        doc_id: [token for *_, ids in pieces for token in ids]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        row.doc_id: row.token_ids for row in docs.collect() if row.token_ids
    }
