"""Tests for Hilbert keys and for nearest-neighbour search against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from skillmill.llm.hilbert import AXES, BITS, HilbertCurves, hilbert_keys
from skillmill.llm.jobs import embedding_neighbours
from skillmill.llm.neighbours import measure_recall, find_nearest_neighbours
from tests.llm.support import with_clashing_columns
from tests.support.tables import assert_rows_equal, collect_rows


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def validate_and_compute_recall(neighbours, matrix, k):
    """Validate scores and ranks, then return recall@k against an exact search."""
    matrix = matrix.astype(np.float32).astype(float)
    rows = collect_rows(neighbours)
    query_ids, hits = range(0, len(matrix), 20), 0
    assert len(rows) == k * len(query_ids)
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        scores[query_id] = -math.inf
        actual = sorted(
            (r["rank"], -r["score"], r["vec_id"])
            for r in rows
            if r["query_id"] == query_id
        )
        expected = sorted((-scores[vec_id], vec_id) for _, _, vec_id in actual)
        assert actual == [(rank, *entry) for rank, entry in enumerate(expected, 1)]
        hits += len(
            {vec_id for _, vec_id in expected}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / len(rows)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 5), (3, 3), (5, 2), (10, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_probes_start_at_query_point_and_cross_nearest_hyperplanes_first():
    curves = HilbertCurves(np.eye(AXES)[None], np.zeros((1, 1, AXES)))
    point = np.array([[0.9, -0.2, 0.8, 0.7, 0.1, -0.6, 0.5, 1.1, -1.2, 1.3]])
    expected_points = np.repeat(point, 3, axis=0)
    expected_points[1, 4], expected_points[2, 1] = -0.1, 0.2
    probe_keys = curves.keys(point, probes=16).ravel()
    assert probe_keys[:3].tolist() == curves.keys(expected_points).ravel().tolist()
    assert len(set(probe_keys >> AXES * (BITS - 1))) == 16


@pytest.mark.parametrize("probes", [0, 2**AXES + 1])
def test_rejects_out_of_range_probe_count(spark, probes):
    with pytest.raises(ValueError, match="probes"):
        find_nearest_neighbours(
            embeddings(spark, []), embeddings(spark, []), probes=probes
        )


def test_handles_edge_case_rows(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (5, [2, 9]), (3, [2, -1]), (3, [4, 4])]
    rows += [(8, [-1]), (9, [0, 0, 7])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors = embeddings(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_vectors, 20)]
    )
    vectors = with_clashing_columns(vectors)
    neighbours = find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0 OR vec_id > 20"), vectors
    )
    assert_rows_equal(
        neighbours, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 9, 0.0), (0, 4, 8, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    neighbours = find_nearest_neighbours(
        embeddings(spark, rows), embeddings(spark, rows)
    )
    assert neighbours.columns == ["query_id", "rank", "vec_id", "score"]
    assert_rows_equal(neighbours, [])


def test_recall_with_varying_norms_duplicates_and_small_blocks(spark, cluster_like):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.4, size=(1500, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours = find_nearest_neighbours(
        queries, vectors, k=10, curves=8, block_vectors=64
    ).cache()
    recall = validate_and_compute_recall(neighbours, matrix, 10)
    assert recall >= 0.9
    assert measure_recall(neighbours, queries, vectors, k=10) == pytest.approx(recall)
    neighbours.unpersist()


def test_batched_search_matches_single_pass(spark):
    matrix = np.random.default_rng(1).integers(-3, 4, size=(1200, 16))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    args = vectors.filter("vec_id % 20 = 0"), vectors
    single_pass = collect_rows(find_nearest_neighbours(*args, curves=7))
    assert_rows_equal(
        find_nearest_neighbours(*args, curves=7, wave_components=0), single_pass
    )


def test_embedding_neighbours_meets_recall_threshold(spark, large_tables):
    rows = sorted(large_tables.rows("embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, large_tables.dir), matrix, 20
        )
        >= 0.9
    )
