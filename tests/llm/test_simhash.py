"""Tests for SimHash fingerprints and near-duplicate clustering against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skillmill.llm.jobs import simhash_components
from skillmill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from skillmill.runtime import stash
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_edges(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    component_by_node = reference_components(nodes, brute_force_edges(nodes, 4))
    for doc_id, fingerprint in fingerprints:
        member_ids = [
            other_id
            for other_id, other in fingerprints
            if other_id is not None and other in component_by_node[fingerprint]
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(3000)
    rows = [
        *edge_case_rows(),
        (50, long_text),
        (40, f"{long_text} more"),
        (None, "all alone"),
    ]
    expected = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, component_id)
        for doc_id, fingerprint, component_id in brute_force_clusters(rows)
    ]
    assert expected[-3][2] == 40 and expected[-1][2] is None
    assert_rows_equal(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, rows))),
        expected,
    )


@pytest.mark.parametrize(
    "radius, lane_size, stated_count",
    [(4, 8192, 900), (4, 20, 900), (3, 50, 10**9), (0, 20, 900)],
)
def test_spanning_edges_produce_same_components_as_all_pairs(
    spark, radius, lane_size, stated_count
):
    rng = random.Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randint(1, 4)) for _ in range(300)
    ]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(3, 5))
        )
    nodes = sorted(set(fingerprints))
    table = pa.table({"fingerprint": np.array(nodes, np.uint64).view(np.int64)})
    signed_edges = find_spanning_edges(
        spark.createDataFrame(table), stated_count, radius, lane_size
    ).collect()
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    assert reference_components(nodes, edges) == reference_components(
        nodes, brute_force_edges(nodes, radius)
    )


def test_keeps_one_row_per_near_duplicate_group(spark, cluster_like):
    duplicates = [
        (doc_id, generate_prose(50).upper().lower()) for doc_id in range(10, 60)
    ]
    rows = [
        *duplicates,
        *duplicates[:2],
        (10, generate_prose(9, 1)),
        (None, "no id"),
        (None, "no  ID"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (7, ""), (6, None)]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.selectExpr("doc_id", "if(doc_id IS NULL, NULL, text)", "key"),
        [
            (10, generate_prose(50), "key"),
            (10, generate_prose(9, 1), "key"),
            (None, None, "key"),
            (6, None, "key"),
        ],
    )


def test_text_column_is_shuffled_once(spark, cluster_like, capsys):
    drop_near_duplicates(stash(documents(spark, [(1, "a"), (2, "a")]))).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_handles_empty_input(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


def test_simhash_components_match_brute_force(spark, table_sets):
    tables = table_sets("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in tables.rows("documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_clusters(rows)
    ]
    assert_rows_equal(simhash_components(spark, tables.dir), expected)
