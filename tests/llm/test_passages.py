"""Tests for suffix arrays and passage deduplication against brute-force references."""

import hashlib
import math
import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skillmill.llm import passages
from skillmill.llm.jobs import repeated_passage_report
from skillmill.llm.passages import remove_repeated_passages, deduplicate_passages
from skillmill.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal


def brute_force_deduplicate(rows, window_size=50):
    """Yield the expected (doc_id, removed byte ranges, retained bytes) for each row."""
    encoded_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_key, data in sorted(encoded_docs):
        for offset in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[offset : offset + window_size], doc_key)
    for (doc_id, _), (doc_key, data) in zip(rows, encoded_docs):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window_size + 1):
            if first_doc_by_window[data[offset : offset + window_size]] < doc_key:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], retained


def assert_matches_brute_force(spark, rows, window_size=50, **options):
    result = remove_repeated_passages(documents(spark, rows), window_size, **options)
    assert_rows_equal(
        result.select("doc_id", "removed", "kept"),
        brute_force_deduplicate(rows, window_size),
    )


def assert_valid_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda offset: text[offset : offset + 500])
    suffix_offsets = suffix_array(data)
    assert suffix_offsets.tolist() == expected
    assert permuted_lcp_array(data, suffix_offsets)[suffix_offsets].tolist() == [
        len(
            commonprefix(
                [text[offset : offset + 500], text[prev_offset : prev_offset + 500]]
            )
        )
        for offset, prev_offset in zip(expected, [len(text), *expected])
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60), st.integers(1, 6))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    assert_valid_suffix_array(bytes(pattern) * repeats)


def test_suffix_array_handles_substring_ranks_exceeding_16_bits():
    text = random.Random(1).randbytes(150_000)
    assert_valid_suffix_array(text + text[:300])


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        (1, f"!{passage}!"),
        (2, f"<<{passage}#{passage}"),
        (3, passage[:49]),
        (4, passage[:25]),
        (5, passage[25:]),
        (0, "z" * 200),
    ]
    result = remove_repeated_passages(documents(spark, rows)).filter(
        "size(removed) > 0"
    )
    assert_rows_equal(result.drop("text"), [(2, [(2, 52), (53, 103)], b"<<#")])


@pytest.mark.parametrize("size, cell_bytes", [(50, 1 << 21), (50, 2000), (17, 3000)])
def test_deduplicates_random_shared_passages(spark, size, cell_bytes):
    rng = random.Random(size)
    sources = [generate_prose(60, seed) for seed in range(12)] + ["xy" * 200, "é" * 150]

    def sample_passage():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(5, 120)]

    rows = [
        (rng.randrange(-50, 400), "".join(sample_passage() for _ in range(6)))
        for _ in range(200)
    ]
    assert_matches_brute_force(spark, rows, size, cell_bytes=cell_bytes)


def test_handles_phrase_shared_by_all_documents(spark, cluster_like):
    phrase = "the very same forty-four bytes stand in all "
    rows = [
        (n, f"{generate_prose(4, n % 450)} {phrase}{generate_prose(4, -n)}")
        for n in range(600)
    ]
    assert_matches_brute_force(spark, rows, cell_bytes=4000)


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    assert_matches_brute_force(
        spark, [*rows, (99, rows[10][1][1000:150_000]), (98, "a" * 80)]
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, "short")])


def test_preserves_valid_utf8_and_other_columns(spark):
    shared = "x" * 20 + generate_prose(10)
    rows = [(1, f"é{shared}é"), (2, f"A©{shared}èZ"), (3, shared), (4, None), (5, "")]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [rows[0], (2, "AZ"), (4, None), (5, "")]
    assert_rows_equal(
        deduplicate_passages(docs), [(*row, *docs.columns[2:]) for row in expected]
    )
    assert remove_repeated_passages(docs).columns == docs.columns


def test_repeated_passage_report_matches_brute_force(spark, table_sets):
    tables = table_sets("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in tables.rows("documents")]
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(runs),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, runs, retained in brute_force_deduplicate(rows)
    ]
    assert_rows_equal(repeated_passage_report(spark, tables.dir), expected)


def test_skew_marker_collisions_do_not_drop_matches(spark, monkeypatch):
    monkeypatch.setattr(passages, "CROWDING_MARKS", 7)
    shared = generate_prose(8, seed=-2)
    rows = [
        (
            n,
            f"{generate_prose(6, n)} {shared} {generate_prose(6, -n)} {generate_prose(20, n % 9)}",
        )
        for n in range(3, 150)
    ]
    assert_matches_brute_force(spark, rows, cell_bytes=1024)
