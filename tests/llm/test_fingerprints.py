"""Tests that weighted fingerprint collision rates estimate generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from skillmill.llm.fingerprints import (
    SAMPLE_BYTES,
    NUM_SAMPLES,
    fingerprint_similarity,
    weighted_fingerprint,
)
from tests.llm.support import (
    evaluate_column,
    documents,
    edge_case_texts,
    generate_prose,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal


def generalised_jaccard(*texts):
    word_counts = [Counter(text.encode().lower().split()) for text in texts]
    a, b = (
        Counter({word: n * len(word) for word, n in counts.items()})
        for counts in word_counts
    )
    return (a & b).total() / (a | b).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a", "a a a"),
        ("a a a a b", "a b b b b"),
        ("x " * 1000 + "y", "x " * 400 + "y " * 100),
        ("short considerably", "SHORT"),
        (generate_prose(200, 1), generate_prose(200, 2)),
        (generate_prose(200, 1), generate_prose(150, 1) + " " + generate_prose(50, 2)),
    ]
    num_samples = 4096
    similarity = fingerprint_similarity(
        *(weighted_fingerprint(column, num_samples) for column in "ab")
    )
    scored_pairs = spark.createDataFrame(pairs, "a string, b string").select(
        "*", similarity
    )
    for a, b, estimate in scored_pairs.collect():
        exact = generalised_jaccard(a, b)
        assert estimate == pytest.approx(
            exact, abs=4 * np.sqrt(exact * (1 - exact) / num_samples)
        )


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = edge_case_texts()
    fingerprints = evaluate_column(spark, weighted_fingerprint("text"), texts)
    assert fingerprints[:3] == [bytes(NUM_SAMPLES * SAMPLE_BYTES)] * 3
    assert len(set(fingerprints)) == len(texts) - 3
    assert (
        evaluate_column(spark, weighted_fingerprint("text"), texts[::-3])
        == fingerprints[::-3]
    )


def test_long_text_is_not_truncated(spark):
    texts = [generate_prose(20_000), generate_prose(20_000) + " tail" * 20_000]
    assert len(set(evaluate_column(spark, weighted_fingerprint("text"), texts))) == 2


def test_similarity_compares_whole_samples(spark):
    rows = [(b"aabbccdd", b"aabbccdd"), (b"aabbccdd", b"aabXXcdd"), (b"aa", None)]
    result = spark.createDataFrame(rows, "a binary, b binary").select(
        fingerprint_similarity("a", "b")
    )
    assert_rows_equal(result, [(1.0,), (0.5,), (None,)])


def test_handles_empty_input_and_clashing_columns(spark):
    fingerprint_length = length(weighted_fingerprint("text", 8))
    assert evaluate_column(spark, fingerprint_length, []) == []
    assert_rows_equal(
        with_clashing_columns(documents(spark, [(None, None)])).select(
            fingerprint_length
        ),
        [(16,)],
    )
