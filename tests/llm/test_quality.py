"""Tests for the compression classifier: held-out accuracy, calibration and label leakage."""

import zlib

import numpy as np
import pytest

from skillmill.llm.jobs import quality_scores
from skillmill.llm.quality import train_classifier
from tests.llm.support import (
    evaluate_column,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal, collect_rows


def generate_corrupted_text(num_words, seed):
    """Generate deliberately corrupted synthetic text to use as a low-quality example."""
    return generate_prose(num_words, seed).upper().replace(" ", "!! $$$ ")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


TRAINING_DOCUMENTS = [
    (n, generate_prose(80, n) if n % 3 else generate_corrupted_text(80, n))
    for n in range(100, 190)
]
TRAINING_LABELS = [(n, int(n % 3 > 0)) for n, _ in TRAINING_DOCUMENTS]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_clashing_columns(
        documents(spark, TRAINING_DOCUMENTS + TRAINING_DOCUMENTS[:5] + edge_case_rows())
    )
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (1, 0),
        (3, None),
        (4, 7),
        (999, 0),
        *TRAINING_LABELS[:5],
    ]
    return train_classifier(
        docs, with_clashing_columns(labels(spark, TRAINING_LABELS + edge_case_labels))
    )


def test_training_ignores_invalid_and_duplicate_rows(spark, model):
    assert (
        train_classifier(
            documents(spark, TRAINING_DOCUMENTS[::-1]), labels(spark, TRAINING_LABELS)
        )
        == model
    )


def test_scores_full_text(spark, model):
    texts = [
        generate_prose(30_000, 1),
        generate_prose(300, 1) + generate_corrupted_text(30_000, 1),
        None,
        "",
        *[generate_prose(90, 2)] * 2,
    ]
    long_clean, clean_prefix, null, empty, original, duplicate = evaluate_column(
        spark, model.score("text"), texts
    )
    assert long_clean > 0.7 > 0.3 > clean_prefix
    assert null == empty == 0
    assert original == duplicate > 0.7


def test_handles_empty_and_single_class_training_sets(spark):
    docs = documents(spark, TRAINING_DOCUMENTS)
    empty_model = train_classifier(documents(spark, []), labels(spark, []))
    assert evaluate_column(spark, empty_model.score("text"), ["any text"]) == [0.5]
    assert evaluate_column(spark, empty_model.score("text"), []) == []
    positive_only_model = train_classifier(
        docs, labels(spark, TRAINING_LABELS).filter("quality = 1"), sample_rows=20
    )
    assert (
        evaluate_column(spark, positive_only_model.score("text"), [generate_prose(80)])[
            0
        ]
        > 0.7
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(name, label_rows):
        documents(spark, TRAINING_DOCUMENTS).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        labels(spark, label_rows).write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return quality_scores(spark, f"{tmp_path}/{name}")

    held_out_ids = {
        doc_id
        for doc_id, _ in TRAINING_DOCUMENTS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    baseline = collect_rows(compute_scores("honest", TRAINING_LABELS))
    assert {row["doc_id"] for row in baseline if row["held_out"]} == held_out_ids
    assert_rows_equal(
        compute_scores(
            "flipped",
            [
                (doc_id, label ^ (doc_id in held_out_ids))
                for doc_id, label in TRAINING_LABELS
            ],
        ),
        baseline,
    )


def test_held_out_accuracy_and_calibration(spark, large_tables):
    ground_truth = {
        row["doc_id"]: row["quality"] for row in large_tables.rows("labels")
    }
    scored = collect_rows(quality_scores(spark, large_tables.dir))
    assert len(scored) == len(large_tables.rows("documents"))
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in scored
    )
    eval_rows = [
        row for row in scored if row["held_out"] and row["doc_id"] in ground_truth
    ]
    score, predicted, label = np.array(
        [
            (row["score"], row["predicted"], ground_truth[row["doc_id"]])
            for row in eval_rows
        ]
    ).T
    assert predicted[label == 1].mean() >= 0.98
    assert predicted[label == 0].mean() <= 0.05
    assert np.mean((score - label) ** 2) <= 0.015
