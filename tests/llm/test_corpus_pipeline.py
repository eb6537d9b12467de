"""Tests for the corpus pipeline stages, individually and chained together."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from skillmill.llm.jobs import token_counts
from skillmill.runtime import stash
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.llm.test_quality import (
    TRAINING_DOCUMENTS,
    TRAINING_LABELS,
    generate_corrupted_text,
    labels,
)
from tests.support.tables import assert_rows_equal, collect_rows

SHARED_PASSAGE = generate_prose(60, 500)
TEST_DOCUMENTS = {
    1: generate_prose(4000, 1),
    2: generate_prose(4000, 1),
    3: generate_prose(4000, 1) + " coda",
    4: generate_corrupted_text(200, 4),
    5: f"{generate_prose(80, 5)}.{SHARED_PASSAGE}",
    6: f"{generate_prose(80, 6)},{SHARED_PASSAGE}",
    7: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, [*TRAINING_DOCUMENTS, *TEST_DOCUMENTS.items()])
    docs = docs.withColumn("n_chars", length("text").cast("bigint"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels(spark, TRAINING_LABELS).write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stash(stage(spark, results[-1], folder)))
    *doc_dfs, packed = results
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    raw, filtered, doc_deduped, passage_deduped = (
        {r["doc_id"]: r["text"] for r in collect_rows(df)} for df in doc_dfs
    )

    assert raw.keys() - filtered.keys() == {
        4,
        7,
        *(doc_id for doc_id, label in TRAINING_LABELS if not label),
    }
    assert filtered.keys() - doc_deduped.keys() == {2, 3}
    assert passage_deduped == doc_deduped | {6: f"{generate_prose(80, 6)},"}
    assert doc_dfs[-1].filter("n_chars != length(text)").isEmpty()
    expected_counts = (
        token_counts(doc_dfs[-1]).selectExpr("doc_id", "n_tokens + 1").collect()
    )
    assert_rows_equal(packed.groupBy("doc_id").sum("n_tokens"), expected_counts)
    assert_rows_equal(corpus_pipeline.run_pipeline(spark, folder), collect_rows(packed))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, stage):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    result = stage(spark, docs, folder)
    if stage is not corpus_pipeline.pack_documents:
        assert result.dtypes == docs.dtypes
    assert 10 in {row["doc_id"] for row in collect_rows(result)}
    assert_rows_equal(stage(spark, stash(docs.limit(0)), folder), [])


def test_quality_filter_keeps_all_documents_when_labels_are_empty(spark, tmp_path):
    docs = documents(spark, TRAINING_DOCUMENTS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)),
        TRAINING_DOCUMENTS,
    )
