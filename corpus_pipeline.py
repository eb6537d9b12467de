"""Build a training sequence plan from raw documents: filter, deduplicate in two stages, and pack.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
except the last preserve the input columns, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from skillmill.llm.frames import finish_phase
from skillmill.llm.jobs import pack_by_tokens, quality_classifier
from skillmill.llm.passages import deduplicate_passages
from skillmill.llm.quality import THRESHOLD
from skillmill.llm.simhash import drop_near_duplicates
from skillmill.llm.tables import read_corpus_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts.

    The score depends only on the full text, so duplicate rows are kept or dropped together. If
    ``sf_dir`` has no labeled documents to train on, all rows are kept.
    """
    classifier = quality_classifier(spark, sf_dir)
    return (
        docs
        if classifier.is_blank
        else docs.filter(classifier.score("text") >= THRESHOLD)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster linked by a SimHash Hamming distance of at most 4.

    Null ids sort last. Exact duplicates share a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that occur in a lower-id document, and recompute ``n_chars``.

    Documents left with no text are dropped. Texts that were already null or empty are kept with
    ``n_chars`` 0, and rows with the same id are not deduplicated against each other.
    """
    deduplicated_df = deduplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", zeroifnull(length("text")).cast("bigint")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens, followed by a separator, into training sequences.

    Null or empty text yields only the separator. Only texts that exceed a full sequence are split.
    """
    return pack_by_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = finish_phase(stage(spark, docs, sf_dir))
    return docs
