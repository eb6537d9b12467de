"""Jobs that run each operator on its full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from skillmill.llm.bpe import ByteBpe
from skillmill.llm.frames import text_bytes
from skillmill.llm.license_notices import FAMILY_NAMES, NOTICES
from skillmill.llm.licenses import scan_licenses
from skillmill.llm.neighbours import find_nearest_neighbours
from skillmill.llm.packing import pack_sequences
from skillmill.llm.passages import count_span_bytes, remove_repeated_passages
from skillmill.llm.quality import THRESHOLD, CompressionClassifier, train_classifier
from skillmill.llm.reports import round_trip_digests
from skillmill.llm.simhash import find_near_duplicate_groups
from skillmill.llm.tables import read_corpus_table, get_tokenizer_path
from skillmill.llm.token_counts import count_tokens

BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# DuckDB SQL equivalent of the ``license_report`` columns that depend only on licence family names.
LICENSE_NAME_PLACES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, i: {
        'start': i - 1,
        'label': CASE
            WHEN word = 'gnu' AND words[i + 1] = 'general' AND words[i + 2] = 'public'
                AND words[i + 3] = 'license' THEN 'gpl'
            WHEN word IN ('apache', 'mit') AND words[i + 1] = 'license' THEN word
            WHEN word = 'cc' AND words[i + 1] = 'by' THEN 'cc-by'
        END}), lambda place: place.label IS NOT NULL) AS places
    FROM split
)
SELECT doc_id, n_words, len(places) AS n_base,
    places[1].start AS first_word, places[-1].start AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([p.label FOR p IN places])), ','), '')
        AS base_labels
FROM labelled
"""


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family and which notices it contains."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    family_indices = [NOTICES.index(notice) for notice in FAMILY_NAMES]
    family_matches = F.filter(
        "licenses", lambda match: match["notice"].isin(family_indices)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("bigint").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Assign every document chunk to a training sequence and a position within it."""
    return pack_by_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizers)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and unigram tokens in each document."""
    return token_counts(read_corpus_table(spark, data_dir, "documents"), tokenizers)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels for evaluation."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    score = quality_classifier(spark, data_dir).score("text")
    scored_df = docs_df.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (scored_df.score >= THRESHOLD).cast("int"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages that appear in an earlier document."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs_df).select(
        "doc_id",
        length(text_bytes("text")).cast("bigint").alias("n_bytes"),
        count_span_bytes("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20
) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each id divisible by ``every``."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter(col("vec_id") % every == 0), embeddings_df, k=20
    )


def encoding_report(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report digests of both results."""
    bpe = ByteBpe.from_rank_file(get_tokenizer_path(BPE_RANKS, tokenizers))
    docs_df = read_corpus_table(spark, data_dir, "documents")
    digests = round_trip_digests(bpe, "text").alias("digests")
    return docs_df.select("doc_id", digests).select("doc_id", "digests.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts(docs_df: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) using ``PIECE_MODEL`` from the ``tokenizers`` directory."""
    return docs_df.select(
        "doc_id",
        length(text_bytes("text")).cast("bigint").alias("n_bytes"),
        count_tokens("text", get_tokenizer_path(PIECE_MODEL, tokenizers)).alias(
            "n_tokens"
        ),
    )


def pack_by_tokens(docs_df: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences, adding one separator token after each, even if it is empty."""
    counts_df = token_counts(docs_df, tokenizers)
    return pack_sequences(counts_df.withColumn("n_tokens", counts_df.n_tokens + 1))


def quality_classifier(spark: SparkSession, folder: str) -> CompressionClassifier:
    """Train a classifier on the documents in ``folder``, excluding the holdout labels."""
    docs_df, labels_df = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return train_classifier(docs_df, labels_df.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
