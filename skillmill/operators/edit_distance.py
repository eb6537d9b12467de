"""Exact similarity join for strings within a Levenshtein distance of two."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substring,
    xxhash64,
)

from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.runtime import materialize_with_count, ensure_parallelism

MAX_EDITS = 2
SEGMENTS_BY_LEVEL = (5, 12, 48)
MAX_BUCKET_SIZE = 256


def join_within_two_edits(
    left: DataFrame, right: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all string pairs within two edits, with ``distance``, from two single-column tables.

    Two edits can affect at most two segments of a string. Strings are therefore compared only if
    they share a signature (blocking key): a hash of what remains after removing two segments.

    Signatures shared by more than ``max_bucket_size`` strings, such as names with a long common
    substring, are hot keys. Their strings are deferred to the next level, which uses finer segments.
    """
    text_cols = [*left.columns, *right.columns]
    sides, candidates = [left, right], []
    for n_segments in SEGMENTS_BY_LEVEL:
        counted = (materialize_with_count(side.dropna().distinct()) for side in sides)
        (smaller, _), (larger, _) = sorted(counted, key=lambda side: side[1])
        probes, index = _signatures(smaller, n_segments, slack=1), _signatures(
            larger, n_segments, slack=0
        )
        bucket_sizes = index.groupBy("signature").count()
        is_last = n_segments == SEGMENTS_BY_LEVEL[-1]
        hot_keys = (
            None
            if is_last
            else LookupTable(
                bucket_sizes.filter(col("count") > max_bucket_size), "signature"
            )
        )
        if is_last or hot_keys.is_empty:
            candidates.append(lookup_join(probes, index, "signature"))
            break
        non_skewed = [hot_keys.join(side, "left_anti") for side in (probes, index)]
        candidates.append(lookup_join(*non_skewed, "signature"))
        sides = [
            hot_keys.join(side, "left_semi").drop("signature")
            for side in (probes, index)
        ]

    distance = levenshtein(*text_cols, MAX_EDITS).alias("distance")
    scored = reduce(DataFrame.unionByName, candidates).select(*text_cols, distance)
    return scored.filter(col("distance") >= 0).distinct()


def _signatures(texts: DataFrame, n_segments: int, slack: int) -> DataFrame:
    """Generate signatures, allowing each omitted segment's length to vary by up to ``slack``."""
    (text_col,) = texts.columns
    first = col("_first")
    second = col("_second")
    size = col("_size")
    length_delta = explode(sequence(lit(-slack), lit(slack)))

    def get_offset(segment: Column) -> Column:
        return (segment * size / n_segments).cast("int")

    middle_length = get_offset(second) - get_offset(first + 1)
    signature = xxhash64(
        size,
        first,
        second,
        F.left(text_col, get_offset(first)),
        substring(
            text_col, get_offset(first + 1) + col("_first_grew") + 1, middle_length
        ),
        F.right(text_col, size - get_offset(second + 1)),
    )
    return (
        ensure_parallelism(texts)
        .withColumn("_first_grew", length_delta)
        .withColumn("_second_grew", length_delta)
        .withColumn(
            "_size", length(text_col) - col("_first_grew") - col("_second_grew")
        )
        .withColumn("_first", explode(sequence(lit(0), lit(n_segments - 2))))
        .withColumn("_second", explode(sequence(first + 1, lit(n_segments - 1))))
        .select(text_col, signature.alias("signature"))
    )
