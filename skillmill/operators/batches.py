"""Process large tables in key-range batches, and concatenate text rows in bounded parts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    percentile_approx,
    shiftright,
    sort_array,
    struct,
)

_PART_BITS = 16


def split_by_key_range(df: DataFrame, key: str, n_ranges: int) -> list[DataFrame]:
    """Split ``df`` into ``n_ranges`` ranges of a non-null ``key`` that together cover every row.

    The ranges are roughly equal in size, and their predicates are pushed down to the scan.
    """
    if n_ranges == 1:
        return [df]
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = df.agg(percentile_approx(key, quantiles, 100)).first()[0]
    if bounds is None:
        return [df]
    value = col(key)
    inner = [(value > low) & (value <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(predicate)
        for predicate in [value <= bounds[0], *inner, value > bounds[-1]]
    ]


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``existing_df``.

    Only existing keys within the batch's key range are read, so the cost for new ids scales with
    the batch rather than the table. If that range has no existing keys, the shuffle is skipped.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    in_range = existing_df.select(key).filter(col(key).between(min_key, max_key))
    return df if in_range.isEmpty() else df.join(in_range.distinct(), key, "left_anti")


def concat_parts(
    df: DataFrame, keys: Sequence[str], id_col: str, text_col: str, separator: str
) -> DataFrame:
    """Concatenate each group's texts in ``id_col`` order, in numbered parts of at most 65,536 rows.

    Use this when a group's full text could exceed the 2 GB limit for a single value.
    """
    part = shiftright(id_col, _PART_BITS).alias("part")
    return df.groupBy(*keys, part).agg(
        count("*").alias("rows"), _concat_ordered(id_col, text_col, separator)
    )


def concat_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, text_col: str, separator: str
) -> DataFrame:
    """Return one text per group, building sorted parts in parallel and then concatenating them."""
    parts = concat_parts(df, keys, id_col, text_col, separator)
    return parts.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), _concat_ordered("part", text_col, separator)
    )


def _concat_ordered(order_col: str, text_col: str, separator: str) -> Column:
    sorted_rows = sort_array(collect_list(struct(order_col, text_col)))
    return array_join(sorted_rows[text_col], separator).alias(text_col)
