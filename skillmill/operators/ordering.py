"""Deduplication, ranking and running aggregates that avoid sending a skewed group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from skillmill.operators.joins import HotKeys, lookup_join, salted_join
from skillmill.runtime import materialize

# monotonically_increasing_id() stores the row's index within its partition in the lower 33 bits.
_ROW_IDS_PER_PARTITION = 1 << 33


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key. Nulls sort lowest.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*rows.columns)
    )


def join_latest(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    broadcast: bool = False,
) -> DataFrame:
    """Inner join ``rows`` to the latest version of each key, dropping its ``order`` columns.

    Set ``broadcast`` if ``versions`` has been measured to be small enough. Otherwise the join
    reuses the deduplication shuffle, and only versions whose keys are hot in ``rows`` are shuffled
    again for salting. Both inputs may be read more than once.
    """

    def get_latest(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, order).drop(*order)

    if broadcast:
        return rows.join(F.broadcast(get_latest(versions)), list(keys))
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return rows.join(get_latest(versions), list(keys))
    hot_rows, regular_rows = hot_keys.split(rows)
    hot_versions, regular_versions = hot_keys.split(versions)
    hot_joined = salted_join(hot_rows, get_latest(hot_versions), keys, "inner")
    return regular_rows.join(get_latest(regular_versions), list(keys)).unionByName(
        hot_joined
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, which reduces skewed groups map-side.
    """
    candidates = rows if keys else rows.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Assign global row numbers by ``order``, starting at 1.

    Range partitions are sorted in parallel and offset by the row counts of preceding partitions.
    Only these counts, one per partition, are collected to the driver.
    """
    partitioned = _range_partition_and_sort(rows, order)
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    ordered_sizes = [
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    ]
    offset = lit(np.cumsum([0, *ordered_sizes]))[col("_slice")]
    return partitioned.select(
        *rows.columns, (offset + col("_place") + 1).cast("int").alias(rank_col)
    )


def rank_counts(rows: DataFrame, count_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the same group with a greater ``count_col``.

    The window runs over distinct counts only. Counts that sum to n have fewer than sqrt(2n)
    distinct values, so the window stays small regardless of the number of rows.
    """
    rows = materialize(rows)
    histogram = rows.groupBy(*keys, count_col).agg(count("*").alias("_rows"))
    running_total = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(desc(count_col))
    )
    ranks = histogram.select(
        *keys, count_col, (running_total - col("_rows") + 1).cast("int").alias("rank")
    )
    return lookup_join(rows, ranks, [*keys, count_col]).select(*rows.columns, "rank")


class RunningAggregate(NamedTuple):
    """``F.min``, ``F.max`` or ``F.sum`` of a value over a group's preceding or following rows."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    later: bool = False


_COMBINE = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda a, b: coalesce(a + b, a, b),
}


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates that exclude the current row (null if the window frame is empty).

    This generalizes lag, lead, row numbers and as-of joins. Regular keys use a plain window. Rows
    with hot keys are range-partitioned, and each partition is aggregated independently and then
    combined with the totals of the preceding (or following) partitions.
    """
    return reduce(
        DataFrame.unionByName,
        split_running_aggregates(materialize(rows), keys, order, **aggregates),
    )


def split_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> list[DataFrame]:
    """Like ``with_running_aggregates``, but return [hot-key rows (if any), remaining rows].

    The last DataFrame stays partitioned by ``keys``, so grouping it further needs no shuffle.
    ``rows`` is read more than once.
    """

    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        return {
            name: spec.aggregate(spec.value).over(
                _exclusive_window(partition_cols, order, spec.later)
            )
            for name, spec in aggregates.items()
        }

    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return [rows.withColumns(build_window_columns(*keys))]

    flagged = hot_keys.with_slices(rows)
    partitioned = _range_partition_and_sort(
        flagged.filter("_slices IS NOT NULL").drop("_slices"), [*keys, *order]
    )
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    carryover_cols = [
        spec.aggregate(name)
        .over(_exclusive_window(keys, ["_slice"], spec.later))
        .alias(name)
        for name, spec in aggregates.items()
    ]
    # Use a struct as the join key so that null keys compare equal.
    join_key = struct(*keys, "_slice").alias("_share")
    carryover = totals.select(join_key, struct(*carryover_cols).alias("_carried"))
    combined_cols = [
        _COMBINE[aggregates[name].aggregate](partial_agg, col("_carried")[name]).alias(
            name
        )
        for name, partial_agg in build_window_columns(*keys, "_slice").items()
    ]
    hot_rows = lookup_join(partitioned.select("*", join_key), carryover, "_share")
    regular_rows = (
        flagged.filter("_slices IS NULL")
        .drop("_slices")
        .withColumns(build_window_columns(*keys))
    )
    return [hot_rows.select(*rows.columns, *combined_cols), regular_rows]


def _exclusive_window(
    partition_cols: Sequence[str], order: Sequence[str], following: bool
) -> WindowSpec:
    """Build a window over all preceding or following rows, excluding the current row.

    For following rows the sort order is reversed, because a growing frame costs O(1) per row.
    """
    direction = desc if following else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort rows and add the partition ID (``_slice``) and zero-based index within it (``_place``).

    Range boundaries are sampled, so the result is materialized before anything depends on them.
    """
    row_index = monotonically_increasing_id() % _ROW_IDS_PER_PARTITION
    position_cols = {"_slice": spark_partition_id(), "_place": row_index}
    return materialize(rows.orderBy(*order).withColumns(position_cols))
