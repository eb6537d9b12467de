"""Count item co-occurrences in baskets: all pairs, or frequent itemsets of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
)

from skillmill.functions.evaluation import evaluate_once
from skillmill.operators.joins import LookupTable
from skillmill.runtime import stash, get_parallelism

ITEMS_PER_STRIP = 64


def count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair (``a``, ``b``), where ``a`` < ``b``.

    ``baskets`` has a single column holding arrays of distinct items. Pairs are generated within
    each row, without a self-join. Short arrays are exploded and aggregated map-side, so only counts
    are shuffled. Long arrays are split into chunks that are exploded in parallel, and identical
    chunks are exploded only once.
    """
    sorted_baskets = baskets.select(
        evaluate_once(sort_array(*baskets.columns)).alias("items")
    )
    size = F.size("items")
    small_baskets = sorted_baskets.filter(size.between(2, ITEMS_PER_STRIP)).withColumn(
        "baskets", lit(1)
    )
    chunks = (
        sorted_baskets.filter(size > ITEMS_PER_STRIP)
        .withColumn("start", explode(sequence(lit(1), size - 1, lit(ITEMS_PER_STRIP))))
        .groupBy(F.slice("items", col("start"), size).alias("items"))
        .agg(count("*").alias("baskets"))
        .repartition(get_parallelism(baskets.sparkSession), "items")
    )
    first_item = posexplode(F.slice("items", 1, ITEMS_PER_STRIP)).alias("place", "a")
    second_item = explode(F.slice("items", col("place") + 2, size)).alias("b")
    return (
        small_baskets.union(chunks)
        .select("*", first_item)
        .select("a", second_item, "baskets")
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return each sorted itemset found in at least ``min_support`` baskets, with its support count.

    ``baskets`` has the columns (array of distinct items, number of baskets with exactly those
    items). Infrequent items are pruned first. Each pass then extends a basket's frequent itemsets
    with one of its later items and counts the candidates. Unlike FP-Growth, which builds an
    in-memory tree in one task per item, this uses only aggregations that can spill to disk.
    """
    frequent_items, pruned_baskets = drop_infrequent_items(baskets, min_support)
    levels = [frequent_items.select(array("item").alias("items"), "baskets")]
    prefixes = _extend_itemsets(
        pruned_baskets.withColumn("items", F.slice("rest", 1, 0))
    )
    while True:
        candidates = stash(
            _extend_itemsets(prefixes).groupBy("items", "rest").agg(_sum_support())
        )
        frequent = LookupTable(
            _filter_by_min_support(candidates, "items", min_support), "items"
        )
        if frequent.is_empty:
            return reduce(DataFrame.union, levels)
        levels.append(frequent.table)
        prefixes = frequent.join(candidates.filter(F.size("rest") > 0), "left_semi")


def drop_infrequent_items(
    baskets: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent items and the distinct pruned baskets as sorted arrays (``rest``)."""
    indexed_baskets = stash(
        baskets.toDF("list", "baskets").withColumn("id", monotonically_increasing_id())
    )
    basket_items = indexed_baskets.select(
        "id", "baskets", explode("list").alias("item")
    )
    frequent = LookupTable(
        _filter_by_min_support(basket_items, "item", min_support), "item"
    )
    sorted_items = sort_array(collect_list("item")).alias("rest")
    pruned_baskets = (
        frequent.join(basket_items, "left_semi")
        .groupBy("id", "baskets")
        .agg(sorted_items)
    )
    return frequent.table, pruned_baskets.groupBy("rest").agg(_sum_support())


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select("*", posexplode("rest").alias("place", "item")).select(
        "baskets",
        concat("items", array("item")).alias("items"),
        F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
    )


def _filter_by_min_support(rows: DataFrame, key: str, min_support: int) -> DataFrame:
    return rows.groupBy(key).agg(_sum_support()).filter(col("baskets") >= min_support)


def _sum_support() -> Column:
    return F.sum("baskets").alias("baskets")
