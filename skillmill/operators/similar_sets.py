"""Top-k Jaccard similarity search for selected query sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skillmill.operators.joins import LookupTable, lookup_join, add_membership_flag
from skillmill.operators.ordering import top_per_group
from skillmill.runtime import register_pickle_by_value, stash, get_parallelism

register_pickle_by_value(__name__)

BUCKET_SETS = 16
TILE_ITEMS = 100_000


def most_similar_sets(
    memberships: DataFrame, k: int, bucket_sets: int = BUCKET_SETS
) -> DataFrame:
    """Return the exact top ``k`` matches (owner, other, similarity) for each query set.

    ``memberships`` holds distinct (owner, wanted, item) rows, where ``wanted`` flags the query
    sets. Ties are broken by ``other``, and disjoint sets never match.

    An item is rare if it occurs in at most ``bucket_sets`` sets, and all sets that share a rare
    item are candidates. Any other match shares only common items, so it can reach the top ``k``
    only if it does so on common items alone. Those candidates are found by tiled comparison.
    ``bucket_sets`` therefore affects which stage finds a pair, but not the result.
    """
    memberships = stash(memberships.withColumn("item", xxhash64("item")))
    common_item_counts = (
        memberships.groupBy("item").count().filter(col("count") > bucket_sets)
    )
    flagged = add_membership_flag(memberships, common_item_counts, "item", "is_common")
    common_items = sort_array(collect_list(when(col("is_common") == 1, col("item"))))
    sets = stash(
        flagged.groupBy("owner", "wanted")
        .agg(count("*").alias("size"), common_items.alias("common"))
        .withColumn("kind", unhex(sha2(to_json(struct("size", "common")), 256)))
    )
    rare_items = flagged.filter("is_common = 0")
    rare_pairs = rare_items.filter("wanted").join(
        rare_items.selectExpr("owner AS other", "item"), "item"
    )
    # Request k + 1 matches because a set may match itself.
    common_pairs = _top_k_by_common_items(sets.filter(F.size("common") > 0), k + 1)
    candidates = rare_pairs.select("owner", "other").union(common_pairs)
    scored = _compute_similarities(
        candidates.filter("owner != other").distinct(), sets, memberships
    )
    return top_per_group(scored, ["owner"], [desc("similarity"), "other"], k).drop(
        "rank"
    )


def _compute_similarities(
    pairs: DataFrame, sets: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute exact Jaccard ``similarity`` by looking up the smaller set's items in the larger."""
    sizes = LookupTable(sets.select("owner", "size"), "owner")
    with_query_size = sizes.join(pairs, costly=True).toDF("asker", "owner", "own_size")
    with_sizes = sizes.join(with_query_size, costly=True).toDF(
        "other", "owner", "own_size", "other_size"
    )
    is_smaller = col("own_size") <= col("other_size")
    oriented_pairs = with_sizes.select(
        "owner",
        "other",
        (col("own_size") + col("other_size")).alias("sizes"),
        when(is_smaller, col("owner")).otherwise(col("other")).alias("smaller"),
        when(is_smaller, col("other")).otherwise(col("owner")).alias("larger"),
    )
    items = memberships.select("owner", "item")
    overlaps = (
        lookup_join(items.toDF("smaller", "item"), oriented_pairs, "smaller")
        .join(items.toDF("larger", "item"), ["larger", "item"])
        .groupBy("owner", "other", "sizes")
        .count()
    )
    similarity = (overlaps["count"] / (overlaps.sizes - overlaps["count"])).alias(
        "similarity"
    )
    return overlaps.select("owner", "other", similarity)


def _top_k_by_common_items(sets: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` (owner, other) pairs per query set, ignoring overlap on rare items.

    Sets with the same signature (``kind``) have equal sizes and common items, so they score the
    same and are compared once. Signatures are partitioned into blocks (``part``) by set size. Each
    query searches its own block first, then every other block whose similarity upper bound reaches
    the ``k``-th best score from its own block.
    """
    signatures = (
        sets.groupBy("kind", "size", "common")
        .agg(F.min("owner").alias("other"), bool_or("wanted").alias("wanted"))
        .withColumn("band", floor(log2("size")))
    )
    bands = signatures.groupBy("band").agg(
        ceil(F.sum(F.size("common")) / TILE_ITEMS).alias("parts")
    )
    block_id = xxhash64("band", pmod(xxhash64("kind"), "parts"))
    signatures = stash(
        signatures.join(broadcast(bands), "band").withColumn("part", block_id)
    )
    queries = signatures.filter("wanted").select("kind", "size", "common", "part")
    local_matches = stash(_top_k_in_blocks(queries, signatures, k))

    thresholds = local_matches.filter(col("rank") == k).selectExpr(
        "kind", "similarity AS floor"
    )
    block_stats = signatures.groupBy("part").agg(
        F.min("size").alias("least_size"), F.max(F.size("common")).alias("most_common")
    )
    max_overlap = least(F.size("common"), "most_common")
    upper_bound = max_overlap / (
        col("size") + greatest("least_size", max_overlap) - max_overlap
    )
    probes = (
        queries.withColumnRenamed("part", "own_part")
        .join(thresholds, "kind", "left")
        .join(
            block_stats,
            (col("part") != col("own_part")) & (upper_bound >= zeroifnull("floor")),
        )
    )
    cross_block_matches = _top_k_in_blocks(
        probes.select(*queries.columns), signatures, k
    )

    order = [desc("similarity"), "other"]
    top_k = stash(
        top_per_group(
            local_matches.union(cross_block_matches), ["kind"], order, k
        ).drop("other", "rank")
    )
    members = top_per_group(sets.select("kind", "owner"), ["kind"], ["owner"], k)
    members = members.selectExpr("kind AS other_kind", "owner AS other")
    matches = top_per_group(
        lookup_join(top_k, members, "other_kind"), ["kind"], order, k
    )
    query_sets = sets.filter("wanted").select("owner", "kind")
    return lookup_join(query_sets, matches.select("kind", "other"), "kind").select(
        "owner", "other"
    )


def _top_k_in_blocks(queries: DataFrame, signatures: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` signatures across the blocks it probes, with their ``rank``.

    A block's queries are hashed into chunks (``strip``) and the block is replicated to each chunk,
    so each side of a tile holds about ``TILE_ITEMS`` items.
    """
    num_chunks = ceil(F.sum(F.size("common")) / TILE_ITEMS).alias("strips")
    chunk_counts = LookupTable(queries.groupBy("part").agg(num_chunks), "part")
    all_chunk_ids = explode(sequence(lit(0), col("strips") - 1))
    left = chunk_counts.join(queries).withColumn(
        "strip", pmod(xxhash64("part", "kind"), "strips")
    )
    candidates = signatures.selectExpr(
        "part", "kind AS other_kind", "other", "size", "common"
    )
    right = chunk_counts.join(candidates).withColumn("strip", all_chunk_ids)
    num_partitions = get_parallelism(signatures.sparkSession)
    tile_keys = ["part", "strip"]
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references.
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (left, right)
    )
    schema = signatures.selectExpr(
        "kind", "kind AS other_kind", "other", "0D AS similarity"
    ).schema
    matches = left.cogroup(right).applyInArrow(
        lambda a, b: _top_k_in_tile(a, b, k), schema
    )
    return top_per_group(matches, ["kind"], [desc("similarity"), "other"], k)


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates per query, using an inverted index to count shared items."""
    candidates = candidates.sort_by("other")
    sizes = candidates["size"].to_numpy()
    item_lists = candidates["common"].combine_chunks()
    items = item_lists.flatten().to_numpy()
    item_order = np.argsort(items)
    items = items[item_order]
    postings = item_lists.value_parent_indices().to_numpy()[item_order]

    query_indices = []
    match_indices = []
    similarities = []
    for query_index, (size, common_items) in enumerate(
        zip(queries["size"].to_numpy(), queries["common"])
    ):
        query_items = common_items.values.to_numpy()
        posting_ranges = zip(
            items.searchsorted(query_items), items.searchsorted(query_items, "right")
        )
        overlaps = np.bincount(
            np.concatenate([postings[start:end] for start, end in posting_ranges])
        )
        hits = np.flatnonzero(overlaps)
        similarity = overlaps[hits] / (size + sizes[hits] - overlaps[hits])
        threshold = np.partition(similarity, -k)[-k] if len(hits) > k else 0
        eligible = np.flatnonzero(similarity >= threshold)
        top_k = eligible[np.argsort(-similarity[eligible], kind="stable")[:k]]
        query_indices += [query_index] * len(top_k)
        match_indices += hits[top_k].tolist()
        similarities += similarity[top_k].tolist()
    matches = candidates.select(["other_kind", "other"]).take(
        pa.array(match_indices, pa.int64())
    )
    matches = matches.add_column(
        0, "kind", queries["kind"].take(pa.array(query_indices, pa.int64()))
    )
    return matches.append_column("similarity", pa.array(similarities, pa.float64()))
