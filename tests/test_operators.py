"""Tests comparing operators with brute-force results on code paths for large and skewed data."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    when,
)

from skillmill.operators import similar_sets
from skillmill.operators.batches import split_by_key_range, concat_parts, concat_rows
from skillmill.operators.components import connected_components
from skillmill.operators.edit_distance import join_within_two_edits
from skillmill.operators.hierarchy import build_closure_table
from skillmill.operators.joins import HotKeys, LookupTable, apply_bloom_filter
from skillmill.operators.ordering import (
    RunningAggregate,
    number_rows,
    with_running_aggregates,
)
from skillmill.operators.pagerank import weighted_pagerank
from skillmill.operators.phrases import PhraseFinder
from skillmill.operators.similar_sets import most_similar_sets
from tests.support import plain
from tests.support.tables import assert_rows_equal, collect_rows


def build_skewed_df(spark):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col % 500)
    return spark.range(3_000).select("id", key.alias("key"))


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster_like, how):
    skewed_df = build_skewed_df(spark)
    lookup_df = spark.range(400).select(
        (col("id") % 300).alias("key"), col("id").alias("value")
    )
    assert_rows_equal(
        LookupTable(lookup_df, "key").join(skewed_df, how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, cluster_like):
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    lookup_df = spark.range(500).select(
        col("id").alias("key"), col("id").alias("value")
    )
    joined_df = (
        LookupTable(lookup_df, "key").join(build_skewed_df(spark), "left").checkpoint()
    )
    assert largest_partition_share(joined_df) < 0.15
    assert not HotKeys(spark.range(3_000), ["id"])


def test_lookup_is_broadcast_only_below_size_threshold(spark, cluster_like):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    lookup_df = spark.range(100).select("id", repeat(lit("x"), 1_000).alias("text"))
    wide_lookup = LookupTable(lookup_df, "id")
    assert not wide_lookup.is_small
    assert wide_lookup.narrowed().is_small


def test_running_aggregates_span_hot_key_partitions(spark, cluster_like):
    skewed_df = build_skewed_df(spark).withColumn(
        "value", when(col("id") % 700 < 9, col("id"))
    )
    result_df = with_running_aggregates(
        skewed_df,
        ["key"],
        ["id"],
        before=RunningAggregate(F.max, "value"),
        after=RunningAggregate(F.min, "value", later=True),
        place=RunningAggregate(F.sum, lit(1)),
    )
    expected = []
    for group in plain.group_by(
        collect_rows(skewed_df), lambda row: row["key"]
    ).values():
        values = [row["value"] for row in group if row["value"] is not None]
        for position, row in enumerate(group):
            preceding_max = max(
                (value for value in values if value < row["id"]), default=None
            )
            following_min = min(
                (value for value in values if value > row["id"]), default=None
            )
            expected.append(
                (*row.values(), preceding_max, following_min, position or None)
            )
    assert_rows_equal(result_df, expected)


def test_rows_are_numbered_across_partitions(spark, cluster_like):
    numbered_df = number_rows(spark.range(1_000), [desc("id")])
    assert_rows_equal(
        numbered_df, [(row_id, 1_000 - row_id) for row_id in range(1_000)]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 100])
def test_batches_contain_each_row_once_in_ascending_key_ranges(spark, size):
    batches = split_by_key_range(spark.range(size), "id", 3)
    ids = [
        row_id
        for batch in batches
        for row_id in sorted(row.id for row in batch.collect())
    ]
    assert ids == list(range(size))


def test_concatenation_preserves_order_across_parts(spark):
    texts = [(1 << 40, "d"), (-1, "a"), (5, "c"), (0, "")]
    df = spark.createDataFrame(texts, "id bigint, text string")
    assert concat_parts(df, [], "id", "text", "|").count() == 3
    assert_rows_equal(concat_rows(df, [], "id", "text", "|"), [(4, "a||c|d")])


def test_connected_components_of_long_path_star_and_cycle(spark, cluster_like):
    edges = [(n, n + 1) for n in range(300)] + [(1_000, n) for n in range(1_000, 1_200)]
    edges += [(2_000, 2_001), (2_001, 2_002), (2_002, 2_000), (3_000, 3_000)]
    edges_df = spark.createDataFrame(edges, "a int, b int").repartition(8)
    assignments = collect_rows(connected_components(edges_df))
    components = plain.group_by(assignments, lambda row: row["component"]).values()
    assert sorted(
        sorted(row["node"] for row in component) for component in components
    ) == [
        list(range(301)),
        list(range(1_000, 1_200)),
        [2_000, 2_001, 2_002],
        [3_000],
    ]


def test_closure_table_has_no_depth_limit(spark):
    cycle_df = (
        spark.range(130).select("id", (col("id") + 1) % 130).toDF("node", "parent")
    )
    expected = [(a, b, (b - a) % 130) for a, b in product(range(130), repeat=2)]
    assert_rows_equal(build_closure_table(cycle_df), expected)


@pytest.mark.parametrize("crowd", [0, 1, 256])
def test_edit_distance_join_finds_all_pairs_at_any_length(spark, crowd):
    rng = random.Random(3)

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "я", "😀"])
                + word[position + rng.randrange(2) :]
            )
        return word

    lengths = [*range(8), *range(45, 54), 150]
    originals = ["".join(rng.choices("abя", k=length)) for length in lengths]
    left, right = (
        {apply_random_edits(word) for word in originals * copies} for copies in (12, 3)
    )
    expected = [
        (a, b, distance)
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= 2 and (distance := plain.edit_distance(a, b)) <= 2
    ]
    dfs = [
        spark.createDataFrame(zip(words), f"{column} string")
        for column, words in [("a", left), ("b", right)]
    ]
    assert_rows_equal(join_within_two_edits(*dfs, crowd), expected)


@pytest.mark.parametrize("threshold", ["-1", "1m"], ids=["joined", "broadcast"])
def test_phrases_match_only_at_word_boundaries(spark, cluster_like, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    cases = {
        "C++, xC and C#": ["C++"],
        "Cx then <b>C</b>": ["C"],
        "ASP.NET, ++": ["++"],
        "a b c .NET": [".NET", "a b", "a b c", "b c"],
        "a  b, яC, C٣, \N{MATHEMATICAL SCRIPT CAPITAL A}C": [],
        "😀C_": ["C"],
        "\U0001e030C C\ua7c0 αβγ": [],
        "(αβ)": ["αβ"],
        None: [],
    }
    phrases = ["C", "C++", "++", ".NET", "a b", "b c", "a b c", "αβ", ""]
    finder = PhraseFinder(spark.createDataFrame(zip(phrases), "skill string"))
    texts_df = spark.createDataFrame(enumerate(cases), "id int, text string")
    matches_df = finder.find(texts_df, "id", "text", "named")
    assert_rows_equal(matches_df.select("text", sort_array("named")), cases.items())


def test_pagerank_on_star_graph_with_partitioned_hub_edges(spark):
    leaves = range(1, 51)
    edges = [edge for leaf in leaves for edge in [(0, leaf, 1), (leaf, 0, 1)]]
    edges_df = spark.createDataFrame(edges, "node int, neighbour int, weight int")
    ranks_df = weighted_pagerank(
        edges_df.select("node").distinct(), edges_df, edges_per_slice=7
    )
    hub_score = (0.15 / 51 + 0.85) / 1.85
    scores = [row.score for row in ranks_df.orderBy("node").collect()]
    assert np.allclose(
        scores, [hub_score, *[(1 - hub_score) / 50] * 50], rtol=0.001, atol=0
    )


def test_similar_sets_with_small_buckets(spark):
    rng = random.Random(5)
    sets = {
        n: {"hot", *(f"{n % 9}/{rng.randrange(40)}" for _ in range(12))}
        for n in range(900)
    }
    sets |= {900: {"hot", *map(str, range(99))}, 901: {"7"}, 902: {"alone"}}
    query_ids = {*range(0, 900, 7), 900, 901, 902}
    rows = [
        (set_id, set_id in query_ids, item)
        for set_id, items in sets.items()
        for item in items
    ]
    memberships_df = spark.createDataFrame(
        rows, "owner int, wanted boolean, item string"
    )
    neighbours = collect_rows(most_similar_sets(memberships_df, 5, bucket_sets=16))

    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    optimal_total = sum(
        sum(sorted(jaccard(a, b) for b in sets if b != a)[-5:]) for a in query_ids
    )
    assert all(
        row["similarity"] == jaccard(row["owner"], row["other"]) for row in neighbours
    )
    assert sum(row["similarity"] for row in neighbours) >= 0.9 * optimal_total
    assert {(900, 901), (901, 900)} & {
        (row["owner"], row["other"]) for row in neighbours
    }


def test_similar_sets_at_scale_with_very_large_nearest_neighbour(spark):
    rng = np.random.default_rng(0)
    incidence = np.zeros((5000, 1201), np.float32)
    incidence[:, -1] = 1
    for set_id, row in enumerate(incidence):
        row[
            set_id % 20 * 60 + np.minimum(rng.geometric(0.08, rng.integers(3, 15)), 59)
        ] = 1
    query_ids = np.arange(0, len(incidence), 49)
    rows = [
        (int(set_id), set_id % 49 == 0, int(item))
        for set_id, item in np.argwhere(incidence).tolist()
    ]
    large_sets_df = spark.range(10_000, 70_000).selectExpr(
        "explode(array(-1, -2)) AS owner", "id AS item"
    )
    large_sets_df = large_sets_df.filter("owner = -2 OR item >= 25000").selectExpr(
        "owner", "owner = -1", "item"
    )
    memberships_df = spark.createDataFrame(
        rows, "owner int, wanted boolean, item bigint"
    ).union(large_sets_df)
    neighbours = collect_rows(most_similar_sets(memberships_df, 5))

    overlap = incidence[query_ids] @ incidence.T
    exact_scores = overlap / (
        incidence[query_ids].sum(axis=1, keepdims=True)
        + incidence.sum(axis=1)
        - overlap
    )
    optimal_total = np.sort(exact_scores, axis=1)[:, -6:-1].sum()
    assert (
        sum(row["similarity"] for row in neighbours if row["owner"] >= 0)
        >= 0.9 * optimal_total
    )
    assert {"owner": -1, "other": -2, "similarity": 0.75} in neighbours


def assert_top_five_similar_sets(spark, sets, query_ids):
    rows = [
        (set_id, set_id in query_ids, item)
        for set_id, items in sets.items()
        for item in items
    ]
    memberships_df = spark.createDataFrame(rows, "owner int, wanted boolean, item int")
    expected = []
    for set_id in query_ids:
        query_set = sets[set_id]
        scored = [
            (-len(query_set & s) / len(query_set | s), o)
            for o, s in sets.items()
            if o != set_id
        ]
        expected += [
            (set_id, other_id, -score)
            for score, other_id in sorted(scored)[:5]
            if score
        ]
    assert_rows_equal(most_similar_sets(memberships_df, 5), expected)


def test_similar_sets_sharing_only_high_frequency_items(spark):
    rng = random.Random(7)
    sets = {n: set(rng.sample(range(24), rng.randrange(6, 14))) for n in range(8000)}
    sets |= {n: {0, 1, 2} for n in range(8000, 10_000)}
    assert_top_five_similar_sets(spark, sets, range(0, 10_000, 199))


def test_similar_sets_include_neighbours_across_tiles(spark, cluster_like, monkeypatch):
    monkeypatch.setattr(similar_sets, "TILE_ITEMS", 150)
    rng = random.Random(8)
    sets = {n: set(rng.sample(range(40), rng.randrange(1, 30))) for n in range(400)}
    sets |= {n: {n % 3, *rng.sample(range(100, 400), n % 4)} for n in range(400, 600)}
    sets |= {600: {0, *range(1000, 1500)}, 603: {-1}}
    assert_top_five_similar_sets(spark, sets, range(0, 604, 3))


def test_similar_sets_with_many_nearly_tied_candidates(spark):
    rng = random.Random(9)
    sets = {
        n: set(rng.sample(range(3000), rng.randrange(50, 70))) for n in range(1, 400)
    }
    assert_top_five_similar_sets(spark, sets | {0: set(range(3000))}, range(3))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, cluster_like
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    df = spark.range(20_000)
    filtered_df = apply_bloom_filter(df, df.filter("id % 20 = 0"), ["id"])
    assert filtered_df.filter("id % 20 = 0").count() == 1000
    assert filtered_df.count() < 1500
