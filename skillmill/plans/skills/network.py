"""Skill co-occurrence analysis: pairs, frequent itemsets, centrality and communities."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.skills import skill_set, skills_to_text
from skillmill.operators.communities import detect_communities
from skillmill.operators.itemsets import find_frequent_itemsets, count_item_pairs
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.operators.pagerank import weighted_pagerank
from skillmill.plans.employers.matching import read_industry_vacancies
from skillmill.plans.skills.wording import count_vacancies_by_skill
from skillmill.runtime import materialize, materialize_with_metrics
from skillmill.sources.tables import read_table


def count_cooccurrences(vacancies: DataFrame) -> DataFrame:
    """Count the vacancies that list each skill pair, ordered so that ``skill_a < skill_b``."""
    pairs = count_item_pairs(vacancies.select(skill_set().alias("skills")))
    return pairs.toDF("skill_a", "skill_b", "vacancies")


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert pair counts to (node, neighbour, weight) edges in both directions."""
    src, dst, weight = pairs.columns
    return pairs.select(stack(lit(2), src, dst, dst, src), weight).toDF(
        "node", "neighbour", "weight"
    )


def build_skill_graph(vacancies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the vertices (skill, vacancies, node) and edges of the skill co-occurrence graph.

    Node IDs are skill hashes, so edges need no lookup join and iterative algorithms carry no
    strings. On a hash collision, the skills are rehashed with the next seed.
    """
    collisions = F.count("*").over(Window.partitionBy("node")) - 1
    for seed in map(lit, count()):
        hashed = count_vacancies_by_skill(vacancies).withColumn(
            "node", xxhash64(seed, "skill")
        )
        skills, metrics = materialize_with_metrics(
            hashed.withColumn("twins", collisions), twins=F.max("twins")
        )
        if not metrics["twins"]:
            break
    node_ids = transform(skill_set(), lambda skill: xxhash64(seed, skill))
    pairs = materialize(count_item_pairs(vacancies.select(node_ids.alias("nodes"))))
    return skills.drop("twins"), to_bidirectional_edges(pairs)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and Jaccard similarity of each skill pair."""
    vacancies = read_table(spark, data_dir, "stored_vacancies")
    skill_counts = LookupTable(
        count_vacancies_by_skill(vacancies).toDF("skill", "demand"), "skill"
    )
    pairs = count_cooccurrences(vacancies)
    for side in "ab":
        joined = skill_counts.join(
            pairs.withColumnRenamed(f"skill_{side}", "skill"), costly=True
        )
        pairs = joined.withColumnsRenamed(
            {"skill": f"skill_{side}", "demand": f"demand_{side}"}
        )
    pair_count = col("vacancies")
    jaccard = pair_count / (col("demand_a") + col("demand_b") - pair_count)
    return pairs.select("skill_a", "skill_b", "vacancies", jaccard.alias("jaccard"))


def frequent_skill_sets(
    spark: SparkSession,
    data_dir: str,
    prefix: str = TELECOM_PREFIX,
    min_vacancies: int = 10,
    min_percent: int = 1,
) -> DataFrame:
    """Find all sets of two or more skills that meet minimum support in the industry's vacancies."""
    vacancies = read_industry_vacancies(spark, data_dir, prefix, "key_skills")
    baskets = vacancies.groupBy(sort_array(skill_set()).alias("skills")).count()
    baskets, metrics = materialize_with_metrics(baskets, total=F.sum("count"))
    min_support = max(
        min_vacancies, math.ceil((metrics["total"] or 0) * min_percent / 100)
    )
    itemsets = find_frequent_itemsets(baskets, min_support).filter(size("items") > 1)
    return itemsets.select(
        skills_to_text("items").alias("skills"),
        size("items").alias("size"),
        col("baskets").alias("vacancies"),
    )


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's weighted PageRank in the co-occurrence graph."""
    skills, edges = build_skill_graph(read_table(spark, data_dir, "stored_vacancies"))
    return weighted_pagerank(skills, edges).select("skill", "neighbours", "score")


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect skill communities (technology stacks) and label each with its most frequent skill."""
    skills, edges = build_skill_graph(read_table(spark, data_dir, "stored_vacancies"))
    skills = skills.join(detect_communities(edges), "node", "left")
    skills = materialize(skills.withColumn("community", coalesce("community", "node")))
    communities = skills.groupBy("community").agg(
        min_by("skill", struct(-col("vacancies"), "skill")).alias("lead"),
        F.count("*").alias("community_size"),
    )
    labelled = lookup_join(skills, communities, "community")
    return labelled.select(
        "skill", col("lead").alias("community"), "community_size", "vacancies"
    )
