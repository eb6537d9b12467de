"""Build the activity-code hierarchy and roll up registry counts along it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    sort_array,
    struct,
    when,
)

from skillmill.functions.text import text_prefixes
from skillmill.operators.hierarchy import build_closure_table
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.plans.registry.records import filter_records_with_code
from skillmill.runtime import materialize, run_concurrently
from skillmill.sources.tables import read_table


def read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored dictionary, deduplicated by code."""
    return read_table(spark, data_dir, "activity_codes").dropDuplicates(["code"])


def build_ancestor_closure(dictionary: DataFrame) -> DataFrame:
    """Build the (code, ancestor, distance) closure table from parent links, not code prefixes."""
    edges = dictionary.select("code", "parent_code").toDF("node", "parent")
    return build_closure_table(edges).withColumnRenamed("node", "code")


def activity_code_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every code with each of its ancestors, including itself, and the distance to it."""
    dictionary = read_dictionary(spark, data_dir)
    ancestor_names = dictionary.select("code", "name").toDF("ancestor", "ancestor_name")
    joined = lookup_join(build_ancestor_closure(dictionary), ancestor_names, "ancestor")
    return joined.select("code", "ancestor", "distance", "ancestor_name")


def activity_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registry records and distinct companies in the subtree of every dictionary code.

    Companies that have had the same set of codes count toward the same nodes. The registry is
    therefore pre-aggregated by code set, and only those sets are expanded to their ancestors.
    """
    records = filter_records_with_code(read_table(spark, data_dir, "registry_records"))
    company_code_counts = records.groupBy(col("okved").alias("code"), "inn").agg(
        count("*").alias("records")
    )
    ancestors, company_code_counts = run_concurrently(
        spark,
        lambda: LookupTable(
            build_ancestor_closure(read_dictionary(spark, data_dir)), "code"
        ),
        partial(materialize, company_code_counts),
    )
    company_code_counts = ancestors.join(company_code_counts, "left_semi")

    code_counts = company_code_counts.groupBy("code").agg(
        F.sum("records").alias("records")
    )
    record_totals = (
        ancestors.table.join(code_counts, "code", "left")
        .groupBy("ancestor")
        .agg(
            F.sum(when(col("distance") == 0, col("records"))).alias("own_records"),
            F.sum("records").alias("total_records"),
        )
    )
    code_sets = (
        company_code_counts.filter(col("inn") != "")
        .groupBy("inn")
        .agg(sort_array(collect_list("code")).alias("codes"))
        .groupBy("codes")
        .agg(count("*").alias("companies"))
    )
    company_totals = (
        ancestors.join(code_sets.withColumn("code", explode("codes")))
        .select("ancestor", "codes", "companies")
        .distinct()
        .groupBy("ancestor")
        .agg(F.sum("companies").alias("companies"))
    )
    rollup = record_totals.join(company_totals, "ancestor", "left")
    return rollup.withColumnRenamed("ancestor", "code").fillna(0)


def resolve_activity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary code in use to its longest prefix match in the dictionary, if any."""
    records = filter_records_with_code(read_table(spark, data_dir, "registry_records"))
    code_counts = records.groupBy("okved").agg(count("*").alias("records"))
    entry = struct(
        col("code").alias("dictionary_code"),
        "section",
        col("name").alias("activity_name"),
    )
    entries = read_dictionary(spark, data_dir).select("code", entry.alias("entry"))
    prefixes = materialize(code_counts).withColumn(
        "code", explode_outer(text_prefixes("okved"))
    )
    longest_matches = (
        lookup_join(prefixes, entries, "code", "left")
        .groupBy("okved", "records")
        .agg(F.max("entry").alias("entry"))
        .select("okved", "records", "entry.*")
    )
    matched_code = col("dictionary_code")
    match_kind = when(matched_code.isNull(), "unknown").when(
        matched_code == col("okved"), "exact"
    )
    return longest_matches.withColumn("match_kind", match_kind.otherwise("broader"))
