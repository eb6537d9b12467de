"""Entity resolution: link each company name in the vacancies to one registered company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    length,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from skillmill.functions.names import comparable_name, extract_legal_form
from skillmill.functions.text import substring_before
from skillmill.operators.edit_distance import join_within_two_edits
from skillmill.operators.joins import LookupTable, semi_join, lookup_join
from skillmill.operators.ordering import latest_per_key
from skillmill.plans.employers.matching import MIN_FUZZY_LENGTH, clean_employer_names
from skillmill.plans.registry.versions import VERSION_ORDER, read_versions
from skillmill.runtime import materialize, run_concurrently
from skillmill.sources.tables import read_table

# Confidence for each method of matching an employer name to a registered name.
EXACT_MATCH_CONFIDENCE = 1.0
LABELLED_MATCH_CONFIDENCE = 0.95
CONFIDENCE_FACTOR_PER_EDIT = 0.85

ANY_FORM = "any"


def get_registered_names(versions: DataFrame) -> DataFrame:
    """Return each company's current and former names, with when each was last ``seen``.

    ``registered`` holds the normalized name and ``form`` the legal form.
    """
    named_versions = versions.filter(col("name").isNotNull())
    name_history = named_versions.select(
        "inn", "name", "okved", struct(*VERSION_ORDER).alias("seen")
    )
    join_keys = {
        "registered": comparable_name("name"),
        "form": extract_legal_form("name"),
    }
    return latest_per_key(name_history, ["inn", "name"], ["seen"]).withColumns(
        join_keys
    )


def normalize_employer_names(name_counts: DataFrame) -> DataFrame:
    """Return each company name with its vacancy count, normalized name and legal form."""
    return name_counts.select(
        "company_name",
        "vacancies",
        comparable_name(substring_before("company_name", ",")).alias("written"),
        extract_legal_form("company_name").alias("form"),
    )


def select_best_companies(
    registry_names: DataFrame, target_names: DataFrame
) -> DataFrame:
    """Select the best ``company`` for each target name, counting tied candidates in ``namesakes``.

    Each name gets one row per legal form and one for ``ANY_FORM``. Current names take priority over
    former names, then the most recently seen company is chosen. Deduplicating before the join
    prevents fan-out on common names.
    """
    candidates = materialize(
        semi_join(registry_names, target_names, "registered").drop("okved")
    )
    current_names = latest_per_key(
        semi_join(registry_names, candidates, "inn"), ["inn"], ["seen"]
    )
    current_names = current_names.select(
        "inn", col("name").alias("registry_name"), "okved"
    )
    latest_company = max_by(
        struct("inn", "registry_name", "okved", "is_current"), "seen"
    )
    best_per_tier = (
        lookup_join(candidates, current_names, "inn")
        .withColumn("is_current", col("name") == col("registry_name"))
        .withColumn("form", explode(array_compact(array("form", lit(ANY_FORM)))))
        .groupBy("registered", "form", "is_current")
        .agg(
            latest_company.withField("namesakes", count_distinct("inn")).alias(
                "company"
            )
        )
    )
    return latest_per_key(best_per_tier, ["registered", "form"], ["is_current"]).drop(
        "is_current"
    )


def aggregate_label_votes(labels: DataFrame) -> DataFrame:
    """Return the net ``votes`` (matches minus non-matches) for each manually labelled name pair."""
    vote = when(col("same_company"), 1).otherwise(-1)
    valid_labels = labels.filter(col("same_company").isNotNull())
    raw_pair_votes = valid_labels.groupBy("company_name", "registry_name").agg(
        F.sum(vote).alias("votes")
    )
    return raw_pair_votes.groupBy(
        comparable_name(substring_before("company_name", ",")).alias("written"),
        comparable_name("registry_name").alias("registered"),
    ).agg(F.sum("votes").alias("votes"))


def link_names(
    employer_names: DataFrame, registry_names: DataFrame, label_votes: DataFrame
) -> DataFrame:
    """Return the best ``registered`` match per ``written`` name, with its ``method`` and ``trust``.

    Exact matches take priority. Otherwise, manual labels (the only evidence for brand names) and
    fuzzy matches that the labels have not rejected are ranked by confidence.
    """
    registry_names = materialize(
        registry_names.filter(col("registered") != "").distinct()
    )
    is_exact_match = col("written") == col("registered")
    joined = materialize(
        employer_names.distinct().join(registry_names, is_exact_match, "left")
    )
    exact_match_columns = {"method": lit("name"), "trust": lit(EXACT_MATCH_CONFIDENCE)}
    exact_matches = joined.filter(is_exact_match).withColumns(exact_match_columns)
    unmatched = joined.filter("registered IS NULL AND written != ''").select("written")

    labelled_matches = (
        label_votes.filter("votes > 0")
        .join(unmatched, "written", "left_semi")
        .join(registry_names, "registered", "left_semi")
        .select("written", "registered", lit("verdict"), lit(LABELLED_MATCH_CONFIDENCE))
    )
    fuzzy_matches = (
        join_within_two_edits(
            unmatched.filter(length("written") >= MIN_FUZZY_LENGTH),
            registry_names.filter(length("registered") >= MIN_FUZZY_LENGTH),
        )
        .join(label_votes.filter("votes < 0"), ["written", "registered"], "left_anti")
        .select(
            "written",
            "registered",
            lit("typo"),
            F.pow(lit(CONFIDENCE_FACTOR_PER_EDIT), "distance"),
        )
    )
    candidates = exact_matches.union(labelled_matches).union(fuzzy_matches)
    best_per_tier = candidates.groupBy("written", "method", "trust").agg(
        F.min("registered").alias("registered"), count("*").alias("rivals")
    )
    return latest_per_key(best_per_tier, ["written"], ["trust"])


def resolve_employers_to_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company name in the vacancies to a single registered company.

    Names are compared against every current or former name in the dump and deliveries, ignoring
    legal form, case, quotes and script. When companies share a name, one with the employer's legal
    form is preferred. ``method`` is 'name', 'former_name', 'verdict', 'typo' or 'unresolved', and
    ``confidence`` is that method's score divided by the number of remaining ``candidates``.
    """
    registry_names, employers, label_votes = run_concurrently(
        spark,
        lambda: materialize(get_registered_names(read_versions(spark, data_dir))),
        lambda: materialize(
            normalize_employer_names(clean_employer_names(spark, data_dir))
        ),
        lambda: materialize(
            aggregate_label_votes(read_table(spark, data_dir, "name_match_labels"))
        ),
    )
    matches = link_names(
        employers.select("written"), registry_names.select("registered"), label_votes
    )
    matches = LookupTable(matches, "written")
    company_lookup = LookupTable(
        select_best_companies(registry_names, matches.table), ["registered", "form"]
    )

    form_matches = company_lookup.join(
        matches.join(employers, "left"), "left", costly=True
    )
    form_matches = form_matches.withColumnRenamed("company", "same_form").withColumn(
        "form", lit(ANY_FORM)
    )
    resolved = company_lookup.join(form_matches, "left", costly=True)
    resolved = resolved.withColumn("company", coalesce("same_form", "company"))

    is_former_name = (col("method") == "name") & ~col("company.is_current")
    method = when(is_former_name, "former_name").otherwise(
        coalesce("method", lit("unresolved"))
    )
    candidate_count = col("company.namesakes") + col("rivals") - 1
    return resolved.select(
        "company_name",
        "vacancies",
        "company.inn",
        "company.registry_name",
        "company.okved",
        method.alias("method"),
        zeroifnull(candidate_count).alias("candidates"),
        zeroifnull(col("trust") / candidate_count).alias("confidence"),
    )
