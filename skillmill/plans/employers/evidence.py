"""Evaluate name matching against manual labels and the site's employer IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    try_divide,
)

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.names import employer_name, name_key, romanized, short_name
from skillmill.functions.text import substring_before
from skillmill.operators.edit_distance import MAX_EDITS
from skillmill.operators.joins import add_membership_flag, compute_per_distinct_value
from skillmill.operators.ordering import latest_per_key
from skillmill.plans.captures.vacancies import accepted, parse_api_details
from skillmill.plans.employers.matching import (
    MIN_FUZZY_LENGTH,
    flag_employers,
    trade_companies,
    with_employer,
)
from skillmill.runtime import materialize
from skillmill.sources.captures import CAPTURE_ORDER
from skillmill.sources.tables import read_table


def match_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each matching rule on manually labeled name pairs.

    The rules are 'exact', 'anchored' (legal forms are stripped only at the start of a word),
    'fuzzy' (exact, or within edit distance 2), 'normalized' and 'romanized' (normalized and
    transliterated).
    """
    labeled_pairs = read_table(spark, data_dir, "name_match_labels").filter(
        "same_company IS NOT NULL"
    )
    keyed_pairs = compute_per_distinct_value(
        labeled_pairs,
        "company_name",
        "key",
        lambda name: name_key(substring_before(name, ",")),
    )
    normalized_pairs = compute_per_distinct_value(
        keyed_pairs, "registry_name", "registry_key", name_key
    ).withColumns(
        {
            "employer": employer_name(),
            "short": short_name("registry_name"),
            "key": nullif("key", lit("")),
        }
    )
    match_conditions = _build_match_conditions()
    predictions = normalized_pairs.withColumns(match_conditions).unpivot(
        "same_company", [*match_conditions], "rule", "matched"
    )
    true_positives = count_if(col("matched") & col("same_company"))
    return predictions.groupBy("rule").agg(
        count("*").alias("pairs"),
        count_if("matched").alias("matches"),
        try_divide(true_positives, count_if("matched")).alias("precision"),
        try_divide(true_positives, count_if("same_company")).alias("recall"),
    )


def match_by_employer_id(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Flag all name variants of an employer as in the industry if the exact rule matches any.

    The API's employer ID is stable across name variants. Returns one row per ID and name in the
    latest version of each vacancy, with the name's own match result as ``exact_telecom``.
    """
    details = accepted(
        parse_api_details(read_table(spark, data_dir, "api_vacancy_details"))
    )
    vacancy_employers = details.select(
        "url", *CAPTURE_ORDER, "employer_id", "company_name"
    )
    name_variants = materialize(
        latest_per_key(vacancy_employers, ["url"], CAPTURE_ORDER)
        .filter(col("employer_id") != "")
        .groupBy("employer_id", "company_name")
        .agg(count("*").alias("vacancies"))
    )
    companies = trade_companies(spark, data_dir, prefix)
    flagged_by_name = flag_employers(
        with_employer(name_variants), companies, "exact_telecom"
    )
    flagged_by_id = add_membership_flag(
        flagged_by_name,
        flagged_by_name.filter("exact_telecom = 1"),
        "employer_id",
        "telecom",
    )
    return flagged_by_id.select(*name_variants.columns, "telecom", "exact_telecom")


def _build_match_conditions() -> dict[str, Column]:
    employer = col("employer")
    registry_short_name = col("short")
    meets_min_length = (
        least(length(employer), length(registry_short_name)) >= MIN_FUZZY_LENGTH
    )
    is_within_max_edits = (
        levenshtein(lower(employer), lower(registry_short_name), MAX_EDITS) >= 0
    )
    return {
        "exact": employer == registry_short_name,
        "anchored": employer_name(anchored=True) == registry_short_name,
        "fuzzy": (employer == registry_short_name)
        | (meets_min_length & is_within_max_edits),
        "normalized": col("key") == col("registry_key"),
        "romanized": romanized("key") == romanized("registry_key"),
    }
