"""Match the employers in vacancies to registered companies by name.

An exact match means that a vacancy's *employer* (its cleaned company name) equals a company's
*short name* (the quoted part of its registered name). The other jobs here report and recover the
matches that this rule misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    struct,
    when,
)

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.names import employer_name, name_key, short_name
from skillmill.functions.text import substring_before, contains_all_words
from skillmill.operators.edit_distance import join_within_two_edits
from skillmill.operators.joins import semi_join, add_membership_flag
from skillmill.plans.registry.records import filter_registry, with_main_code
from skillmill.runtime import materialize
from skillmill.sources.tables import read_table

MIN_FUZZY_LENGTH = 6


def with_employer(vacancies: DataFrame) -> DataFrame:
    """Add ``employer``, the cleaned company name."""
    return vacancies.withColumn("employer", evaluate_once(employer_name()))


def employer_names(companies: DataFrame) -> DataFrame:
    """Return the non-null company short names as ``employer``."""
    return companies.select(short_name().alias("employer")).dropna()


def trade_companies(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Read the registry dump records whose main activity code starts with ``prefix``."""
    return filter_registry(read_table(spark, data_dir, "registry_records"), prefix)


def filter_vacancies_by_employer(
    vacancies: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the vacancies whose employer is in ``companies``, without duplicating rows."""
    return semi_join(with_employer(vacancies), employer_names(companies), "employer")


def flag_employers(
    df: DataFrame, companies: DataFrame, flag_col: str = "telecom"
) -> DataFrame:
    """Add ``flag_col``: 1 if the row's ``employer`` is in ``companies``, else 0."""
    return add_membership_flag(df, employer_names(companies), "employer", flag_col)


def read_vacancies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``row_id``, ``company_name`` and ``columns`` from the stored vacancies."""
    vacancies = read_table(spark, data_dir, "stored_vacancies")
    return vacancies.select("row_id", "company_name", *columns)


def read_industry_vacancies(
    spark: SparkSession, data_dir: str, prefix: str, *columns: str
) -> DataFrame:
    """Read the stored vacancies of employers whose main activity code starts with ``prefix``."""
    vacancies = read_vacancies(spark, data_dir, *columns)
    return filter_vacancies_by_employer(
        vacancies, trade_companies(spark, data_dir, prefix)
    )


def count_by_name(vacancies: DataFrame, anchored: bool = False) -> DataFrame:
    """Count ``vacancies`` per company name and add the cleaned name as ``employer``."""
    named_vacancies = vacancies.filter(col("company_name").isNotNull())
    return named_vacancies.groupBy("company_name").agg(
        employer_name(anchored=anchored).alias("employer"),
        count("*").alias("vacancies"),
    )


def count_by_employer(vacancies: DataFrame) -> DataFrame:
    """Count ``vacancies`` per ``employer``, cleaning each distinct company name only once."""
    return (
        count_by_name(vacancies)
        .groupBy("employer")
        .agg(F.sum("vacancies").alias("vacancies"))
    )


def clean_employer_names(
    spark: SparkSession, data_dir: str, anchored: bool = False
) -> DataFrame:
    """Return each company name in the vacancies with its cleaned form and vacancy count.

    With ``anchored``, legal forms are removed only at the start of a word.
    """
    return count_by_name(read_vacancies(spark, data_dir), anchored)


def flag_telecom_vacancies(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Flag whether each stored vacancy's employer is in the target industry."""
    vacancies = with_employer(read_vacancies(spark, data_dir)).drop("company_name")
    flagged = flag_employers(vacancies, trade_companies(spark, data_dir, prefix))
    return flagged.select("row_id", "employer", "telecom")


def find_telecom_vacancies(
    spark: SparkSession,
    data_dir: str,
    search: str = "middle developer",
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Return industry vacancies whose title has every ``search`` word, ignoring order and case."""
    vacancies = read_vacancies(
        spark, data_dir, "position", "job_description", "key_skills"
    )
    title_matches = vacancies.filter(
        contains_all_words(coalesce("position", lit("")), search)
    )
    return filter_vacancies_by_employer(
        title_matches, trade_companies(spark, data_dir, prefix)
    ).select(*vacancies.columns)


def unmatched_employers(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Return the employers excluded from the industry ranking, each with a ``reason``.

    The reason is a different activity, a missing main code or a name not found in the registry.
    """
    registry_names = (
        with_main_code(read_table(spark, data_dir, "registry_records"))
        .groupBy(short_name().alias("employer"))
        .agg(bool_or(col("okved").startswith(prefix)).alias("in_trade"))
    )
    reason = when(col("in_trade").isNull(), "no_main_code").otherwise("other_activity")
    return (
        count_by_employer(read_vacancies(spark, data_dir))
        .join(registry_names.withColumn("reason", reason), "employer", "left")
        .fillna({"in_trade": False, "reason": "not_in_registry"})
        .filter(~col("in_trade"))
        .drop("in_trade")
    )


def normalized_name_match(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Match on a normalized name key and include the exact-match flag for comparison."""
    companies = materialize(
        trade_companies(spark, data_dir, prefix).select("name").distinct()
    )
    registry_keys = companies.select(
        evaluate_once(name_key("name")).alias("name_key")
    ).filter("name_key != ''")
    employer_key = name_key(substring_before("company_name", ","))
    names = materialize(
        clean_employer_names(spark, data_dir).withColumn("name_key", employer_key)
    )
    flagged_by_key = add_membership_flag(names, registry_keys, "name_key", "telecom")
    comparison = flag_employers(flagged_by_key, companies, "exact_telecom")
    return comparison.select(
        "company_name", "name_key", "vacancies", "telecom", "exact_telecom"
    )


def fuzzy_name_match(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Find the closest industry company name within two edits for employers with no exact match."""
    has_min_length = length("employer") >= MIN_FUZZY_LENGTH
    registry_names = employer_names(trade_companies(spark, data_dir, prefix))
    registry_names = materialize(registry_names.filter(has_min_length).distinct())
    employers = count_by_employer(read_vacancies(spark, data_dir)).filter(
        has_min_length
    )
    unmatched = materialize(
        employers.join(registry_names, "employer", "left_anti").select(
            "employer", lower("employer").alias("written")
        )
    )
    candidates = registry_names.groupBy(lower("employer").alias("registered")).agg(
        F.min("employer").alias("short_name")
    )
    best_matches = (
        join_within_two_edits(
            unmatched.select("written"), candidates.select("registered")
        )
        .join(candidates, "registered")
        .groupBy("written")
        .agg(F.min(struct("distance", "short_name")).alias("best"))
    )
    return unmatched.join(best_matches, "written").select(
        "employer", "best.short_name", "best.distance"
    )
