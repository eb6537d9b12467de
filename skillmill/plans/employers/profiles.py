"""Build employer skill profiles and find employers with similar skill requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    sort_array,
    struct,
    zeroifnull,
)

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.dates import utc_day
from skillmill.functions.skills import SEPARATOR, skill_set
from skillmill.operators.batches import concat_rows
from skillmill.operators.ordering import top_per_group
from skillmill.operators.similar_sets import most_similar_sets
from skillmill.plans.employers.matching import (
    flag_employers,
    read_vacancies,
    trade_companies,
    read_industry_vacancies,
    with_employer,
)
from skillmill.runtime import materialize


def employer_skills(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Count ``vacancies`` per employer and skill, including the employer's ``telecom`` flag."""
    vacancies = read_vacancies(spark, data_dir, "key_skills").filter(
        "company_name IS NOT NULL"
    )
    flagged = flag_employers(
        with_employer(vacancies), trade_companies(spark, data_dir, prefix)
    )
    vacancy_skills = flagged.select(
        "employer", "telecom", explode(skill_set()).alias("skill")
    )
    return vacancy_skills.groupBy("employer", "telecom", "skill").agg(
        count("*").alias("vacancies")
    )


def telecom_employer_profiles(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX, top: int = 3
) -> DataFrame:
    """Summarize hiring volume, date range and top skills for each employer in the industry."""
    industry_vacancies = read_industry_vacancies(
        spark, data_dir, prefix, "fetched_at", "position", "key_skills"
    )
    vacancies = materialize(industry_vacancies.drop("row_id", "company_name"))
    hiring_stats = vacancies.groupBy("employer").agg(
        count("*").alias("vacancies"),
        count_distinct("position").alias("positions"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    vacancy_skills = vacancies.select("employer", explode(skill_set()).alias("skill"))
    skill_counts = materialize(vacancy_skills.groupBy("employer", "skill").count())
    distinct_skill_counts = skill_counts.groupBy("employer").agg(
        count("*").alias("skills")
    )
    top_skills = (
        top_per_group(skill_counts, ["employer"], [desc("count"), "skill"], top)
        .groupBy("employer")
        .agg(
            sort_array(collect_list(struct("rank", "skill")))["skill"].alias(
                "top_skills"
            )
        )
    )
    profiles = hiring_stats.join(distinct_skill_counts, "employer", "left").join(
        top_skills, "employer", "left"
    )
    return profiles.select(
        "employer",
        "vacancies",
        "positions",
        zeroifnull("skills").alias("skills"),
        "first_seen",
        "last_seen",
        coalesce("top_skills", array()).alias("top_skills"),
    )


def employer_daily_skill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the vacancies' skill text per employer and day, in table order.

    Each result is a single string value. If it could exceed 2 GB, use ``concat_parts`` instead.
    """
    vacancies = read_vacancies(spark, data_dir, "fetched_at", "key_skills")
    valid_vacancies = vacancies.filter(
        "company_name IS NOT NULL AND key_skills IS NOT NULL"
    )
    dated_vacancies = with_employer(valid_vacancies).withColumn(
        "day", utc_day("fetched_at")
    )
    daily_texts = concat_rows(
        dated_vacancies, ["employer", "day"], "row_id", "key_skills", SEPARATOR
    )
    return daily_texts.withColumnsRenamed(
        {"rows": "vacancies", "key_skills": "skill_text"}
    )


def similar_employers(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX, top: int = 5
) -> DataFrame:
    """For each employer in the industry, find the employers with the most similar skill sets."""
    memberships = employer_skills(spark, data_dir, prefix).select(
        col("employer").alias("owner"),
        (col("telecom") == 1).alias("wanted"),
        col("skill").alias("item"),
    )
    return most_similar_sets(memberships, top).toDF(
        "employer", "other_employer", "similarity"
    )
