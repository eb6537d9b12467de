"""Merge skill spelling variants and find skill mentions in job descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count, explode, min_by, struct

from skillmill.functions.skills import mentions, skill_key, skill_set
from skillmill.operators.phrases import PhraseFinder
from skillmill.runtime import materialize, ensure_parallelism
from skillmill.sources.tables import read_table

MIN_KNOWN_VACANCIES = 5


def count_vacancies_by_skill(vacancies: DataFrame) -> DataFrame:
    """Count the ``vacancies`` that list each ``skill``."""
    skills = vacancies.select(explode(skill_set()).alias("skill"))
    return skills.groupBy("skill").agg(count("*").alias("vacancies"))


def count_skill_spellings(vacancies: DataFrame) -> DataFrame:
    """Count ``mentions`` per spelling (``skill``) and add ``skill_key``, dropping empty keys."""
    skill_mentions = vacancies.select(explode(mentions()).alias("skill"))
    counts = skill_mentions.groupBy("skill").agg(count("*").alias("mentions"))
    return materialize(counts.withColumn("skill_key", skill_key("skill"))).filter(
        "skill_key != ''"
    )


def merge_spellings(spellings: DataFrame) -> DataFrame:
    """Aggregate by ``skill_key``, using the most frequent spelling as the canonical name."""
    return spellings.groupBy("skill_key").agg(
        min_by("skill", struct(-col("mentions"), "skill")).alias("skill"),
        count("*").alias("spellings"),
        F.sum("mentions").alias("mentions"),
    )


def merge_skill_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skills across all vacancies, merging case, spacing and punctuation variants."""
    return merge_spellings(
        count_skill_spellings(read_table(spark, data_dir, "stored_vacancies"))
    )


def build_skill_finder(
    demand: DataFrame, min_vacancies: int = MIN_KNOWN_VACANCIES
) -> PhraseFinder:
    """Build a finder for the skills in ``demand`` with at least ``min_vacancies`` vacancies."""
    return PhraseFinder(
        demand.filter(col("vacancies") >= min_vacancies).select("skill")
    )


def unlisted_skill_mentions(
    spark: SparkSession, data_dir: str, min_vacancies: int = MIN_KNOWN_VACANCIES
) -> DataFrame:
    """Find known skills mentioned in a vacancy's description but missing from its skill list."""
    vacancies = read_table(spark, data_dir, "stored_vacancies")
    finder = build_skill_finder(count_vacancies_by_skill(vacancies), min_vacancies)
    descriptions = ensure_parallelism(
        vacancies.select("row_id", "job_description", "key_skills")
    )
    matches = finder.find(descriptions, "row_id", "job_description", "named")
    return matches.select(
        "row_id", explode(array_except("named", skill_set())).alias("skill")
    )
