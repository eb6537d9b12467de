"""Measure the sensitivity of skill rankings to individual employers and the name matching rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    explode,
    getbit,
    left,
    lit,
    md5,
    min_by,
    posexplode,
    struct,
)

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.skills import mentions, skill_set
from skillmill.operators.joins import lookup_join
from skillmill.operators.mentions import top_skills
from skillmill.operators.ordering import rank_counts
from skillmill.plans.employers.matching import (
    normalized_name_match,
    read_vacancies,
    read_industry_vacancies,
)

# Each bit in the leading hex digits of an employer name's MD5 sets its inclusion in one trial.
_HEX_DIGITS = 15
TRIALS = 4 * _HEX_DIGITS


def telecom_skill_concentration(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Compute the employer count and the top employer's share for each skill in the industry.

    ``effective_employers`` is the inverse Herfindahl index: the number of equal-sized employers
    that would give the same concentration. It is near 1 when a single employer dominates demand.
    """
    vacancy_count = col("count")
    return (
        read_industry_vacancies(spark, data_dir, prefix, "key_skills")
        .select("employer", explode(skill_set()).alias("skill"))
        .groupBy("skill", "employer")
        .count()
        .groupBy("skill")
        .agg(
            F.sum(vacancy_count).alias("vacancies"),
            count("*").alias("employers"),
            min_by("employer", struct(-vacancy_count, "employer")).alias(
                "top_employer"
            ),
            (F.max(vacancy_count) / F.sum(vacancy_count)).alias("top_share"),
            (F.sum(vacancy_count) ** 2 / F.sum(vacancy_count**2)).alias(
                "effective_employers"
            ),
        )
    )


def telecom_ranking_stability(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX, top: int = 10
) -> DataFrame:
    """Measure skill rank stability across pseudorandom 50% samples of the industry's employers.

    Returns one row per skill that ranks within ``top`` in any trial, with the share of such trials
    and its best and worst rank among them. Employers are sampled rather than vacancies because
    one employer's vacancies are correlated. All trials are aggregated in a single pass.
    """
    sample_mask = conv(left(md5("employer"), lit(_HEX_DIGITS)), 16, 10).cast("bigint")
    trial_counts = [F.sum(getbit("draws", lit(trial))) for trial in range(TRIALS)]
    counts = (
        read_industry_vacancies(spark, data_dir, prefix, "key_skills")
        .withColumn("draws", sample_mask)
        .select("draws", explode(mentions()).alias("skill"))
        .groupBy("skill")
        .agg(array(*trial_counts).alias("trials"))
        .select("skill", posexplode("trials").alias("trial", "mentions"))
        .filter(col("mentions") > 0)
    )
    return (
        top_skills(counts, top, ["trial"], ties="skill")
        .groupBy("skill")
        .agg(
            (count("*") / TRIALS).alias("share_on_top"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
        )
    )


def telecom_skills_by_match_rule(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Rank the industry's skills using normalized name matching, alongside exact-match counts."""
    name_matches = normalized_name_match(spark, data_dir, prefix).filter(
        "telecom + exact_telecom > 0"
    )
    match_flags = name_matches.select("company_name", "telecom", "exact_telecom")
    counts = (
        lookup_join(
            read_vacancies(spark, data_dir, "key_skills"), match_flags, "company_name"
        )
        .select("telecom", "exact_telecom", explode(mentions()).alias("skill"))
        .groupBy("skill")
        .agg(
            F.sum("telecom").alias("mentions"),
            F.sum("exact_telecom").alias("exact_mentions"),
        )
    )
    return rank_counts(counts, "mentions")
