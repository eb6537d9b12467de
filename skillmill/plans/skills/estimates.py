"""Approximate job market metrics computed with mergeable, bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from skillmill.functions.dates import utc_month
from skillmill.functions.names import employer_name
from skillmill.functions.skills import mentions, skill_set
from skillmill.operators.ordering import latest_per_key
from skillmill.plans.captures.vacancies import accepted, parse_api_details
from skillmill.runtime import materialize_with_metrics, get_parallelism
from skillmill.sources.captures import CAPTURE_ORDER
from skillmill.sources.tables import read_table

HLL_PRECISION = (
    14  # 2**14 registers: 0.8% standard error, near-exact at low cardinality
)
QUANTILE_ACCURACY = 2_000  # Relative rank error of at most 1/2000
SKETCH_ERROR_FACTOR = (
    6  # A sketch tracking m items has an error below 6/m of its total count
)
ROUBLES = "RUR"


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers per skill, by month and overall.

    The overall estimate is the union of the monthly sketches, so vacancies are scanned once.
    """
    vacancies = read_table(spark, data_dir, "stored_vacancies").filter(
        "company_name IS NOT NULL"
    )
    # Hash the employer name: it may be an empty string, which the HLL sketch would ignore.
    keys = {"month": utc_month("fetched_at"), "employer": xxhash64(employer_name())}
    monthly_sketches = (
        vacancies.withColumns(keys)
        .select("month", "employer", explode(skill_set()).alias("skill"))
        .groupBy("skill", "month")
        .agg(hll_sketch_agg("employer", HLL_PRECISION).alias("sketch"))
    )
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("skill", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("employers"))
    )


def approx_frequent_skills(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Find skills with at least ``min_share`` of all mentions, within ``max_error`` of the total.

    Skills below ``min_share - max_error`` are never returned. Input splits are hashed into buckets
    with one frequent-items sketch each; estimates are summed across buckets, so errors add up too.
    Sketches are sized for half of ``max_error``, with the threshold midway through the error band.
    """
    max_items = math.ceil(SKETCH_ERROR_FACTOR / (max_error / 2))
    vacancies = read_table(spark, data_dir, "stored_vacancies")
    split_hash = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    sketches = (
        vacancies.select(
            pmod(split_hash, get_parallelism(spark)).alias("sketch"), "key_skills"
        )
        .select("sketch", explode(mentions()).alias("skill"))
        .groupBy("sketch")
        .agg(
            expr(f"approx_top_k(skill, {max_items}, {max_items})").alias("leading"),
            count("*").alias("seen"),
        )
    )
    sketches, metrics = materialize_with_metrics(sketches, total=F.sum("seen"))
    return (
        sketches.select(inline("leading").alias("skill", "estimate"))
        .groupBy("skill")
        .agg(F.sum("estimate").alias("mentions"))
        .filter(
            col("mentions") >= (metrics["total"] or 0) * (min_share - max_error / 2)
        )
    )


def min_salary_roubles() -> Column:
    """Return a parsed vacancy's minimum salary if it is positive and in roubles, else null."""
    is_valid_salary = (col("salary.currency") == ROUBLES) & (col("salary.from") > 0)
    return when(is_valid_salary, col("salary.from"))


def get_starting_salaries(captures: DataFrame) -> DataFrame:
    """Return ``pay`` and ``skills`` for vacancies whose latest valid capture has pay in roubles."""
    skills = array_distinct(array_remove("key_skills", ""))
    salaries = accepted(parse_api_details(captures)).select(
        "url",
        *CAPTURE_ORDER,
        min_salary_roubles().alias("pay"),
        when(min_salary_roubles().isNotNull(), skills).alias("skills"),
    )
    return latest_per_key(salaries, ["url"], CAPTURE_ORDER).filter(
        col("pay").isNotNull()
    )


def approx_salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the starting salary in roubles for each skill."""
    quartiles = percentile_approx("pay", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        get_starting_salaries(read_table(spark, data_dir, "api_vacancy_details"))
        .select(explode("skills").alias("skill"), "pay")
        .groupBy("skill")
        .agg(
            count("*").alias("vacancies"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(["p25", "p50", "p75"])
            ),
        )
    )
