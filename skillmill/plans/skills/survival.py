"""Survival analysis of vacancy time to close, by skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    product,
    unix_micros,
)

from skillmill.operators.joins import lookup_join
from skillmill.operators.ordering import latest_per_key
from skillmill.plans.captures.vacancies import accepted, parse_api_details
from skillmill.runtime import materialize
from skillmill.sources.captures import CAPTURE_ORDER, HTTP_NOT_FOUND, is_ok
from skillmill.sources.tables import read_table

_MICROSECONDS_PER_DAY = 86_400_000_000


def compute_vacancy_ages(details: DataFrame) -> DataFrame:
    """Return a ``closed`` flag and the age as ``day`` for each ``url`` that was observed open.

    Age is in whole days, from the first successful fetch to the first 404 after the last successful
    fetch. Without such a 404, it is right-censored at the last successful fetch.
    """
    fetches = details.select("url", "status", unix_micros("fetched_at").alias("time"))
    time_bounds = F.min("time").alias("first_seen"), F.max("time").alias("last_seen")
    open_periods = materialize(fetches.filter(is_ok()).groupBy("url").agg(*time_bounds))
    not_found = lookup_join(
        fetches.filter(fetches.status == HTTP_NOT_FOUND),
        open_periods.drop("first_seen"),
        "url",
    )
    closures = (
        not_found.filter("time > last_seen")
        .groupBy("url")
        .agg(F.min("time").alias("closed_at"))
    )
    age = expr(
        f"(coalesce(closed_at, last_seen) - first_seen) div {_MICROSECONDS_PER_DAY}"
    )
    return open_periods.join(closures, "url", "left").select(
        "url",
        col("closed_at").isNotNull().alias("closed"),
        age.cast("int").alias("day"),
    )


def vacancy_time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each skill's vacancies still open after each day with a closure.

    Uses the Kaplan-Meier estimator: vacancies with no observed closure are censored when last seen.
    Windows run over daily counts, so partition size is bounded by days, not by skill frequency.
    """
    details = read_table(spark, data_dir, "api_vacancy_details")
    valid_captures = accepted(parse_api_details(details)).select(
        "url", *CAPTURE_ORDER, "key_skills"
    )
    skill = explode(array_except("key_skills", array(lit("")))).alias("skill")
    daily_counts = (
        latest_per_key(valid_captures, ["url"], CAPTURE_ORDER)
        .join(compute_vacancy_ages(details), "url")
        .select(skill, "day", "closed")
        .groupBy("skill", "day")
        .agg(count_if("closed").alias("closed"), count("*").alias("ended"))
    )
    skill_window = Window.partitionBy("skill")
    at_risk = F.sum("ended").over(skill_window.orderBy(desc("day"))).alias("at_risk")
    event_counts = daily_counts.select("skill", "day", "closed", at_risk).filter(
        "closed > 0"
    )
    survival_prob = product(1 - event_counts.closed / event_counts.at_risk).over(
        skill_window.orderBy("day")
    )
    return event_counts.withColumn("still_open", survival_prob)
