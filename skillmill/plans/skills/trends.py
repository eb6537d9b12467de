"""Industry skill demand over time and relative to the overall market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lag,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.dates import utc_month
from skillmill.functions.names import short_name
from skillmill.functions.skills import mentions, skills_with_total_marker
from skillmill.operators.joins import lookup_join
from skillmill.operators.ordering import (
    RunningAggregate,
    rank_counts,
    with_running_aggregates,
)
from skillmill.plans.employers.matching import (
    flag_employers,
    read_vacancies,
    trade_companies,
    read_industry_vacancies,
    with_employer,
)
from skillmill.plans.registry.versions import effective_versions, read_versions
from skillmill.runtime import materialize, materialize_with_metrics


def telecom_skill_lift(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Compute each skill's lift: its share of industry vacancies over its market-wide share."""
    vacancies = with_employer(read_vacancies(spark, data_dir, "key_skills"))
    flagged = flag_employers(vacancies, trade_companies(spark, data_dir, prefix))
    demand = (
        flagged.select("telecom", explode(skills_with_total_marker()).alias("skill"))
        .groupBy("skill")
        .agg(
            count("*").alias("all_vacancies"),
            F.sum("telecom").alias("telecom_vacancies"),
        )
    )
    market_count = col("all_vacancies")
    industry_count = col("telecom_vacancies")
    demand, totals = materialize_with_metrics(
        demand, market=F.max(market_count), trade=F.max(industry_count)
    )
    industry_share = try_divide(industry_count, lit(totals["trade"] or 0))
    market_share = try_divide(market_count, lit(totals["market"] or 0))
    return demand.filter(col("skill").isNotNull()).withColumn(
        "lift", industry_share / market_share
    )


def skill_monthly_trend(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Return each skill's monthly mentions and rank in the industry, with prior-month values."""
    vacancies = read_industry_vacancies(
        spark, data_dir, prefix, "fetched_at", "key_skills"
    )
    monthly_counts = (
        vacancies.withColumn("month", utc_month("fetched_at"))
        .select("month", explode(mentions()).alias("skill"))
        .groupBy("month", "skill")
        .agg(count("*").alias("mentions"))
    )
    skill_window = Window.partitionBy("skill").orderBy("month")
    last_seen = lag(struct("month", "mentions", "rank")).over(skill_window)
    is_consecutive = col("last_seen.month") == add_months("month", -1)
    previous_month_columns = {
        "previous_mentions": when(is_consecutive, col("last_seen.mentions")).otherwise(
            0
        ),
        "previous_rank": when(is_consecutive, col("last_seen.rank")),
    }
    ranked = rank_counts(monthly_counts, "mentions", ["month"]).withColumn(
        "last_seen", last_seen
    )
    return ranked.withColumns(previous_month_columns).drop("last_seen")


def build_industry_periods(versions: DataFrame, prefix: str) -> DataFrame:
    """Build validity periods per company and ``employer`` name for main codes under ``prefix``."""
    employer = when(col("okved").startswith(prefix), short_name())
    employer_versions = effective_versions(
        versions.withColumn("employer", employer), "employer"
    )
    valid_to = RunningAggregate(F.min, "valid_from", later=True)
    periods = with_running_aggregates(
        employer_versions, ["inn"], ["valid_from"], valid_to=valid_to
    )
    return periods.filter(col("employer").isNotNull())


def filter_vacancies_by_period(vacancies: DataFrame, periods: DataFrame) -> DataFrame:
    """Return vacancies fetched within any validity period of their employer, once each.

    A lookup join matches most of them: those fetched since the start of an open-ended period. A
    range join on the rest would fan out when companies share a name, so they are unioned with the
    periods into one timeline per name. A vacancy matches if the running maximum period end is
    later than its fetch time.
    """
    period_end = struct(
        col("valid_to").isNull().alias("open"), col("valid_to").alias("until")
    )
    period_starts = periods.groupBy("employer", col("valid_from").alias("fetched_at"))
    period_starts = materialize(period_starts.agg(F.max(period_end).alias("reach")))

    # Wrap in a struct so the registry dump's null timestamp compares as the earliest.
    fetch_time = struct("fetched_at")
    open_since = F.min(when(col("reach.open"), fetch_time)).alias("since")
    open_periods = period_starts.groupBy("employer").agg(open_since)
    candidates = materialize(lookup_join(vacancies, open_periods, "employer"))
    in_open_period = coalesce(col("since") <= fetch_time, lit(False))

    timeline = candidates.filter(~in_open_period).unionByName(
        period_starts, allowMissingColumns=True
    )
    with_max_end = with_running_aggregates(
        timeline,
        ["employer"],
        ["fetched_at", "row_id"],
        so_far=RunningAggregate(F.max, "reach"),
    )
    in_period = col("so_far.open") | (col("so_far.until") > col("fetched_at"))
    matched = with_max_end.filter(col("row_id").isNotNull() & in_period).select(
        *vacancies.columns
    )
    return matched.union(candidates.filter(in_open_period).select(*vacancies.columns))


def telecom_skills_as_of(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Count industry skills using the registry as of each vacancy's fetch time."""
    vacancies = with_employer(
        read_vacancies(spark, data_dir, "fetched_at", "key_skills")
    )
    periods = build_industry_periods(read_versions(spark, data_dir), prefix)
    skill_lists = filter_vacancies_by_period(
        vacancies.drop("company_name"), periods
    ).select(mentions().alias("all"))
    all_then_distinct = posexplode(concat("all", array_distinct("all")))
    is_mention = col("place") < size("all")
    return (
        skill_lists.select("all", all_then_distinct.alias("place", "skill"))
        .groupBy("skill")
        .agg(
            count_if(is_mention).alias("mentions"),
            count_if(~is_mention).alias("vacancies"),
        )
    )
