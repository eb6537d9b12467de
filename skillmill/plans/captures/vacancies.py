"""Parse vacancies from captured API details and HTML pages.

Both sources are parsed to the same columns, plus a ``reason`` that is null for accepted captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    forall,
    get,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.json_objects import parse_object
from skillmill.functions.markup import ElementSelector, extract_elements
from skillmill.functions.text import is_blank, plain_spaces
from skillmill.runtime import ensure_parallelism
from skillmill.sinks.reports import report_counts
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import content_if_ok, is_ok, deduplicate_captures
from skillmill.sources.tables import read_table

VACANCY_COLUMNS = ["company_name", "position", "job_description", "key_skills"]
REJECT_COLUMNS = ["source", "capture_id", "url", "status", "reason"]
REJECT_TABLE = "capture_rejects"

DETAIL_FIELDS = (
    "employer struct<id: string, name: string>, name string, description string, "
    "key_skills array<struct<name: string>>, salary struct<`from`: double, currency: string>"
)

# CSS class selectors for each field on the site's vacancy page.
PAGE_ELEMENTS = {
    "company_name": ElementSelector("vacancy-company-details"),
    "position": ElementSelector("vacancy-title"),
    "job_description": ElementSelector("vacancy-description"),
    "skill_list": ElementSelector("bloko-tag-list"),
    "skills": ElementSelector(
        "bloko-tag__section_text", every=True, inside="skill_list"
    ),
}


def parse_api_details(captures: DataFrame) -> DataFrame:
    """Replace ``body`` with the vacancy columns, ``employer_id``, ``salary`` and ``reason``."""
    parsed = captures.withColumn(
        "body", evaluate_once(parse_object(content_if_ok("body"), DETAIL_FIELDS))
    )
    skill_names = col("body.key_skills.name")
    fields = {
        "company_name": col("body.employer.name"),
        "position": col("body.name"),
        "job_description": col("body.description"),
        "key_skills": when(forall(skill_names, isnotnull), skill_names),
        "employer_id": col("body.employer.id"),
        "salary": col("body.salary"),
    }
    reason = _rejection_reason(col("body").isNull()).when(
        size("key_skills") == 0, "empty_skills"
    )
    return parsed.withColumns(fields).withColumn("reason", reason).drop("body")


def parse_html_pages(captures: DataFrame) -> DataFrame:
    """Replace ``html`` with the vacancy columns and ``reason``. An empty skill list is accepted."""
    return parse_spread_pages(ensure_parallelism(captures))


def parse_spread_pages(captures: DataFrame) -> DataFrame:
    """Parse like ``parse_html_pages``, for captures already partitioned across all cores."""
    parsed = captures.select(
        *(column for column in captures.columns if column != "html"),
        is_blank("html").alias("blank"),
        evaluate_once(extract_elements(content_if_ok("html"), **PAGE_ELEMENTS)).alias(
            "page"
        ),
    )
    fields = {
        name: plain_spaces(get(f"page.{name}", 0)) for name in VACANCY_COLUMNS[:3]
    }
    skills = transform("page.skills", plain_spaces)
    fields["key_skills"] = when(size("page.skill_list") > 0, skills)
    validated = parsed.withColumns(fields).withColumn(
        "reason", _rejection_reason(col("blank"))
    )
    return validated.drop("blank", "page")


def parse_both_sources(api_details: DataFrame, html_pages: DataFrame) -> DataFrame:
    """Parse and union the API and HTML captures, tagging each row with its ``source``."""
    html = parse_html_pages(html_pages).withColumn("source", lit("html"))
    api = parse_api_details(api_details).withColumn("source", lit("api"))
    return html.union(api.select(*html.columns))


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed captures that yield a vacancy.

    The status is checked separately to allow predicate pushdown to the scan.
    """
    return parsed.filter(is_ok() & col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected captures from both sources, projected to the reject table's columns."""
    return parsed.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def vacancies_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company, position, description and skills for each complete API detail with skills."""
    details = parse_api_details(read_table(spark, data_dir, "api_vacancy_details"))
    return deduplicate_captures(
        accepted(details).select("capture_id", "url", *VACANCY_COLUMNS)
    )


def vacancies_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company, position, description and skills for each complete vacancy page."""
    pages = parse_html_pages(read_table(spark, data_dir, "html_vacancy_pages"))
    return deduplicate_captures(
        accepted(pages).select("capture_id", "url", *VACANCY_COLUMNS)
    )


def capture_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine every vacancy response that fails validation, with its rejection reason."""
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed = parse_both_sources(
        read_table(spark, data_dir, "api_vacancy_details"),
        read_table(spark, data_dir, "html_vacancy_pages"),
    )
    warehouse.append(REJECT_TABLE, rejected(parsed).distinct())
    rejects = warehouse.read(REJECT_TABLE)
    report_counts(rejects, ["source", "reason"], "rejected captures")
    return rejects


def _rejection_reason(is_malformed: Column) -> Column:
    return (
        when(~is_ok(), "bad_status")
        .when(is_malformed, "bad_body")
        .when(col("company_name").isNull(), "no_company")
        .when(col("position").isNull(), "no_position")
        .when(col("job_description").isNull(), "no_description")
        .when(col("key_skills").isNull(), "no_skill_list")
    )
