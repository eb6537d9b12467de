"""Data quality audits for the fetcher: missing data, duplicates and HTML/API reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from skillmill.functions.markup import markup_to_text
from skillmill.functions.text import last_path_segment, plain_spaces
from skillmill.operators.joins import lookup_join
from skillmill.operators.ordering import latest_per_key
from skillmill.plans.captures.searches import (
    extract_api_links,
    latest_result_pages,
    usable_api_searches,
)
from skillmill.plans.captures.vacancies import (
    accepted,
    parse_api_details,
    parse_html_pages,
)
from skillmill.runtime import materialize, ensure_parallelism
from skillmill.sources.captures import (
    CAPTURE_ORDER,
    COUNTRYWIDE_AREA_ID,
    is_ok,
    deduplicate_captures,
)
from skillmill.sources.tables import read_table

_COMPARED_COLUMNS = {
    "same_company": "company_name",
    "same_position": "position",
    "same_description": "job_description",
    "same_skills": "key_skills",
}


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search result links that were never fetched successfully and need a retry."""
    searches = deduplicate_captures(
        usable_api_searches(read_table(spark, data_dir, "api_search_pages"))
    )
    listed_links = (
        extract_api_links(searches, "fetched_at")
        .groupBy("url")
        .agg(
            count("*").alias("times_listed"),
            F.min("fetched_at").alias("first_listed_at"),
        )
    )
    fetch_attempts = (
        read_table(spark, data_dir, "api_vacancy_details")
        .drop("body")
        .distinct()
        .groupBy("url")
        .agg(
            count("*").alias("attempts"),
            max_by("status", struct(*CAPTURE_ORDER)).alias("last_status"),
            bool_or(is_ok()).alias("fetched"),
        )
    )
    links = listed_links.join(fetch_attempts, "url", "left").fillna(
        {"attempts": 0, "fetched": False}
    )
    return links.filter(~col("fetched")).drop("fetched")


def search_paging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured, expected and missing pages, and total and distinct links, per search run."""
    captures = read_table(spark, data_dir, "api_search_pages")
    latest_pages = materialize(latest_result_pages(captures))
    expected_counts = latest_pages.groupBy("run_id").agg(
        F.max("pages").alias("expected_pages")
    )
    expected = col("expected_pages")
    missing = greatest(expected, lit(0)) - count_if(
        col("page").between(0, expected - 1)
    )
    page_counts = (
        lookup_join(latest_pages.select("run_id", "page"), expected_counts, "run_id")
        .groupBy("run_id", "expected_pages")
        .agg(
            count("*").alias("captured_pages"),
            when(expected.isNotNull(), missing).alias("missing_pages"),
        )
        .select("run_id", "captured_pages", "expected_pages", "missing_pages")
    )
    link_counts = (
        extract_api_links(latest_pages, "run_id")
        .groupBy("run_id")
        .agg(count("*").alias("links"), count_distinct("url").alias("distinct_links"))
    )
    runs = captures.select("run_id").distinct()
    audit = runs.join(page_counts, "run_id", "left").join(link_counts, "run_id", "left")
    return audit.fillna(0, ["captured_pages", "links", "distinct_links"])


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each API search's total links, distinct links and links found by no other search.

    The site blocks fetchers that send too many requests, so searches with few exclusive links
    should be dropped first.
    """
    search_keys = ["search_text", "area"]
    captures = usable_api_searches(read_table(spark, data_dir, "api_search_pages"))
    captures = deduplicate_captures(captures.fillna({"area": COUNTRYWIDE_AREA_ID}))
    link_counts = materialize(
        extract_api_links(captures, *search_keys).groupBy(*search_keys, "url").count()
    )
    totals = link_counts.groupBy(*search_keys).agg(
        F.sum("count").alias("links"), count("*").alias("distinct_links")
    )
    exclusive_counts = (
        link_counts.groupBy("url")
        .agg(count("*").alias("searches"), first(struct(*search_keys)).alias("search"))
        .filter("searches = 1")
        .groupBy("search.search_text", "search.area")
        .agg(count("*").alias("own_links"))
    )
    return totals.join(exclusive_counts, search_keys, "left").fillna({"own_links": 0})


def html_api_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vacancy's latest HTML page with its latest API response, field by field."""
    details = parse_api_details(
        ensure_parallelism(read_table(spark, data_dir, "api_vacancy_details"))
    )
    normalized_cols = {
        "company_name": plain_spaces("company_name"),
        "position": plain_spaces("position"),
        "job_description": plain_spaces(markup_to_text("job_description")),
        "key_skills": transform("key_skills", plain_spaces),
    }
    pages = parse_html_pages(read_table(spark, data_dir, "html_vacancy_pages"))
    joined = _get_latest_field_hashes(
        accepted(details).withColumns(normalized_cols), "api"
    ).join(_get_latest_field_hashes(accepted(pages), "html"), "vacancy_number", "full")
    api, html = col("api"), col("html")
    return joined.select(
        "vacancy_number",
        when(html.isNull(), "api")
        .when(api.isNull(), "html")
        .otherwise("both")
        .alias("found_in"),
        *(
            (api[field] == html[field]).alias(flag_col)
            for flag_col, field in _COMPARED_COLUMNS.items()
        ),
    )


def _get_latest_field_hashes(vacancies: DataFrame, source_name: str) -> DataFrame:
    """Return SHA-256 hashes of the compared fields from each vacancy's latest capture.

    Fields are hashed before deduplication to avoid shuffling the full text.
    """
    field_hashes = [
        unhex(sha2(to_json(array(f)), 256)).alias(f) for f in _COMPARED_COLUMNS.values()
    ]
    captures = vacancies.select(
        last_path_segment("url").alias("vacancy_number"),
        *CAPTURE_ORDER,
        struct(*field_hashes).alias(source_name),
    )
    return latest_per_key(captures, ["vacancy_number"], CAPTURE_ORDER).drop(
        *CAPTURE_ORDER
    )
