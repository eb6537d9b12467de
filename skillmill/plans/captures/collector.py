"""Collect up to a fixed number of vacancies per search, from HTML pages or the API."""

from __future__ import annotations

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from skillmill.operators.joins import lookup_join
from skillmill.operators.ordering import top_per_group
from skillmill.plans.captures.following import (
    LatestCaptures,
    resolve_api_links,
    resolve_html_links,
    report_skipped_links,
)
from skillmill.plans.captures.searches import (
    extract_api_links,
    extract_html_links,
    latest_result_pages,
    parse_html_searches,
)
from skillmill.runtime import held_in_place, materialize, run_concurrently
from skillmill.sinks.reports import report_findings
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import ALL_SEARCHES, SearchFilter
from skillmill.sources.tables import VACANCY_FIELDS, read_table

log = logging.getLogger(__name__)

HTML_TABLE = "vacancies_pars"
API_TABLE = "vacancies_api"
SOURCE_TABLES = {"api": API_TABLE, "html": HTML_TABLE}

# A vacancy comes from either a search result link or a saved file.
TABLE_FIELDS = {
    table: f"{link_fields}, url string, {VACANCY_FIELDS}, file_name string"
    for table, link_fields in [
        (API_TABLE, "run_id bigint, page int, item_no int"),
        (HTML_TABLE, "search_capture_id bigint, link_no int"),
    ]
}

# Target vacancies per search, and the factor by which the API collector overfetches to offset rejects.
VACANCIES_PER_RUN = 100
OVERFETCH_FACTOR = 1.4

RUN_FIELDS = "table_name string, run_id bigint, vacancies bigint, fell_short boolean"


class CollectionResult(NamedTuple):
    """Output of one collector: a summary of each run and the appended vacancies."""

    runs: DataFrame
    vacancies: DataFrame


def mark_links_over_limit(validated_links: DataFrame, limit: int) -> DataFrame:
    """Mark the accepted links of a search page beyond the first ``limit`` as 'over_limit'."""
    page_window = Window.partitionBy("search_capture_id").orderBy("link_no")
    is_over_limit = count_if(col("reason").isNull()).over(page_window) > limit
    return validated_links.withColumn(
        "reason", coalesce("reason", when(is_over_limit, "over_limit"))
    )


def select_paginated_candidates(
    validated_links: DataFrame, limit: int, overfetch_factor: float = OVERFETCH_FACTOR
) -> DataFrame:
    """Select the links that each run attempts while paginating through its results.

    A run that has collected k vacancies so far attempts only the first
    ``limit * overfetch_factor - k`` links of a page, and stops once it has ``limit``. The links are
    shuffled once, by page; k is computed per page and joined back. The result is materialized.
    """
    max_links = int(limit * overfetch_factor)
    page_window = Window.partitionBy("run_id", "page").orderBy("item_no")
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    running_counts = {
        "links_before": count("*").over(preceding_window),
        "accepted_before": count_if(col("reason").isNull()).over(preceding_window),
    }
    prior_steps = F.filter("progress", lambda step: step["page"] < col("page"))
    collected_count = zeroifnull("kept")
    is_within_limits = (col("links_before") < max_links - collected_count) & (
        col("accepted_before") < limit - collected_count
    )

    with held_in_place(
        validated_links.withColumns(running_counts).filter(
            col("links_before") < max_links
        )
    ) as links:
        pages = links.select("run_id", "page").distinct()
        page_progress = lookup_join(
            pages, _compute_run_progress(links, limit, max_links), "run_id", "left"
        )
        prior_counts = page_progress.select(
            "run_id", "page", array_max(prior_steps["kept"]).alias("kept")
        )
        candidates = links.join(prior_counts, ["run_id", "page"], "left").filter(
            is_within_limits
        )
        return materialize(candidates.select(*validated_links.columns))


def _compute_run_progress(links: DataFrame, limit: int, max_links: int) -> DataFrame:
    """Return, per run, the pages that add vacancies and the cumulative count after each.

    Each page depends on the preceding ones, so a run's pages are folded in order. The number of
    pages to fold is bounded regardless of run length: whether a page contributes depends on the
    offset of its first accepted link, and the offset cutoff never increases. Among pages with the
    same first offset, the contributing ones therefore come first, and there are at most ``limit``.
    """

    def accumulate_page(progress: Column, page: Column) -> Column:
        count_before = zeroifnull(array_max(progress["kept"]))
        eligible_offsets = F.filter(
            page["places"], lambda offset: offset < max_links - count_before
        )
        count_after = least(count_before + size(eligible_offsets), lit(limit))
        step = struct(page["page"].alias("page"), count_after.alias("kept"))
        return when(
            count_after > count_before, concat(progress, array(step))
        ).otherwise(progress)

    pages = (
        links.filter(col("reason").isNull())
        .groupBy("run_id", "page")
        .agg(
            collect_list("links_before").alias("places"),
            F.min("links_before").alias("first"),
        )
    )
    sorted_pages = sort_array(collect_list(struct("page", "places")))
    initial_progress = array().cast("array<struct<page: int, kept: int>>")
    return (
        top_per_group(pages, ["run_id", "first"], ["page"], limit)
        .groupBy("run_id")
        .agg(
            aggregate(sorted_pages, initial_progress, accumulate_page).alias("progress")
        )
    )


def collect_from_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    limit: int,
    search: SearchFilter,
) -> CollectionResult:
    """Collect vacancies from HTML captures, treating each captured search page as one run."""
    searches = search.select(read_table(spark, data_dir, "html_search_pages"))
    run_key = col("capture_id").alias("search_capture_id")
    links, pages = resolve_html_links(
        spark,
        data_dir,
        lambda: extract_html_links(materialize(parse_html_searches(searches))),
    )
    validated_links = materialize(
        mark_links_over_limit(
            pages.judge(links.select(run_key, "link_no", "url")), limit
        )
    )
    return _store_runs(
        searches.select(run_key), validated_links, pages, warehouse, HTML_TABLE, limit
    )


def collect_from_api(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    limit: int,
    search: SearchFilter,
) -> CollectionResult:
    """Collect vacancies from API captures, treating each paginated search as one run."""
    searches = search.select(read_table(spark, data_dir, "api_search_pages"))
    links, details = resolve_api_links(
        spark,
        data_dir,
        lambda: extract_api_links(
            materialize(latest_result_pages(searches)), "run_id", "page"
        ),
    )
    validated_links = select_paginated_candidates(details.judge(links), limit)
    return _store_runs(
        searches.select("run_id"), validated_links, details, warehouse, API_TABLE, limit
    )


def _store_runs(
    runs: DataFrame,
    validated_links: DataFrame,
    captures: LatestCaptures,
    warehouse: Warehouse,
    table: str,
    limit: int,
) -> CollectionResult:
    """Report skipped links and runs below ``limit``, then append the vacancies to ``table``.

    The append runs last as a single commit, so a failed collector adds no rows to ``table``.
    """
    (run_key,) = runs.columns
    summary = (
        validated_links.select(run_key, col("reason").isNull().alias("kept"))
        .unionByName(runs, allowMissingColumns=True)
        .groupBy(lit(table).alias("table_name"), col(run_key).alias("run_id"))
        .agg(count_if("kept").alias("vacancies"))
        .withColumn("fell_short", col("vacancies") < limit)
    )
    runs_below_limit = summary.filter("fell_short").select("run_id", "vacancies")
    shortfall_message = f"runs gave under {limit} vacancies"
    run_concurrently(
        warehouse.spark,
        lambda: report_skipped_links(warehouse, table, validated_links),
        lambda: report_findings(
            warehouse, f"{table}_short_runs", runs_below_limit, shortfall_message
        ),
    )
    vacancies = captures.vacancies(validated_links)
    warehouse.create(table, TABLE_FIELDS[table])
    warehouse.append(table, vacancies)
    return CollectionResult(summary, vacancies)


def collect_vacancies_html(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: int = VACANCIES_PER_RUN,
    search: SearchFilter = ALL_SEARCHES,
) -> DataFrame:
    """Append the first ``limit`` vacancies of each captured search page to table vacancies_pars."""
    warehouse = warehouse or Warehouse.scratch(spark)
    collect_from_pages(spark, data_dir, warehouse, limit, search)
    return warehouse.read(HTML_TABLE).drop("file_name")


def collect_vacancies_api(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    limit: int = VACANCIES_PER_RUN,
    search: SearchFilter = ALL_SEARCHES,
) -> DataFrame:
    """Append up to ``limit`` vacancies with skills from each API search to table vacancies_api."""
    warehouse = warehouse or Warehouse.scratch(spark)
    collect_from_api(spark, data_dir, warehouse, limit, search)
    return warehouse.read(API_TABLE).drop("file_name")


_COLLECTORS_BY_MODE = {
    "both": (collect_from_pages, collect_from_api),
    "html": (collect_from_pages,),
    "api": (collect_from_api,),
}


def collect_vacancies_by_mode(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    mode: str = "both",
    limit: int = VACANCIES_PER_RUN,
    search: SearchFilter = ALL_SEARCHES,
) -> DataFrame:
    """Collect vacancies in 'html', 'api' or 'both' mode and return a summary of each run.

    Mode 'drop' drops both tables. Any other mode logs a warning and changes nothing.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if mode in _COLLECTORS_BY_MODE:
        args = spark, data_dir, warehouse, limit, search
        results = run_concurrently(
            spark,
            *(partial(collector, *args) for collector in _COLLECTORS_BY_MODE[mode]),
        )
        return reduce(DataFrame.unionByName, (result.runs for result in results))
    if mode == "drop":
        warehouse.drop(HTML_TABLE, API_TABLE)
    else:
        log.warning("unknown mode %r; nothing was changed", mode)
    return spark.createDataFrame([], RUN_FIELDS)
