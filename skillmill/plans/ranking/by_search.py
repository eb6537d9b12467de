"""Collect vacancies for selected searches from the API and HTML, and rank skills per source."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.operators.mentions import count_mentions, rank_skills
from skillmill.plans.captures.collector import (
    VACANCIES_PER_RUN,
    CollectionResult,
    collect_from_api,
    collect_from_pages,
)
from skillmill.plans.employers.matching import (
    trade_companies,
    filter_vacancies_by_employer,
)
from skillmill.runtime import materialize, run_concurrently
from skillmill.sinks.ranking_json import RANKING_FILE, write_ranking_json
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import ALL_SEARCHES, COUNTRYWIDE_AREA_ID, SearchFilter

DEFAULT_SEARCH = SearchFilter("thrilend developer", COUNTRYWIDE_AREA_ID)


def rank_collected_skills(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    search: SearchFilter = ALL_SEARCHES,
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Collect vacancies from the API and HTML pages, and rank the industry's skills per source.

    ``search`` filters by text and area; an omitted filter matches everything. Vacancies from
    earlier loads are excluded. Each source's ranking overwrites its own JSON file.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    companies = materialize(trade_companies(spark, data_dir, prefix).select("name"))

    def rank_source(
        source: str,
        collect: Callable[..., CollectionResult],
        run_col: str,
        *order_cols: str,
    ) -> DataFrame:
        collected = collect(
            spark, data_dir, warehouse, VACANCIES_PER_RUN, search
        ).vacancies
        position_in_run = row_number().over(
            Window.partitionBy(run_col).orderBy(*order_cols)
        )
        sort_key = (
            col(run_col).cast("decimal(19)") * VACANCIES_PER_RUN + position_in_run
        )
        vacancies = collected.select(
            sort_key.alias("place"), "company_name", "key_skills"
        )
        ranking = rank_skills(
            count_mentions(
                filter_vacancies_by_employer(vacancies, companies), order="place"
            )
        )
        write_ranking_json(
            ranking, warehouse.path(f"{source}_{RANKING_FILE}"), order=()
        )
        return ranking.select(lit(source).alias("source"), "*")

    api_ranking, html_ranking = run_concurrently(
        spark,
        partial(rank_source, "api", collect_from_api, "run_id", "page", "item_no"),
        partial(
            rank_source, "html", collect_from_pages, "search_capture_id", "link_no"
        ),
    )
    return api_ranking.union(html_ranking)


def rank_skills_for_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    search: SearchFilter = DEFAULT_SEARCH,
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Run collection and ranking for one search, by default the countrywide developer search."""
    return rank_collected_skills(spark, data_dir, warehouse, search, prefix)
