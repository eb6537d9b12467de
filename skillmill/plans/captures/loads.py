"""Load whole API result pages: the first page of each search, or all-or-nothing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)

from skillmill.errors import InvalidLinkError, NoLinksError
from skillmill.plans.captures.following import resolve_api_links, report_skipped_links
from skillmill.plans.captures.searches import (
    extract_api_links,
    latest_result_pages,
    usable_api_searches,
)
from skillmill.runtime import materialize, materialize_with_count
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import ALL_SEARCHES, SearchFilter, deduplicate_captures
from skillmill.sources.tables import VACANCY_FIELDS, read_table

STRICT_TABLE = "vacancies_strict"
VACANCY_TABLE = "vacancies"

# A vacancy comes from a search (run_id, item_no, url) or from a legacy table (row_id).
VACANCY_TABLE_FIELDS = (
    f"run_id bigint, item_no int, url string, {VACANCY_FIELDS}, row_id bigint"
)


def load_first_page_vacancies(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    search: SearchFilter = ALL_SEARCHES,
) -> DataFrame:
    """Append every vacancy with skills on the first result page of a search to table vacancies.

    Raises NoLinksError if no search has a link on its first page. The append runs last as a single
    commit, so a failed load adds no rows.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    searches = search.select(read_table(spark, data_dir, "api_search_pages"))

    def list_links() -> DataFrame:
        first_pages = latest_result_pages(searches.filter(col("page") == 0))
        links, link_count = materialize_with_count(
            extract_api_links(first_pages, "run_id")
        )
        if not link_count:
            raise NoLinksError(
                f"no search captured in {data_dir} lists a link on its first page"
            )
        return links

    links, details = resolve_api_links(spark, data_dir, list_links)
    validated_links = materialize(details.judge(links))
    report_skipped_links(warehouse, VACANCY_TABLE, validated_links)
    warehouse.create(VACANCY_TABLE, VACANCY_TABLE_FIELDS)
    warehouse.append(VACANCY_TABLE, details.vacancies(validated_links))
    return warehouse.read(VACANCY_TABLE).drop("row_id")


def strict_api_batches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fail: bool = False,
) -> DataFrame:
    """Load each result page only if all its details are complete; return a summary row per page.

    A vacancy without skills is skipped but does not abort its batch. With ``fail``, the first
    invalid link raises InvalidLinkError before anything is written.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    searches = usable_api_searches(read_table(spark, data_dir, "api_search_pages"))
    batches = materialize(deduplicate_captures(searches.select("capture_id", "urls")))
    raw_links, details = resolve_api_links(
        spark, data_dir, lambda: extract_api_links(batches, "capture_id")
    )

    links = materialize(
        details.judge(raw_links)
        .withColumn("bad", coalesce(col("reason") != "empty_skills", lit(False)))
        .withColumn("aborted", bool_or("bad").over(Window.partitionBy("capture_id")))
        .withColumn("reason", coalesce("reason", when(col("aborted"), "batch_aborted")))
    )
    if fail and (
        invalid_link := links.filter("bad").orderBy("capture_id", "item_no").first()
    ):
        raise InvalidLinkError(
            f"link {invalid_link.url} of search capture {invalid_link.capture_id}: {invalid_link.reason}"
        )
    validated_links = links.drop("bad", "aborted")
    report_skipped_links(warehouse, STRICT_TABLE, validated_links)
    warehouse.append(STRICT_TABLE, details.vacancies(validated_links))

    batch_stats = links.groupBy("capture_id").agg(
        count("*").alias("links"),
        count_if("bad").alias("bad_links"),
        min_by("url", when(col("bad"), col("item_no"))).alias("first_bad_url"),
        when(bool_or("bad"), "aborted").otherwise("loaded").alias("outcome"),
        count_if(col("reason").isNull()).alias("vacancies"),
    )
    summary = batches.select("capture_id").join(batch_stats, "capture_id", "left")
    return summary.fillna(
        {"links": 0, "bad_links": 0, "outcome": "no_links", "vacancies": 0}
    )
