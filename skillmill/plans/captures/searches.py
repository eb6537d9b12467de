"""Extract vacancy links from captured search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    posexplode,
    size,
    when,
)

from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.json_objects import parse_object
from skillmill.functions.markup import ElementSelector, extract_elements
from skillmill.functions.text import strip_query
from skillmill.operators.ordering import latest_per_key
from skillmill.runtime import materialize, ensure_parallelism
from skillmill.sinks.reports import report_findings
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import (
    CAPTURE_ORDER,
    content_if_ok,
    is_ok,
    deduplicate_captures,
)
from skillmill.sources.tables import read_table

SEARCH_FIELDS = "pages int, items array<struct<url: string>>"

# The search page renders its first results as anchors; the rest are in the embedded JSON state.
RESULT_ANCHORS = ElementSelector(
    css_class="serp-item__title", tag="a", attribute="href", every=True
)
EMBEDDED_STATE = ElementSelector(tag="template", element_id="HH-Lux-InitialState")
STATE_FIELDS = "vacancySearchResult struct<vacancies: array<struct<links: struct<desktop: string>>>>"


def parse_api_searches(captures: DataFrame) -> DataFrame:
    """Replace ``body`` with ``pages``, the item ``urls`` and, if it is unusable, a ``reason``."""
    parsed = ensure_parallelism(captures).withColumn(
        "body", evaluate_once(parse_object(content_if_ok("body"), SEARCH_FIELDS))
    )
    reason = (
        when(~is_ok(), "bad_status")
        .when(col("body").isNull(), "bad_body")
        .when(col("body.items").isNull(), "no_items")
    )
    fields = {
        "pages": col("body.pages"),
        "urls": col("body.items.url"),
        "reason": reason,
    }
    return parsed.withColumns(fields).drop("body")


def usable_api_searches(captures: DataFrame) -> DataFrame:
    """Return the parsed captures that contain an items array, even an empty one."""
    return parse_api_searches(captures.filter(is_ok())).filter(col("reason").isNull())


def latest_result_pages(captures: DataFrame) -> DataFrame:
    """Return the latest usable capture for each run and page."""
    pages = usable_api_searches(captures).select(
        "run_id", "page", *CAPTURE_ORDER, "pages", "urls"
    )
    return latest_per_key(pages, ["run_id", "page"], CAPTURE_ORDER)


def extract_api_links(searches: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode non-null links into ``keep_columns``, ``item_no`` and ``url`` (no query string)."""
    items = searches.select(*keep_columns, posexplode("urls").alias("item_no", "url"))
    return items.filter(col("url").isNotNull()).withColumn("url", strip_query("url"))


def api_search_links(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ordered vacancy links of each API search capture and report unusable captures."""
    captures = read_table(spark, data_dir, "api_search_pages")
    projected = captures.select("capture_id", "run_id", "page", "status", "body")
    searches = materialize(deduplicate_captures(parse_api_searches(projected)))
    report_findings(
        warehouse or Warehouse.scratch(spark),
        "unusable_api_searches",
        searches.filter(col("reason").isNotNull()).drop("pages", "urls"),
        "API search captures are not usable",
    )
    links = extract_api_links(searches, "capture_id", "run_id", "page", "pages")
    return links.select("capture_id", "item_no", "run_id", "page", "url", "pages")


def parse_html_searches(captures: DataFrame) -> DataFrame:
    """Parse each distinct capture's anchor and state links, with a ``reason`` if incomplete."""
    elements = extract_elements(
        content_if_ok("html"), anchors=RESULT_ANCHORS, state=EMBEDDED_STATE
    )
    state = parse_object(get("picked.state", 0), STATE_FIELDS)
    pages = (
        ensure_parallelism(captures.select("capture_id", "status", "html"))
        .withColumn("picked", evaluate_once(elements))
        .withColumn("listed", evaluate_once(state["vacancySearchResult"]["vacancies"]))
    )
    reason = when(~is_ok(), "bad_status").when(col("listed").isNull(), "no_state")
    parsed = pages.select(
        "capture_id",
        "status",
        col("picked.anchors").alias("anchors"),
        array_compact("listed.links.desktop").alias("state_links"),
        reason.alias("reason"),
    )
    return deduplicate_captures(parsed)


def extract_html_links(searches: DataFrame) -> DataFrame:
    """Return each page's anchor links without query strings, then its state links unchanged."""
    all_urls = concat("anchors", coalesce("state_links", array()))
    links = searches.select(
        "capture_id",
        size("anchors").alias("anchors"),
        posexplode(all_urls).alias("link_no", "url"),
    )
    is_anchor = col("link_no") < col("anchors")
    return links.select(
        "capture_id",
        "link_no",
        when(is_anchor, "anchor").otherwise("state").alias("origin"),
        when(is_anchor, strip_query("url")).otherwise(col("url")).alias("url"),
    )


def html_search_links(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the ordered vacancy links of each captured search page and report invalid captures."""
    searches = materialize(
        parse_html_searches(read_table(spark, data_dir, "html_search_pages"))
    )
    report_findings(
        warehouse or Warehouse.scratch(spark),
        "unusable_html_searches",
        searches.filter(col("reason").isNotNull()).select(
            "capture_id", "status", "reason"
        ),
        "search pages have a bad status or no readable state",
    )
    return extract_html_links(searches)
