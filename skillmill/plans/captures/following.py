"""Resolve search result links to their captured vacancies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, when

from skillmill.functions.skills import skills_to_text
from skillmill.operators.joins import (
    LookupTable,
    get_broadcast_threshold,
    apply_bloom_filter,
)
from skillmill.operators.ordering import join_latest, latest_per_key
from skillmill.plans.captures.vacancies import (
    VACANCY_COLUMNS,
    parse_api_details,
    parse_spread_pages,
)
from skillmill.runtime import (
    get_input_size_bytes,
    run_concurrently,
    ensure_parallelism,
    stash,
)
from skillmill.sinks.reports import append_findings
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import CAPTURE_ORDER
from skillmill.sources.tables import read_table


class LatestCaptures:
    """Lookup of the latest parsed capture for each URL, regardless of its status.

    Parsed captures are stored in a columnar format, and links are first validated against only the
    latest ``verdict`` values. The vacancy text columns, which make up most of the data, are read
    last and shuffled only once, for the join with the accepted links.
    """

    def __init__(self, parsed: DataFrame):
        validation_status = coalesce("reason", lit("accepted")).alias("verdict")
        serialized = parsed.withColumn("key_skills", skills_to_text())
        text_columns = (
            when(isnull("reason"), col(name)).alias(name) for name in VACANCY_COLUMNS
        )
        captures = serialized.select(
            "url", *CAPTURE_ORDER, validation_status, *text_columns
        )
        self._captures = LookupTable(captures, "url", stash)
        validation_results = self._captures.table.drop(*VACANCY_COLUMNS)
        self._latest = LookupTable(
            latest_per_key(validation_results, ["url"], CAPTURE_ORDER), "url", stash
        )

    def judge(self, links: DataFrame) -> DataFrame:
        """Validate links, adding a rejection ``reason`` that is null if the link has a vacancy."""
        reason = nullif(coalesce("verdict", lit("no_capture")), lit("accepted"))
        joined = self._latest.narrowed("verdict").join(links, "left")
        return joined.select(*links.columns, reason.alias("reason"))

    def vacancies(self, validated_links: DataFrame) -> DataFrame:
        """Join each accepted link (null ``reason``) to its vacancy."""
        accepted_links = validated_links.filter(col("reason").isNull()).drop("reason")
        # An accepted link's latest capture is accepted, so it is also the latest accepted one.
        is_accepted = col("verdict") == "accepted"
        accepted_captures = self._captures.table.filter(is_accepted).drop("verdict")
        is_small = self._captures.is_small
        if not is_small:
            accepted_captures = apply_bloom_filter(
                accepted_captures,
                self._latest.table.filter(is_accepted),
                ["capture_id"],
            )
        joined = join_latest(
            accepted_links, accepted_captures, ["url"], CAPTURE_ORDER, is_small
        )
        return joined.select(*accepted_links.columns, *VACANCY_COLUMNS)


def resolve_api_links(
    spark: SparkSession, data_dir: str, list_links: Callable[[], DataFrame]
) -> tuple[DataFrame, LatestCaptures]:
    """Return the links from ``list_links`` and the latest API detail for each ``url``."""
    captures = read_table(spark, data_dir, "api_vacancy_details")
    return _resolve_links(list_links, captures, parse_api_details)


def resolve_html_links(
    spark: SparkSession, data_dir: str, list_links: Callable[[], DataFrame]
) -> tuple[DataFrame, LatestCaptures]:
    """Return the links from ``list_links`` and the latest vacancy page for each ``url``."""
    captures = ensure_parallelism(read_table(spark, data_dir, "html_vacancy_pages"))
    return _resolve_links(list_links, captures, parse_spread_pages)


def _resolve_links(
    list_links: Callable[[], DataFrame],
    captures: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, LatestCaptures]:
    """List the links and parse the captures that pass a Bloom filter on the link URLs.

    For captures within the broadcast threshold, the filter is not worth waiting for, so all are
    parsed concurrently with link listing. Either way, each link resolves to the same capture.
    """
    spark = captures.sparkSession
    if get_input_size_bytes(captures) <= get_broadcast_threshold(spark):
        return tuple(
            run_concurrently(spark, list_links, lambda: LatestCaptures(parse(captures)))
        )
    links = list_links()
    return links, LatestCaptures(parse(apply_bloom_filter(captures, links, ["url"])))


def report_skipped_links(
    warehouse: Warehouse, table: str, validated_links: DataFrame
) -> None:
    """Append the links with a rejection ``reason`` to the ``<table>_skipped`` table."""
    skipped = validated_links.filter(col("reason").isNotNull())
    append_findings(warehouse, f"{table}_skipped", skipped, "links were skipped")
