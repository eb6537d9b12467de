"""Queue links from search results for the fetcher and track their fetch latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from skillmill.functions.dates import SECONDS_PER_DAY, seconds_between, utc_day
from skillmill.operators.joins import LookupTable
from skillmill.operators.ordering import RunningAggregate, with_running_aggregates
from skillmill.plans.captures.searches import extract_api_links, usable_api_searches
from skillmill.runtime import materialize, run_concurrently
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import CAPTURE_ORDER, is_ok
from skillmill.streaming.job import StreamingJob, deduplicate_stream

_LINK_COLUMNS = ["capture_id", "item_no", "url", "fetched_at"]


class NewLinks(StreamingJob):
    """Append each vacancy link to a queue folder once, when a search first returns it."""

    name = "new_links"
    inputs = ("api_search_pages",)

    FIELDS = "url string, capture_id bigint, listed_at timestamp"

    @property
    def queue(self) -> str:
        """Path of the append-only folder that the fetcher reads."""
        return self.warehouse.path("link_queue")

    def writer(self, searches: DataFrame) -> DataStreamWriter:
        links = extract_api_links(usable_api_searches(searches), *CAPTURE_ORDER)
        listings = links.select(
            "url", "capture_id", col("fetched_at").alias("listed_at")
        )
        new_links = deduplicate_stream(listings, ["url"])
        return new_links.writeStream.format("parquet").option("path", self.queue)

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.FIELDS).parquet(self.queue)


def join_next_fetch(
    links: DataFrame, fetches: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Forward as-of join each link to the first ``fetch`` of its URL within ``tolerance_seconds``.

    An equi-join would pair every listing of a promoted vacancy with every fetch of it. Instead,
    both sides are unioned into one timeline per URL, and each link takes the earliest fetch at or
    after its own timestamp.
    """
    timeline = links.withColumn("is_fetch", lit(False)).unionByName(
        fetches.withColumn("is_fetch", lit(True)), allowMissingColumns=True
    )
    next_fetch = RunningAggregate(
        F.min, when(col("is_fetch"), struct(*CAPTURE_ORDER)), later=True
    )
    order_by = ["fetched_at", "is_fetch", "capture_id"]
    with_next_fetch = with_running_aggregates(
        timeline, ["url"], order_by, fetch=next_fetch
    )
    within_tolerance = (
        seconds_between("fetched_at", "fetch.fetched_at") <= tolerance_seconds
    )
    fetch = when(within_tolerance, col("fetch")).alias("fetch")
    return with_next_fetch.filter(~col("is_fetch")).select(*links.columns, fetch)


class LinkFetches(StreamingJob):
    """Match every listed link to its first successful fetch within a day, if any.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both sides
    are stored, and each micro-batch rejoins only the affected URLs and days.
    """

    name = "link_fetches"
    inputs = ("api_search_pages", "api_vacancy_details")

    FETCH_FIELDS = "capture_id bigint, url string, fetched_at timestamp"
    LINK_FIELDS = f"{FETCH_FIELDS}, item_no int, fetch struct<fetched_at: timestamp, capture_id: bigint>"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._fetches = MergeTable(
            warehouse, "fetches", self.FETCH_FIELDS, DataFrame.distinct
        )
        self._links = MergeTable(
            warehouse,
            self.name,
            self.LINK_FIELDS,
            lambda df: df.groupBy(*_LINK_COLUMNS).agg(F.min("fetch").alias("fetch")),
        )

    def writer(self, searches: DataFrame, details: DataFrame) -> DataStreamWriter:
        links = extract_api_links(usable_api_searches(searches), *CAPTURE_ORDER)
        fetches = details.filter(is_ok()).select("url", *CAPTURE_ORDER)
        events = links.unionByName(fetches, allowMissingColumns=True)
        return events.writeStream.foreachBatch(self._pair_up)

    def result(self) -> DataFrame:
        return self._links.read().select(
            "capture_id",
            "item_no",
            "url",
            col("fetched_at").alias("listed_at"),
            col("fetch.capture_id").alias("detail_capture_id"),
            floor(seconds_between("fetched_at", "fetch.fetched_at")).alias(
                "delay_seconds"
            ),
        )

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Stored links keep their earliest fetch, so only need new fetches."""
        batch_df = materialize(batch_df.distinct())
        links = new_links = batch_df.filter(col("item_no").isNotNull())
        fetches = new_fetches = batch_df.filter(col("item_no").isNull()).drop("item_no")
        if batch_id > 0:
            affected_links = _filter_by_url_and_days(
                self._links.versions().drop("fetch"), new_fetches, days=(-1, 0)
            )
            links = links.unionByName(affected_links)
            fetches = fetches.unionByName(
                _filter_by_url_and_days(
                    self._fetches.versions(), new_links, days=(0, 1)
                )
            )
        run_concurrently(
            self.spark,
            lambda: self._links.merge(
                join_next_fetch(links, fetches, SECONDS_PER_DAY), batch_id
            ),
            lambda: self._fetches.merge(new_fetches, batch_id),
        )


def _filter_by_url_and_days(
    stored: DataFrame, incoming: DataFrame, days: tuple[int, int]
) -> DataFrame:
    """Return stored rows matching an incoming row's URL and its date offset by either of ``days``.

    The earliest of those dates is a lower bound on the scan, so older files are skipped.
    """
    candidate_days = array(
        *(date_add(utc_day("fetched_at"), offset) for offset in days)
    )
    join_keys = incoming.select("url", explode(candidate_days).alias("day")).distinct()
    join_keys = LookupTable(join_keys, ["url", "day"])
    first_day = join_keys.table.agg(F.min(unix_date("day"))).first()[0] or 0
    cutoff = timestamp_seconds(lit(first_day * SECONDS_PER_DAY))
    pruned = stored.filter(col("fetched_at") >= cutoff).withColumn(
        "day", utc_day("fetched_at")
    )
    return join_keys.join(pruned, "left_semi").drop("day")


def stream_new_links(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fetcher's deduplicated link queue from the searches captured so far."""
    return NewLinks(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)


def stream_link_fetches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join listed links to fetched details to show which were fetched within a day."""
    return LinkFetches(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)
