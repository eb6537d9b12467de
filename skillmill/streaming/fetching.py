"""Monitor the fetcher's request outcomes and detect when the site blocks it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, window
from pyspark.sql.streaming import DataStreamWriter

from skillmill.functions.dates import seconds_between
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import BLOCKED_STATUSES, HTTP_NOT_FOUND, HTTP_OK
from skillmill.streaming.job import StreamingJob
from skillmill.streaming.updates import UpdateModeTable

EPISODE_GAP_SECONDS = 30 * 60


def deduplicate_responses(sources: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Label each stream with its source, union them and deduplicate by source and capture ID."""
    labelled = [
        stream.select(lit(source).alias("source"), "capture_id", "fetched_at", "status")
        for source, stream in sources
    ]
    return reduce(DataFrame.union, labelled).dropDuplicates(["source", "capture_id"])


class FetchHealth(StreamingJob):
    """Hourly counts of successful, blocked, not-found and failed responses per capture source."""

    name = "fetch_health"
    inputs = (
        "api_search_pages",
        "api_vacancy_details",
        "html_search_pages",
        "html_vacancy_pages",
    )

    FIELDS = (
        "source string, hour_start timestamp, "
        "captures bigint, ok bigint, blocked bigint, gone bigint, failed bigint"
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._hours = UpdateModeTable(
            warehouse, self.name, self.FIELDS, ["source", "hour_start"]
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        status = col("status")
        hourly_counts = (
            deduplicate_responses(zip(self.inputs, streams))
            .groupBy(
                "source", window("fetched_at", "1 hour")["start"].alias("hour_start")
            )
            .agg(
                count("*").alias("captures"),
                count_if(status == HTTP_OK).alias("ok"),
                count_if(status.isin(*BLOCKED_STATUSES)).alias("blocked"),
                count_if(status == HTTP_NOT_FOUND).alias("gone"),
                count_if(
                    status.isNull()
                    | ~status.isin(HTTP_OK, HTTP_NOT_FOUND, *BLOCKED_STATUSES)
                ).alias("failed"),
            )
        )
        return self._hours.writer(hourly_counts)

    def result(self) -> DataFrame:
        return self._hours.read()


class BlockEpisodes(StreamingJob):
    """Sessionize blocked vacancy requests into episodes separated by gaps of over 30 minutes.

    A session window would send each source to a single task. Instead, the stream aggregates into
    30-minute tumbling windows, which cannot contain such a gap, and merges them on read.
    """

    name = "block_episodes"
    inputs = ("api_vacancy_details", "html_vacancy_pages")

    FIELDS = "source string, slot timestamp, first timestamp, last timestamp, captures bigint"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._slots = UpdateModeTable(
            warehouse, self.name, self.FIELDS, ["source", "slot"]
        )

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        blocked = [
            stream.filter(col("status").isin(*BLOCKED_STATUSES)) for stream in streams
        ]
        window_start = window("fetched_at", f"{EPISODE_GAP_SECONDS} seconds")["start"]
        window_stats = (
            deduplicate_responses(zip(("api", "html"), blocked))
            .groupBy("source", window_start.alias("slot"))
            .agg(
                F.min("fetched_at").alias("first"),
                F.max("fetched_at").alias("last"),
                count("*").alias("captures"),
            )
        )
        return self._slots.writer(window_stats)

    def result(self) -> DataFrame:
        source_window = Window.partitionBy("source").orderBy("slot")
        gap_seconds = seconds_between(lag("last").over(source_window), "first")
        return (
            self._slots.read()
            .withColumn("after_gap", gap_seconds > EPISODE_GAP_SECONDS)
            .withColumn("episode", count_if("after_gap").over(source_window))
            .groupBy("source", "episode")
            .agg(
                F.min("first").alias("started_at"),
                F.max("last").alias("ended_at"),
                F.sum("captures").alias("captures"),
            )
            .drop("episode")
        )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count successful, blocked and failed responses per hour as captures arrive."""
    return FetchHealth(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)


def stream_block_episodes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect the episodes in which the site blocked vacancy fetching."""
    return BlockEpisodes(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)
