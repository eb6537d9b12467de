"""Streaming jobs that ingest vacancy captures and track how long vacancies stay open."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from skillmill.errors import SchemaMismatchError
from skillmill.functions.skills import skills_to_text
from skillmill.operators.joins import lookup_join
from skillmill.plans.captures.collector import SOURCE_TABLES
from skillmill.plans.captures.vacancies import (
    REJECT_TABLE,
    VACANCY_COLUMNS,
    accepted,
    parse_both_sources,
    rejected,
)
from skillmill.runtime import materialize, run_concurrently
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import HTTP_NOT_FOUND, HTTP_OK, deduplicate_captures
from skillmill.streaming.job import StreamingJob
from skillmill.streaming.updates import UpdateModeTable


class VacancyCaptures(StreamingJob):
    """Deduplicate captures and write them to one table per source, plus a reject table.

    The tables are keyed by capture rather than by search run, so the job fails on startup if they
    were created by a batch load.
    """

    name = "vacancy_captures"
    inputs = ("api_vacancy_details", "html_vacancy_pages")

    def writer(self, details: DataFrame, pages: DataFrame) -> DataStreamWriter:
        for table in filter(
            self.warehouse.exists, [*SOURCE_TABLES.values(), REJECT_TABLE]
        ):
            if "batch_id" not in self.warehouse.read(table).columns:
                raise SchemaMismatchError(
                    f"a batch load made table {table}; stream to another warehouse"
                )
        parsed = parse_both_sources(details, pages).withColumn(
            "key_skills", skills_to_text()
        )
        deduplicated = parsed.drop("fetched_at").dropDuplicates(
            ["source", "capture_id"]
        )
        # Create the tables up front: empty input triggers no micro-batch, but readers still need them.
        for table, df in self._by_table(deduplicated).items():
            self.warehouse.create_for_batches(table, df.schema)
        return deduplicated.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        api, html = (
            self.warehouse.read(table).select(lit(source).alias("source"), "*")
            for source, table in SOURCE_TABLES.items()
        )
        return api.union(html).drop("batch_id")

    def _store(self, captures: DataFrame, batch_id: int) -> None:
        batches = self._by_table(materialize(captures))
        writes = (
            partial(self.warehouse.put_batch, *batch, batch_id)
            for batch in batches.items()
        )
        run_concurrently(self.spark, *writes)

    @staticmethod
    def _by_table(captures: DataFrame) -> dict[str, DataFrame]:
        batches = {REJECT_TABLE: rejected(captures)}
        for source, table in SOURCE_TABLES.items():
            vacancies = accepted(captures).filter(col("source") == source)
            batches[table] = vacancies.select("capture_id", "url", *VACANCY_COLUMNS)
        return batches


class VacancyLifetimes(StreamingJob):
    """Track when each vacancy was first and last seen open, and its first subsequent 404.

    A late-arriving successful capture can fall between two 404s, making the second one the closing
    time. The state therefore holds one aggregate row for a vacancy's successful captures and one
    row per 404 timestamp, rather than a list.
    """

    name = "vacancy_lifetimes"
    inputs = ("api_vacancy_details",)

    FIELDS = "url string, gone_at timestamp, sightings bigint, first_seen timestamp, last_seen timestamp"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._states = UpdateModeTable(
            warehouse, self.name, self.FIELDS, ["url", "gone_at"]
        )

    def writer(self, details: DataFrame) -> DataStreamWriter:
        status_events = details.filter(
            col("status").isin(HTTP_OK, HTTP_NOT_FOUND)
        ).drop("body")
        gone_at = when(col("status") == HTTP_NOT_FOUND, col("fetched_at")).alias(
            "gone_at"
        )
        states = (
            deduplicate_captures(status_events)
            .groupBy("url", gone_at)
            .agg(
                count("*").alias("sightings"),
                F.min("fetched_at").alias("first_seen"),
                F.max("fetched_at").alias("last_seen"),
            )
        )
        return self._states.writer(states)

    def result(self) -> DataFrame:
        states = self._states.read()
        open_periods = states.filter(col("gone_at").isNull()).drop("gone_at")
        not_found_events = states.filter(col("gone_at").isNotNull()).select(
            "url", "gone_at"
        )
        closures = (
            lookup_join(
                not_found_events, open_periods.select("url", "last_seen"), "url"
            )
            .filter("gone_at > last_seen")
            .groupBy("url")
            .agg(F.min("gone_at").alias("closed_at"))
        )
        return open_periods.join(closures, "url", "left")


def stream_vacancy_captures(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the captured API details and web pages into one table per source."""
    return VacancyCaptures(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)


def stream_vacancy_lifetimes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track when each vacancy was first and last seen open, and when it was found closed."""
    return VacancyLifetimes(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)
