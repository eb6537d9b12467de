"""Incrementally maintain an industry's company table as registry deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.plans.registry.versions import (
    VERSION_FIELDS,
    current_versions,
    unpack_delivery_versions,
)
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.archives import stream_downloads
from skillmill.streaming.job import StreamingJob

QUARANTINE_TABLE = "quarantined_archives"

_DETAIL_COLUMNS = ["name", "full_name", "kpp", "okved"]


class IndustryCompanies(StreamingJob):
    """Track companies whose latest record has a primary activity code starting with ``prefix``.

    A record outside the industry deletes its company. A tombstone with the record's ordering
    columns is retained so that an older, late-arriving record cannot restore the company.
    """

    name = "trade_companies"
    inputs = ("registry_archives",)

    def __init__(self, warehouse: Warehouse, prefix: str = TELECOM_PREFIX):
        super().__init__(warehouse)
        self._prefix = prefix
        self._companies = MergeTable(
            warehouse, self.name, VERSION_FIELDS, current_versions
        )

    def source(self, data_dir: str, table: str) -> DataFrame:
        return stream_downloads(self.spark, data_dir, table)

    def writer(self, archives: DataFrame) -> DataStreamWriter:
        return archives.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        companies = self._companies.read().filter(col("okved").isNotNull())
        return companies.select("inn", *_DETAIL_COLUMNS, "archive_id")

    def _apply(self, archives: DataFrame, batch_id: int) -> None:
        versions, invalid_archives = unpack_delivery_versions(archives)
        self.warehouse.put_batch(QUARANTINE_TABLE, invalid_archives, batch_id)
        in_industry = col("okved").startswith(self._prefix)
        changes = versions.withColumns(
            {name: when(in_industry, col(name)) for name in _DETAIL_COLUMNS}
        )
        self._companies.merge(changes.filter(col("inn") != ""), batch_id)


def stream_registry_archives(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Stream registry deliveries into the table of companies currently in the industry."""
    return IndustryCompanies(warehouse or Warehouse.scratch(spark), prefix).catch_up(
        data_dir
    )
