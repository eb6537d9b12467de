"""A sink for streaming aggregations in update output mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from skillmill.operators.ordering import latest_per_key
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse


class UpdateModeTable:
    """A table holding the latest value for each group of a streaming aggregation.

    Each micro-batch upserts only the groups it changed, and writes are idempotent.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, keys: Sequence[str]
    ):
        self._table = MergeTable(
            warehouse,
            name,
            f"{schema}, batch_id bigint",
            lambda df: latest_per_key(df, keys, ["batch_id"]),
        )

    def writer(self, aggregation: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts ``aggregation`` into the table."""
        return aggregation.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return the current value of every group."""
        return self._table.read().drop("batch_id")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df.withColumn("batch_id", lit(batch_id)))
