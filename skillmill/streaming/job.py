"""Shared streaming job logic: query startup, checkpoint recovery and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.tables import stream_table

# State never expires, so keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming query over input tables that stores its checkpoint and results in a warehouse.

    Restarting the job with the same warehouse resumes from the checkpoint.
    """

    name: ClassVar[str]
    inputs: ClassVar[Sequence[str]]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def source(self, data_dir: str, table: str) -> DataFrame:
        """Read one of the ``inputs`` tables as a stream."""
        return stream_table(self.spark, data_dir, table)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query's writer from one stream per table in ``inputs``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, data_dir: str, every: str | None = None) -> StreamingQuery:
        """Poll ``data_dir`` at interval ``every``; if omitted, process available files and stop."""
        writer = self.writer(*(self.source(data_dir, table) for table in self.inputs))
        writer = writer.option(
            "checkpointLocation", self.warehouse.path("progress", self.name)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _apply_default_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process the available files in ``data_dir``, stop, and return the result."""
        self.start(data_dir).awaitTermination()
        return self.result()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key, no matter how late its duplicates arrive.

    Spark shuffles all rows for a key to the task that holds its state. Deduplicating each Arrow
    batch before the shuffle keeps a hot key from overloading that task. If the keys cannot be
    skewed, plain ``dropDuplicates`` is enough.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session; a query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
