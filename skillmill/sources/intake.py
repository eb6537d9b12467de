"""Incremental ingestion: read only the files that a recurring job has not processed yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from skillmill.runtime import materialize_with_metrics
from skillmill.sinks.warehouse import Warehouse

_FILE_FIELDS = "file_path string, file_size bigint, file_modification_time timestamp"


def ingest_new_files(
    warehouse: Warehouse,
    job_name: str,
    path: str,
    df: DataFrame,
    merge: Callable[[DataFrame], None],
) -> None:
    """Call ``merge`` with the rows of ``df`` from files added or modified since the job last ran.

    ``df`` must be read from ``path``. Unchanged files are not opened. Files are marked as consumed
    only after ``merge`` returns, so an interrupted run is replayed and ``merge`` must be idempotent.
    """
    table_name = f"{job_name}_consumed_files"
    warehouse.create(table_name, _FILE_FIELDS)
    consumed = warehouse.read(table_name)
    listing = warehouse.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    current_files = listing.select(*(f"_metadata.{name}" for name in consumed.columns))
    flagged = current_files.join(
        consumed.withColumn("old", lit(True)), consumed.columns, "left"
    )
    files, metrics = materialize_with_metrics(flagged, all=count("*"), old=count("old"))
    if metrics["all"] == metrics["old"]:
        return
    new_files = files.filter("old IS NULL").drop("old")
    if metrics["old"]:
        # Safe to collect: the driver already holds the full listing. Literal paths prune the scan.
        new_paths = [row.file_path for row in new_files.collect()]
        df = df.filter(col("_metadata.file_path").isin(new_paths))
    merge(df)
    warehouse.append(table_name, new_files)
