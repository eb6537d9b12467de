"""Read a folder containing many small files, one row per file.

Spark's built-in file reader keeps the full listing on the driver, starts a task for every few
dozen files and skips empty files. This reader builds the listing as a DataFrame on the executors
and reads thousands of files per task.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_replace,
    timestamp_millis,
    udf,
)

from skillmill.filesystem import resolve_filesystem, qualify_path
from skillmill.runtime import materialize_with_metrics, register_pickle_by_value, stash

register_pickle_by_value(__name__)

FILES_PER_TASK = 10_000

# File names that Spark's readers skip as marker files or incomplete writes.
_HIDDEN_FILE_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(_[^=]*|\..*|.*\._COPYING_)", re.DOTALL
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read non-hidden files in ``folder`` as ``path``, ``modified_at`` and ``content``.

    Paths have no URI scheme, and empty files have a null timestamp and content. Falls back to
    Spark's reader for glob patterns, single files and filesystems that PyArrow cannot access.
    """
    root_uri = qualify_path(spark, folder)
    if not _is_folder(root_uri):
        return _read_with_spark(spark, folder)
    files, file_count = _list_files(spark, root_uri)
    filesystem, root_path = resolve_filesystem(root_uri)

    # Disable Arrow: each batch would hold the full contents of thousands of files.
    @udf("modified_ms bigint, content binary", useArrow=False)
    def read_file(path: str) -> tuple[int, bytes] | None:
        with filesystem.open_input_stream(path, compression=None) as stream:
            content = stream.read()
        return (
            (filesystem.get_file_info(path).mtime_ns // 10**6, content)
            if content
            else None
        )

    repartitioned = files.repartition(
        _choose_partition_count(spark, file_count), "name"
    )
    with_content = repartitioned.withColumn("file", read_file(_full_path(root_path)))
    return with_content.select(
        _strip_scheme(_full_path(root_uri)),
        timestamp_millis("file.modified_ms").alias("modified_at"),
        "file.content",
    )


def _list_files(spark: SparkSession, root_uri: str) -> tuple[DataFrame, int]:
    """List files breadth-first, returning their relative paths (``name``) and the file count."""
    filesystem, root_path = resolve_filesystem(root_uri)

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            {"name": f"{parent}/{name}", "is_folder": is_folder}
            for batch in batches
            for parent in batch["name"].to_pylist()
            for name, is_folder in _iter_folder_entries(filesystem, root_path + parent)
            if not _HIDDEN_FILE_PATTERN.fullmatch(name)
        )
        while chunk := list(islice(entries, FILES_PER_TASK)):
            yield pa.RecordBatch.from_pylist(chunk)

    folders = spark.sql("SELECT '' AS name")
    levels = []
    file_count = 0
    while True:
        listing = folders.mapInArrow(list_level, "name string, is_folder boolean")
        level, metrics = materialize_with_metrics(
            listing, stash, entries=count("*"), folders=count_if("is_folder")
        )
        levels.append(level.filter("NOT is_folder").select("name"))
        file_count += metrics["entries"] - metrics["folders"]
        if not metrics["folders"]:
            return reduce(DataFrame.union, levels), file_count
        num_partitions = _choose_partition_count(spark, metrics["folders"])
        folders = level.filter("is_folder").select("name").repartition(num_partitions)


def _iter_folder_entries(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` for each entry. Local or mounted folders are listed lazily."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.is_dir()
    else:
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            yield info.base_name, info.type == fs.FileType.Directory


def _read_with_spark(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    listing = pa.table(
        {"path": pa.array(map(unquote, files.inputFiles()), pa.string())}
    )
    non_empty = files.coalesce(_choose_partition_count(spark, len(listing))).select(
        _strip_scheme("path"), col("modificationTime").alias("modified_at"), "content"
    )
    all_paths = spark.createDataFrame(listing).select(_strip_scheme("path"))
    return non_empty.unionByName(
        all_paths.subtract(non_empty.select("path")), allowMissingColumns=True
    )


def _is_folder(uri: str) -> bool:
    """Check whether ``uri`` is a folder that PyArrow can access."""
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _choose_partition_count(spark: SparkSession, file_count: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(file_count, cores), math.ceil(file_count / FILES_PER_TASK))


def _full_path(folder: str) -> Column:
    return concat(lit(folder.rstrip("/")), "name")


def _strip_scheme(uri: Column | str) -> Column:
    return regexp_replace(uri, "^[^/]*/+", "/").alias("path")
