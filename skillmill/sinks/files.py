"""Write one file per row and publish sets of files atomically."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, octet_length, when

from skillmill.filesystem import open_file, publishing, qualify_path
from skillmill.runtime import materialize

CURRENT_FILE = "CURRENT"


def write_files(
    df: DataFrame, folder: str, file_name: Column, content: Column, keep: list[str]
) -> DataFrame:
    """Write ``content`` to ``folder``/``file_name`` on the executors, overwriting existing files.

    Returns the columns in ``keep`` with each file's ``path`` and ``size_bytes``. For null content,
    both are null and no file is written. Task retries are idempotent.
    """
    content = content.cast("binary")
    path = concat(lit(qualify_path(df.sparkSession, folder) + "/"), file_name)
    files = df.select(
        *keep,
        when(content.isNotNull(), path).alias("path"),
        octet_length(content).cast("bigint").alias("size_bytes"),
        content.alias("_content"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target_path, data in zip(batch["path"], batch["_content"]):
                if data.is_valid:
                    with publishing(target_path.as_py()) as stream:
                        stream.write(data.as_buffer())
            yield batch.drop_columns("_content")

    return materialize(files.mapInArrow(write_partition, files.drop("_content").schema))


@contextmanager
def new_edition(folder: str) -> Iterator[str]:
    """Yield a new version subfolder and publish it when the ``with`` block succeeds.

    Readers using ``get_published_folder`` see either the old set of files or the new one, never a
    mix or a stale file.
    """
    version = f"edition-{uuid.uuid4().hex}"
    yield f"{folder}/{version}"
    with publishing(f"{folder}/{CURRENT_FILE}") as pointer:
        pointer.write(version.encode())


def get_published_folder(folder: str) -> str:
    """Return the latest published subfolder, which does not exist if no files were written."""
    with open_file(f"{folder}/{CURRENT_FILE}") as pointer:
        return f"{folder}/{pointer.read().decode()}"
