"""Single-file I/O on shared storage, which DataFrame readers and writers do not provide."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SMALL_FILE_BYTES = 1 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark would use, so tasks resolve the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow filesystem and a path within it."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads. Small files are fetched in a single request."""
    filesystem, path = resolve_filesystem(uri)
    file = filesystem.open_input_file(path)
    if file.size() > _SMALL_FILE_BYTES:
        return file
    with file:
        return io.BytesIO(file.read())


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_directory(uri: str) -> list[fs.FileInfo]:
    """Return a directory's entries sorted by name, or an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


@contextmanager
def publishing(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, then rename it so readers never see a partial write."""
    filesystem, path = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
