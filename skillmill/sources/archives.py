"""Read zip archives whose members are JSON arrays of records, from a table or a folder.

A scan produces *entries*: one row with the JSON text of each record, plus status rows with the
outcome of the read. Tasks stream members, so no member has to fit in memory. Each archive is
accepted or rejected as a whole by ``split_broken_archives`` once all status rows are available.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from typing import Any, BinaryIO, Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skillmill.errors import CorruptArchiveError
from skillmill.filesystem import (
    exists,
    resolve_filesystem,
    open_file,
    publishing,
    qualify_path,
)
from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.json_objects import parse_object
from skillmill.operators.joins import LookupTable
from skillmill.runtime import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    register_pickle_by_value,
    ensure_parallelism,
    get_parallelism,
)
from skillmill.sinks.files import write_files
from skillmill.sources.tables import read_table, stream_table, table_path
from skillmill.sources.zipped_json import (
    ArchiveEntry,
    RecordPredicate,
    iter_archive_entries,
    split_member_ranges,
)

register_pickle_by_value(__name__)

MemberSelection = Literal["all", "first"]

# The zip size above which multiple tasks read it, and the target JSON size per member range.
LARGE_ARCHIVE_BYTES = 4 << 20
RANGE_BYTES = 16 << 20

_BATCH_CHARACTERS = 4 << 20
_LANDED_STATE = "landed"
_STATUS_COLUMNS = ["state", "members", "records", "detail"]
_FILE_FIELDS = "path string, modificationTime timestamp, length bigint, content binary"
_ENTRY_FIELDS = (
    "member_no int, member_name string, record_no int, record string, "
    "state string, members int, records bigint, detail string"
)


class UnpackResult(NamedTuple):
    """The records from valid archives, and one row per broken archive."""

    records: DataFrame
    broken: DataFrame


class _LandingZone(NamedTuple):
    """A new scratch folder for staging zips larger than ``large_bytes``."""

    folder: str
    large_bytes: int

    def put(self, archive_id: int, content: bytes) -> ArchiveEntry:
        """Write a zip and return a placeholder entry with its path in ``detail``."""
        path = f"{self.folder}/{archive_id}.zip"
        with publishing(path) as stream:
            stream.write(content)
        return ArchiveEntry(*[None] * len(ArchiveEntry._fields))._replace(
            state=_LANDED_STATE, detail=path
        )

    def clear(self) -> None:
        fs, path = resolve_filesystem(self.folder)
        fs.delete_dir(path)


def downloads_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the input path used by ``read_downloads``."""
    return _find_zip_folder(spark, data_dir, table) or table_path(data_dir, table)


def read_downloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the downloads of an archive table: archive_id, fetched_at and the zip.

    If ``data_dir`` has a folder named ``table``, its files are the zips, referenced by ``path`` and
    dated by modification time. Otherwise they come from the Parquet table's ``content`` column.
    """
    if folder := _find_zip_folder(spark, data_dir, table):
        return _as_downloads(spark.read.load(folder, "binaryFile"))
    return read_table(spark, data_dir, table).drop("file_name")


def stream_downloads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``read_downloads``, but return a stream that also picks up newly arriving zips."""
    if folder := _find_zip_folder(spark, data_dir, table):
        return _as_downloads(spark.readStream.load(folder, "binaryFile", _FILE_FIELDS))
    return stream_table(spark, data_dir, table).drop("file_name")


def land(downloads: DataFrame, folder: str) -> DataFrame:
    """Return downloads with ``path`` and ``size_bytes``, writing any inline zips to ``folder``.

    Files are named by archive id because the original file names are not unique.
    """
    if "path" in downloads.columns:
        return downloads
    file_name = format_string("%d.zip", "archive_id")
    return write_files(
        downloads, folder, file_name, col("content"), downloads.drop("content").columns
    )


def unpack_archives(
    downloads: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda entries: entries,
    members: MemberSelection = "all",
    wanted: RecordPredicate | None = None,
    strict: bool = False,
    large_bytes: int = LARGE_ARCHIVE_BYTES,
) -> UnpackResult:
    """Return valid archives' records, with ``archive_id`` and ``fetched_at``, and broken archives.

    ``wanted`` is a predicate pushed down to the reader, which has to decode every record anyway.
    ``transform`` converts each entry's ``record`` text into the columns to materialize. With
    ``strict``, a broken archive raises CorruptArchiveError.

    A table of zips is scanned once. Each zip is read by the task that holds its row, unless it
    exceeds ``large_bytes``, in which case it is staged in the scratch folder and read in parallel.
    """
    if "path" in downloads.columns:
        files = downloads.select("archive_id", "fetched_at", "path")
        return split_broken_archives(
            materialize(transform(scan_archive_files(files, members, wanted))),
            strict=strict,
        )

    spark = downloads.sparkSession
    landing_zone = _LandingZone(
        qualify_path(spark, new_scratch_path(spark, "archives")), large_bytes
    )
    member_range = {
        "first": lit(0),
        "stop": lit(1 if members == "first" else None).cast("int"),
    }
    splits = ensure_parallelism(
        downloads.select("archive_id", "fetched_at", "content")
    ).withColumns(member_range)
    is_landed = col("state").eqNullSafe(_LANDED_STATE)
    entries, metrics = materialize_with_metrics(
        transform(
            _extract_entries(splits, "content", io.BytesIO, wanted, landing_zone)
        ),
        landed=count_if(is_landed),
    )
    if metrics["landed"]:
        files = entries.where(is_landed).selectExpr(
            "archive_id", "fetched_at", "detail AS path"
        )
        file_entries = materialize(
            transform(scan_archive_files(files, members, wanted))
        )
        entries = entries.where(~is_landed).unionByName(file_entries)
        landing_zone.clear()
    return split_broken_archives(entries, strict=strict)


def scan_archive_files(
    files: DataFrame,
    members: MemberSelection = "all",
    wanted: RecordPredicate | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read entries from the zip files in the ``path`` column, passing other columns through.

    Tasks first read only each zip's central directory. Member ranges are then distributed across
    the cluster, so a multi-gigabyte archive is read by many tasks.
    """

    def get_member_ranges(path: str | None) -> list[tuple[int, int | None]]:
        with _open_optional(open_file, path) as source:
            return (
                [(0, 1)]
                if members == "first"
                else split_member_ranges(source, range_bytes)
            )

    @arrow_udf("array<struct<first: int, stop: int>>")
    def member_ranges_udf(paths: pa.Array) -> pa.Array:
        range_type = pa.struct({"first": pa.int32(), "stop": pa.int32()})
        return pa.array(
            [get_member_ranges(path) for path in paths.to_pylist()],
            pa.list_(range_type),
        )

    splits = files.select("*", inline(member_ranges_udf("path")))
    return _extract_entries(
        splits.repartition(get_parallelism(files.sparkSession)),
        "path",
        open_file,
        wanted,
    )


def parse_records(entries: DataFrame, schema: str) -> DataFrame:
    """Parse each entry's JSON record with the DDL ``schema`` and add its fields as columns."""
    parsed = entries.withColumn(
        "_parsed", evaluate_once(parse_object("record", schema))
    )
    return parsed.select(*entries.columns, "_parsed.*")


def summarize_archive_status(entries: DataFrame, key: str = "archive_id") -> DataFrame:
    """Return each archive's state, member and record counts, first bad member and error detail."""
    failure = struct("member_no", "member_name", "state", "detail")
    summary = (
        entries.where(col("state").isNotNull())
        .groupBy(key)
        .agg(
            F.min(when(col("state") != "ok", failure)).alias("failure"),
            F.max("members").alias("members"),
            F.sum("records").alias("records"),
        )
    )
    return summary.select(
        key,
        coalesce("failure.state", lit("ok")).alias("state"),
        "members",
        col("failure.member_name").alias("bad_member"),
        when(col("failure").isNull(), col("records")).alias("records"),
        "failure.detail",
    )


def split_broken_archives(
    entries: DataFrame, key: str = "archive_id", strict: bool = False
) -> UnpackResult:
    """Filter out records from broken archives or, if ``strict``, raise on the first broken one.

    ``entries`` is read twice, so it should be materialized.
    """
    failures = summarize_archive_status(entries, key).where(col("state") != "ok")
    broken = LookupTable(failures.select(key, "state", "bad_member", "detail"), key)
    if strict and (first_broken := broken.table.orderBy(key).first()):
        member_suffix = (
            f", member {first_broken.bad_member}" if first_broken.bad_member else ""
        )
        message = f"archive {first_broken[key]}{member_suffix} is broken: {first_broken.detail}"
        raise CorruptArchiveError(message, first_broken[key])
    records = entries.where(col("state").isNull()).drop(*_STATUS_COLUMNS)
    return UnpackResult(broken.join(records, "left_anti"), broken.table)


def list_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files at a path, folder or glob, with each path in both ``archive`` and ``path``."""
    return spark.read.load(path, "binaryFile").select(
        col("path").alias("archive"), "path"
    )


def read_zip_json(
    spark: SparkSession, path: str, schema: str, members: MemberSelection = "all"
) -> DataFrame:
    """Read records from the zip files at ``path``; raise CorruptArchiveError if any is broken."""
    entries = scan_archive_files(list_archive_files(spark, path), members)
    parsed = materialize(parse_records(entries, schema).drop("record"))
    return split_broken_archives(parsed, "archive", strict=True).records


def _find_zip_folder(spark: SparkSession, data_dir: str, table: str) -> str | None:
    folder = qualify_path(spark, f"{data_dir}/{table}")
    return folder if exists(folder) else None


def _as_downloads(files: DataFrame) -> DataFrame:
    return files.select(
        xxhash64("_metadata.file_name").alias("archive_id"),
        col("modificationTime").alias("fetched_at"),
        "path",
        col("length").alias("size_bytes"),
    )


def _open_optional(
    opener: Callable[[Any], BinaryIO], source: Any
) -> AbstractContextManager:
    return nullcontext() if source is None else opener(source)


def _extract_entries(
    splits: DataFrame,
    source_column: str,
    opener: Callable[[Any], BinaryIO],
    wanted: RecordPredicate | None,
    landing_zone: _LandingZone | None = None,
) -> DataFrame:
    passthrough_schema = splits.drop(source_column, "first", "stop").schema
    entry_schema = StructType.fromDDL(_ENTRY_FIELDS)
    entry_arrow_schema = to_arrow_schema(entry_schema)

    def build_batch(input_batch: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_indices, *entry_columns = zip(*buffer)
        batch = input_batch.select(passthrough_schema.names).take(list(row_indices))
        for field, column in zip(entry_arrow_schema, entry_columns):
            batch = batch.append_column(field, pa.array(column, field.type))
        return batch

    def unzip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_chars = [], 0
            for row_index in range(batch.num_rows):
                source, first, stop = (
                    batch[c][row_index].as_py()
                    for c in (source_column, "first", "stop")
                )
                if landing_zone and len(source or b"") > landing_zone.large_bytes:
                    buffer.append(
                        (
                            row_index,
                            *landing_zone.put(
                                batch["archive_id"][row_index].as_py(), source
                            ),
                        )
                    )
                    continue
                with _open_optional(opener, source) as stream:
                    for entry in iter_archive_entries(stream, first, stop, wanted):
                        if entry.detail and isinstance(source, str):
                            entry = entry._replace(detail=f"{entry.detail} ({source})")
                        buffer.append((row_index, *entry))
                        buffered_chars += len(entry.record or "")
                        if buffered_chars >= _BATCH_CHARACTERS:
                            yield build_batch(batch, buffer)
                            buffer, buffered_chars = [], 0
            if buffer:
                yield build_batch(batch, buffer)

    return splits.mapInArrow(
        unzip_partition, StructType(passthrough_schema.fields + entry_schema.fields)
    )
