"""Test reading zipped JSON. All corrupt inputs are synthetic."""

import io
import json
import os
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from skillmill.errors import CorruptArchiveError
from skillmill.sources import archives
from skillmill.sources.zipped_json import (
    iter_archive_entries,
    iter_json_array_objects,
    make_prefix_predicate,
)
from tests.support.builders import archive, build_zip
from tests.support.tables import assert_rows_equal, collect_rows, write_tables

JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS, lambda v: st.lists(v) | st.dictionaries(st.text(), v), max_leaves=8
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.dictionaries(st.text(), JSON_VALUES)), st.booleans(), st.integers(1, 9)
)
def test_records_round_trip_with_any_read_size(records, ensure_ascii, read_size):
    text = json.dumps(records, ensure_ascii=ensure_ascii, indent=read_size % 2 or None)
    objects = iter_json_array_objects(io.BytesIO(text.encode()), read_size)
    assert [json.loads(raw_json) for raw_json, _ in objects] == records


@pytest.mark.parametrize(
    "content",
    [b"", b"{}", b"[", b"[{}", b"[{},]", b"[{} {}]", b"[null]", b"[{}] x"]
    + [b'[{"a": NaN}]', b"[\xff]"],
)
def test_rejects_input_that_is_not_an_array_of_objects(content):
    with pytest.raises(ValueError):
        list(iter_json_array_objects(io.BytesIO(content)))


def test_syntax_error_fails_fast_without_reading_entire_stream():
    stream = io.BytesIO(b'[{"a": oops}' + b", {}" * 1_000_000 + b"]")
    stream.close = lambda: None
    with pytest.raises(ValueError):
        list(iter_json_array_objects(stream, read_size=100))
    assert stream.tell() < 100_000


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_reports_status_for_any_corrupt_byte(method):
    valid_zip = build_zip([{"name": "Нурк"}], [{"name": "Волт"}], compression=method)
    for offset in range(len(valid_zip)):
        for bit_mask in (0x01, 0x80, 0xFF):
            corrupt_zip = (
                valid_zip[:offset]
                + bytes([valid_zip[offset] ^ bit_mask])
                + valid_zip[offset + 1 :]
            )
            *_, status = iter_archive_entries(io.BytesIO(corrupt_zip), 0, None)
            assert status.state in ("ok", "bad_zip", "bad_member")


def test_predicate_pushdown_preserves_positions_and_counts():
    member = r'[{"a": {"b": "62"}}, {"a": {"b": 61}}, {"a": "61"}, {}, {"a": {"b": "\u00361.1"}}]'
    source = io.BytesIO(build_zip(member))
    predicate = make_prefix_predicate(("a", "b"), "61")
    *records, status = iter_archive_entries(source, 0, None, predicate)
    assert ([record.record_no for record in records], status.records) == ([1, 4], 5)


def test_propagates_filesystem_errors():
    class FailingStream(io.BytesIO):
        def read(self, *size):
            raise ConnectionResetError

    with pytest.raises(ConnectionResetError):
        list(iter_archive_entries(FailingStream(build_zip([])), 0, None))


def test_reads_zip_files_with_explicit_schema(spark, tmp_path):
    input_dir = tmp_path / "a folder 100%"
    input_dir.mkdir()
    (input_dir / "a.zip").write_bytes(
        build_zip([{"inn": 7}, {"inn": "007"}], [], [{"other": 1}])
    )
    for members, expected in [("all", ["7", "007", None]), ("first", ["7", "007"])]:
        records_df = archives.read_zip_json(
            spark, str(input_dir), "inn string", members
        )
        assert_rows_equal(records_df.select("inn"), zip(expected))
    (input_dir / "b.zip").write_bytes(build_zip('[{"inn": 1}'))
    with pytest.raises(CorruptArchiveError, match="b.zip, member 99.json"):
        archives.read_zip_json(spark, str(input_dir), "inn string")


def test_splits_large_archive_across_partitions(spark, tmp_path):
    members = [
        [{"noise": os.urandom(500).hex()} for _ in range(100)] for _ in range(40)
    ]
    (tmp_path / "large.zip").write_bytes(build_zip(*members))
    files = archives.list_archive_files(spark, str(tmp_path))
    entries_df = archives.scan_archive_files(files, range_bytes=150_000)
    assert entries_df.select(spark_partition_id()).distinct().count() > 4
    status_df = archives.summarize_archive_status(entries_df, "archive")
    assert_rows_equal(
        status_df.select("state", "members", "records"), [("ok", 40, 4_000)]
    )


def test_unpacked_records_do_not_depend_on_large_archive_threshold(spark, tmp_path):
    members = [[{"inn": inn}] for inn in range(30)]
    contents = [
        build_zip(*members),
        build_zip(*members, "[{"),
        build_zip([{"inn": "007"}]),
        None,
    ]
    rows = [archive(archive_id, content) for archive_id, content in enumerate(contents)]
    data = write_tables(tmp_path, registry_archives=rows)
    downloads_df = archives.read_downloads(spark, data.dir, "registry_archives")
    default_result = archives.unpack_archives(downloads_df)
    split_result = archives.unpack_archives(downloads_df, large_bytes=1_000)
    assert default_result.records.count() == 31
    assert_rows_equal(split_result.records, collect_rows(default_result.records))
    assert_rows_equal(
        split_result.broken.select("archive_id", "state"),
        [(1, "bad_member"), (3, "missing")],
    )


def test_scans_archive_table_once(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    rows = [
        archive(1, build_zip(*[[{"inn": 1}]] * 30)),
        archive(2, build_zip([{"inn": 2}])),
    ]
    data = write_tables(tmp_path, registry_archives=rows)
    downloads_df = archives.read_downloads(spark, data.dir, "registry_archives")
    instrumented_df = downloads_df.mapInArrow(count_rows, downloads_df.schema)
    assert (
        archives.unpack_archives(instrumented_df, large_bytes=1_000).records.count()
        == 31
    )
    assert rows_scanned.value == 2
