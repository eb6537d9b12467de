"""Test archive, dictionary and company version jobs against brute-force implementations."""

import json
import logging
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest

from skillmill.errors import CorruptArchiveError
from skillmill.filesystem import resolve_filesystem
from skillmill.plans.dictionary import editions
from skillmill.plans.registry import deliveries, quality, records, versions
from skillmill.sources.tables import read_table
from skillmill.streaming.registry import stream_registry_archives
from tests.support import plain
from tests.support.builders import (
    archive,
    timestamp_at,
    company,
    dump_record,
    build_zip,
)
from tests.support.tables import assert_rows_equal, collect_rows, write_tables

ENTRY_KEYS = ("code", "parent_code", "section", "name", "comment")


def get_dictionary_downloads(tables):
    downloads = tables.rows("dictionary_archives")
    for row in sorted(
        downloads, key=lambda row: (row["fetched_at"], row["archive_id"])
    ):
        members = plain.read_zip_members(row["content"])
        if members and members[0][1]:
            yield row["archive_id"], [
                tuple(map(entry.get, ENTRY_KEYS)) for entry in members[0][1]
            ]


def test_dictionary_load_reads_only_first_zip_member(spark, tables):
    expected = [
        (archive_id, entry_no, *entry)
        for archive_id, entries in get_dictionary_downloads(tables)
        for entry_no, entry in enumerate(entries)
    ]
    assert_rows_equal(editions.load_activity_codes(spark, tables.dir), expected)


def test_dictionary_merge_is_idempotent(spark, tables, warehouse):
    old = {row["code"]: tuple(row.values()) for row in tables.rows("activity_codes")}
    new = {
        e[0]: e
        for e in list(get_dictionary_downloads(tables))[-1][1]
        if e[0] is not None
    }
    changes = {code: "withdrawn" for code in old} | {code: "added" for code in new}
    changes |= {
        code: "same" if old[code] == new[code] else "changed"
        for code in old.keys() & new
    }
    expected = [
        (code, changes[code], *entry[1:]) for code, entry in (old | new).items()
    ]
    for _ in range(2):
        assert_rows_equal(
            editions.merge_dictionary_edition(spark, tables.dir, warehouse), expected
        )


def test_dictionary_is_unchanged_without_valid_download(spark, tmp_path):
    data = write_tables(
        tmp_path,
        activity_codes=[{"code": "61"}],
        dictionary_archives=[archive(1, b"no zip")],
    )
    merged_df = editions.merge_dictionary_edition(spark, data.dir)
    assert_rows_equal(merged_df, [("61", "same", None, None, None, None)])


def test_telecom_load(spark, tables):
    telecom_rows = [
        row
        for row in plain.get_archive_records(tables)
        if plain.is_telecom(row["okved"])
    ]
    expected = plain.columns(
        telecom_rows, "archive_id member_no record_no name full_name inn kpp okved"
    )
    assert_rows_equal(deliveries.load_telecom_companies(spark, tables.dir), expected)


def test_corrupt_archives_are_reported_or_fail_strict_load(
    spark, tmp_path, warehouse, caplog
):
    valid_records = [company('АО "А"', "62.01")]
    archives = [
        archive(1, build_zip(valid_records)),
        archive(7, build_zip(valid_records, "[{")),
    ]
    data = write_tables(tmp_path, registry_archives=archives)
    with pytest.raises(CorruptArchiveError, match="archive 7, member 98.json"):
        deliveries.load_telecom_companies(spark, data.dir, warehouse, strict=True)
    assert not warehouse.exists(deliveries.TELECOM_TABLE)

    caplog.set_level(logging.INFO, "skillmill")
    for load_count in (1, 2):
        loaded_df = deliveries.load_telecom_companies(
            spark, data.dir, warehouse, prefix="62.0"
        )
        assert_rows_equal(loaded_df.select("archive_id"), [(1,)] * load_count)
    corrupt_df = warehouse.read(deliveries.BROKEN_TABLE).drop("detail")
    assert_rows_equal(corrupt_df, [(7, "bad_member", "98.json")])
    assert "archive 7 is broken in member 98.json" in caplog.text
    assert "table telecom_companies holds 2 rows" in caplog.text


def test_zip_directory_is_read_as_archive_table(spark, tmp_path):
    files = {
        "dictionary_archives/codes.zip": build_zip(
            [{"code": "61"}], "not the dictionary"
        ),
        "registry_archives/full.zip": build_zip(
            [company("А", "61.1")], [company("Б", "62")]
        ),
        "registry_archives/cut.zip": build_zip([company("В", "61.1")])[:-9],
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    data_dir = str(tmp_path)
    assert_rows_equal(
        editions.load_activity_codes(spark, data_dir).select("code"), [("61",)]
    )
    assert_rows_equal(
        deliveries.load_telecom_companies(spark, data_dir).select("name"), [("А",)]
    )
    status_df = deliveries.land_registry_archives(spark, data_dir)
    assert_rows_equal(
        status_df.select("state", "records"), [("ok", 2), ("bad_zip", None)]
    )
    with pytest.raises(CorruptArchiveError, match="cut.zip"):
        deliveries.load_telecom_companies(spark, data_dir, strict=True)


def test_unpacking_preserves_all_records_and_payloads(spark, tables):
    expected = list(plain.get_archive_records(tables))
    unpacked_df = deliveries.unpack_registry_archives(spark, tables.dir)
    flat_columns = (
        "archive_id member_no record_no member_name name full_name inn kpp okved"
    )
    assert_rows_equal(unpacked_df.drop("data"), plain.columns(expected, flat_columns))
    payloads = {
        (r["archive_id"], r["member_no"], r["record_no"]): r["data"] for r in expected
    }
    for row in collect_rows(unpacked_df):
        payload = payloads[row["archive_id"], row["member_no"], row["record_no"]]
        assert (
            row["data"] is None
            if payload is None
            else json.loads(row["data"]) == payload
        )


def test_landing_writes_each_download_once_and_validates_it(spark, tables, warehouse):
    def get_expected_status(content):
        members = plain.read_zip_members(content)
        if members is None:
            return ("missing" if content is None else "bad_zip", None, None, None)
        corrupt_members = [name for name, entries in members if entries is None]
        if corrupt_members:
            return ("bad_member", len(members), corrupt_members[0], None)
        return ("ok", len(members), None, sum(len(entries) for _, entries in members))

    contents = {
        row["archive_id"]: row["content"] for row in tables.rows("registry_archives")
    }
    expected = [
        (key, None if c is None else len(c), *get_expected_status(c))
        for key, c in contents.items()
    ]
    for _ in range(2):
        assert_rows_equal(
            deliveries.land_registry_archives(spark, tables.dir, warehouse), expected
        )
    landing_dir = Path(resolve_filesystem(warehouse.path(deliveries.LANDING_FOLDER))[1])
    landed_files = {file.name: file.read_bytes() for file in landing_dir.iterdir()}
    assert landed_files == {
        f"{key}.zip": c for key, c in contents.items() if c is not None
    }


def test_activity_class_is_read_from_its_own_partition(spark, tmp_path, warehouse):
    codes = ["61.1", "62", "01", "", " 61"]
    rows = [dump_record(record_id, "x", code) for record_id, code in enumerate(codes)]
    data = write_tables(tmp_path, registry_records=rows)
    for _ in range(2):
        records.flatten_registry(spark, data.dir, warehouse)
    for code in codes:
        assert_rows_equal(
            records.read_activity_class(warehouse, code[:2]).select("okved"), [(code,)]
        )
    files_df = records.read_activity_class(warehouse, "61").selectExpr(
        "input_file_name()"
    )
    assert "class_folder=61" in files_df.first()[0]


def test_key_profile(spark, tables):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk_json(path, value):
        yield path, json_types.get(type(value), "number")
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk_json(f"{path}.{key}", child)
        if isinstance(value, list):
            for child in value:
                yield from walk_json(f"{path}[]", child)

    occurrences, row_counts = Counter(), Counter()
    for record in tables.rows("registry_records"):
        document = plain.parse_json_or_none(record["data"])
        if isinstance(document, dict):
            path_types = [
                pair
                for key, value in document.items()
                for pair in walk_json(key, value)
            ]
            occurrences.update(path_types)
            row_counts.update(set(path_types))
    expected = [(*pair, occurrences[pair], row_counts[pair]) for pair in row_counts]
    assert_rows_equal(quality.registry_key_profile(spark, tables.dir), expected)


def test_key_profile_uses_last_value_of_duplicate_key(spark):
    json_df = spark.createDataFrame(
        [('{"a": {"b": 1}, "a": "x"}',), ('{"a": NaN}',)], "d string"
    )
    assert_rows_equal(quality.profile_keys(json_df), [("a", "string", 1, 1)])


def test_upsert_keeps_latest_version_per_company(spark, tables):
    latest_versions = [
        history[-1] for history in plain.get_company_versions(tables).values()
    ]
    expected = plain.columns(latest_versions, "inn name full_name kpp okved archive_id")
    assert_rows_equal(versions.upsert_registry(spark, tables.dir), expected)


def test_stale_and_replayed_archives_leave_table_unchanged(spark, tmp_path, warehouse):
    newer = archive(
        1,
        build_zip([company("new", None), company("nameless", "61", "")]),
        timestamp_at(days=2),
    )
    older = archive(2, build_zip([company("old", "61")]), timestamp_at(days=1))
    data = write_tables(tmp_path, registry_archives=[newer, older])
    archives_df = read_table(spark, data.dir, "registry_archives")
    table = versions.CompanyTable(warehouse)
    for archive_id in (1, 2, 1):
        batch_df = archives_df.filter(f"archive_id = {archive_id}")
        table.merge(versions.unpack_delivery_versions(batch_df).records)
    assert_rows_equal(
        table.read().select("name", "okved", "archive_id"), [("new", None, 1)]
    )
    assert_rows_equal(table.without_inn().select("name"), [("nameless",)])


def test_activity_history(spark, tables):
    expected = []
    for inn, history in plain.get_company_versions(tables).items():
        code_by_time = {row["fetched_at"]: row["okved"] for row in history}
        starts = [next(times) for _, times in groupby(code_by_time, code_by_time.get)]
        for version_no, (start, end) in enumerate(zip(starts, [*starts[1:], None]), 1):
            expected.append((inn, version_no, code_by_time[start], start, end))
    assert_rows_equal(versions.company_activity_history(spark, tables.dir), expected)


def test_membership_changes(spark, tables):
    expected = []
    for inn, history in plain.get_company_versions(tables).items():
        old = [{}, *(row for row in history if row["archive_id"] is None)][-1]
        new = history[-1]
        change = {
            (False, True): "entered" if old else "new",
            (True, False): "left",
            (True, True): old.get("name") != new["name"] and "renamed",
        }.get((plain.is_telecom(old.get("okved")), plain.is_telecom(new["okved"])))
        if change:
            names = (old.get("name"), new["name"])
            codes = (old.get("okved"), new["okved"])
            expected.append((inn, change, *names, *codes))
    assert_rows_equal(versions.telecom_membership_changes(spark, tables.dir), expected)


def test_archive_stream_returns_current_telecom_companies(spark, tables):
    latest_by_inn = {
        row["inn"]: row for row in plain.get_archive_records(tables) if row["inn"]
    }
    telecom_rows = [
        row for row in latest_by_inn.values() if plain.is_telecom(row["okved"])
    ]
    expected = plain.columns(telecom_rows, "inn name full_name kpp okved archive_id")
    assert_rows_equal(stream_registry_archives(spark, tables.dir), expected)
