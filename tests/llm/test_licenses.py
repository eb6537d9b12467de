"""Tests for licence scanning on synthetic text, with family names checked against reference SQL."""

import duckdb
import pytest

from skillmill.llm.jobs import LICENSE_NAME_PLACES_SQL, license_report
from skillmill.llm.license_notices import NOTICES, Notice
from skillmill.llm.licenses import scan_licenses
from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal, collect_rows

GRANT_NOTICE = Notice(
    "grant", "you may {{copy this work}} for any good purpose but {{never sell it}} on"
)


def matches(spark, texts, *options):
    scanned = collect_rows(
        scan_licenses(documents(spark, enumerate(texts)), *options).orderBy("doc_id")
    )
    return [[tuple(match.values()) for match in row["licenses"]] for row in scanned]


def assert_expected_licenses(spark, data_dir):
    conn = duckdb.connect()
    conn.register(
        "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    )
    expected = conn.sql(LICENSE_NAME_PLACES_SQL).to_arrow_table().to_pylist()
    report = license_report(spark, data_dir)
    assert_rows_equal(report.drop("labels", "score"), expected)
    for row in collect_rows(report):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_each_notice_matches_its_own_text(spark):
    texts = [f"some words {notice.wording} and more" for notice in NOTICES]
    for notice_index, doc_matches in enumerate(matches(spark, texts)):
        assert [(m[2], m[4]) for m in doc_matches if m[0] == notice_index] == [(2, 1.0)]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    texts = [
        "So: YOU MAY copy-this-work, for any good purpose; but never sell it on.",
        "you may copy this work for really any purpose but never sell it",
        "you may copy this work for any good purpose but never ever sell it on",
        "copy this work and never sell it",
        f"you may copy this work for any good purpose {generate_prose(30)} but never sell it on",
        "never sell it on but you may copy this work for any good purpose",
    ]
    exact, fuzzy, *unmatched = matches(spark, texts, [GRANT_NOTICE])
    assert exact == [(0, "grant", 1, 14, 1.0)]
    assert fuzzy == [(0, "grant", 0, 12, pytest.approx(12 / 14))]
    assert unmatched == [[]] * 4


def test_distinguishes_license_versions(spark):
    (doc_matches,) = matches(
        spark, ["Licensed under the GNU General Public License, version 3."]
    )
    assert [match[1] for match in doc_matches] == ["gpl-3.0", "gpl"]


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(documents(spark, []), [Notice("loose", "anything goes")])


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [
        "cc by cc by-SA MIT_license",
        "license",
        "by cc",
        "gnu general public",
        "émit license, mit licenseé, mit\u00a0license, mit2 license",
        "APACHE\nLICENSE " + generate_prose(30_000) + " gnu.general,public;license",
    ]
    docs = with_clashing_columns(
        documents(spark, [*edge_case_rows(), *enumerate(texts * 2, 50)])
    )
    assert scan_licenses(docs).columns == docs.columns
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_expected_licenses(spark, tmp_path)


def test_handles_empty_input(spark):
    assert matches(spark, []) == []


def test_license_report_matches_reference_sql(spark, table_sets):
    assert_expected_licenses(spark, table_sets("sf0.01").dir)
