"""Tests that streaming jobs are independent of arrival order and recover after restarts."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skillmill.filesystem import resolve_filesystem
from skillmill.plans.employers.matching import trade_companies
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.ranking_json import RANKING_FILE
from skillmill.sinks.warehouse import Warehouse
from skillmill.streaming.fetching import BlockEpisodes, FetchHealth
from skillmill.streaming.links import LinkFetches, NewLinks, stream_new_links
from skillmill.streaming.registry import QUARANTINE_TABLE, IndustryCompanies
from skillmill.streaming.skills import DemandWindows, LiveRanking
from skillmill.streaming.vacancies import VacancyCaptures, VacancyLifetimes
from tests.support.builders import (
    archive,
    timestamp_at,
    company,
    detail,
    search,
    build_zip,
)
from tests.support.tables import assert_rows_equal, collect_rows, write_tables


@pytest.mark.parametrize(
    "job, stated",
    [
        (FetchHealth, "stream_fetch_health"),
        (BlockEpisodes, "stream_block_episodes"),
        (DemandWindows, "stream_skill_demand_windows"),
        (LinkFetches, "stream_link_fetches"),
        (VacancyLifetimes, "stream_vacancy_lifetimes"),
        (LiveRanking, "stream_telecom_skill_ranking"),
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, table_sets, warehouse, tmp_path, cluster_like, job, stated
):
    tables = table_sets("awkward")
    inputs = {name: tables.rows(name) for name in job.inputs}
    for rows in inputs.values():
        random.Random(1).shuffle(rows)
    static_dfs = (
        [trade_companies(spark, tables.dir, "61")] if job is LiveRanking else []
    )
    for batch in range(3):
        source = write_tables(
            tmp_path, **{name: rows[batch::3] for name, rows in inputs.items()}
        )
        result_df = job(warehouse, *static_dfs).catch_up(source.dir)
    assert_rows_equal(result_df, tables.stated(stated))


def test_queued_links_are_deduplicated_and_reference_source_search(spark, tables):
    listings = {
        (r["url"], r["capture_id"], r["fetched_at"])
        for r in tables.stated("listed_links")
    }
    queue = collect_rows(stream_new_links(spark, tables.dir))
    assert sorted(row["url"] for row in queue) == sorted(
        {listing[0] for listing in listings}
    )
    for row in queue:
        assert (
            row["url"],
            row["capture_id"],
            row["listed_at"].replace(tzinfo=None),
        ) in listings


def test_running_query_ingests_new_files_without_updating_queued_links(
    warehouse, tmp_path
):
    job = NewLinks(warehouse)
    source = write_tables(
        tmp_path, api_search_pages=[search(2, ["a"], fetched_at=timestamp_at(days=90))]
    )
    query = job.start(source.dir, every="100 milliseconds")
    try:
        query.processAllAvailable()
        late_source = write_tables(
            tmp_path / "late", api_search_pages=[search(1, ["a", "b"])]
        )
        (file,) = Path(late_source.dir, "api_search_pages.parquet").iterdir()
        Path(source.dir, "api_search_pages.parquet", "late.parquet").hardlink_to(file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.catch_up(source.dir).drop("listed_at"), [("a", 2), ("b", 1)])


def test_late_capture_merges_two_block_episodes(warehouse, tmp_path):
    def ingest_blocked_captures(*minutes):
        captures = [
            detail(minute, "a", timestamp_at(minutes=minute), 429) for minute in minutes
        ]
        source = write_tables(tmp_path, api_vacancy_details=captures)
        return BlockEpisodes(warehouse).catch_up(source.dir)

    assert ingest_blocked_captures(10, 70, 101).count() == 3
    expected = [
        ("api", timestamp_at(minutes=10), timestamp_at(minutes=70), 3),
        ("api", *[timestamp_at(minutes=101)] * 2, 1),
    ]
    assert_rows_equal(ingest_blocked_captures(40), expected)


def inject_failure_after_first_write(monkeypatch, target, method_name):
    """Simulate a crash after a batch's first write and return a context manager expecting it."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args):
        original_write(*args)
        monkeypatch.setattr(target, method_name, original_write)
        raise RuntimeError("power cut")

    monkeypatch.setattr(target, method_name, write_then_fail)
    return pytest.raises(StreamingQueryException, match="power cut")


def test_retried_batch_is_not_double_counted(spark, warehouse, tmp_path, monkeypatch):
    companies_df = spark.createDataFrame([('АО "Нурк"',)], "name string")
    first_batch = [detail(1, "a", skills=["Go", "C"]), detail(2, "b", skills=["Go"])]
    source = write_tables(tmp_path, api_vacancy_details=first_batch)
    LiveRanking(warehouse, companies_df).catch_up(source.dir)

    write_tables(
        tmp_path,
        api_vacancy_details=[detail(3, "a", timestamp_at(days=1), skills=["Go", "Яz"])],
    )
    with inject_failure_after_first_write(monkeypatch, MergeTable, "merge"):
        LiveRanking(warehouse, companies_df).catch_up(source.dir)
    assert_rows_equal(
        LiveRanking(warehouse, companies_df).catch_up(source.dir),
        [("Go", 2, 1), ("Яz", 1, 2)],
    )
    ranking_json = Path(
        resolve_filesystem(warehouse.path(RANKING_FILE))[1]
    ).read_bytes()
    assert list(json.loads(ranking_json).items()) == [("Go", 2), ("Яz", 1)]


def test_retried_batch_does_not_write_duplicates(warehouse, tmp_path, monkeypatch):
    source = write_tables(
        tmp_path, api_vacancy_details=[detail(1, "a"), detail(2, "b", status=500)]
    )
    with inject_failure_after_first_write(monkeypatch, Warehouse, "put_batch"):
        VacancyCaptures(warehouse).catch_up(source.dir)
    assert_rows_equal(
        VacancyCaptures(warehouse).catch_up(source.dir).select("capture_id"), [(1,)]
    )
    rejects_df = warehouse.read("capture_rejects")
    assert_rows_equal(rejects_df.select("capture_id", "reason"), [(2, "bad_status")])


def test_late_archive_does_not_restore_removed_company(warehouse, tmp_path):
    def ingest_and_count_companies(*archives):
        source = write_tables(tmp_path, registry_archives=list(archives))
        return IndustryCompanies(warehouse).catch_up(source.dir).count()

    def build_archive(day, code):
        return archive(
            day, build_zip([company('АО "Нурк"', code)]), timestamp_at(days=day)
        )

    assert (
        ingest_and_count_companies(build_archive(1, "61"), archive(9, b"no zip")) == 1
    )
    assert ingest_and_count_companies(build_archive(3, None)) == 0
    assert ingest_and_count_companies(build_archive(2, "61")) == 0
    assert_rows_equal(
        warehouse.read(QUARANTINE_TABLE).select("archive_id", "state"), [(9, "bad_zip")]
    )


def test_zip_files_are_ingested_incrementally(warehouse, tmp_path):
    archive_dir = tmp_path / "registry_archives"
    archive_dir.mkdir()
    for name, code, expected_count in [
        ("first.zip", "61.1", 1),
        ("second.zip", "62", 0),
    ]:
        (archive_dir / name).write_bytes(build_zip([company('АО "Нурк"', code)]))
        assert (
            IndustryCompanies(warehouse).catch_up(str(tmp_path)).count()
            == expected_count
        )
