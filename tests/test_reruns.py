"""Tests for rerunning jobs on the same warehouse after failures, late data or corrupt input."""

import json
from pathlib import Path

import pytest

from skillmill.errors import CorruptArchiveError, SchemaMismatchError, MissingStageError
from skillmill.filesystem import resolve_filesystem
from skillmill.plans.captures.changes import upsert_vacancies
from skillmill.plans.captures.loads import load_first_page_vacancies
from skillmill.plans.captures.vacancies import capture_rejects
from skillmill.plans.ranking import job
from skillmill.plans.ranking.refresh import refresh_ranking
from skillmill.plans.ranking.star import build_vacancy_star_schema
from skillmill.plans.ranking.upkeep import incremental_skill_counts
from skillmill.plans.registry.versions import upsert_registry
from skillmill.plans.skills.rankings import (
    SEARCH_RANKINGS_FOLDER,
    ranking_json_by_search,
)
from skillmill.sinks.files import get_published_folder
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.archives import read_downloads
from skillmill.streaming.vacancies import stream_vacancy_captures
from tests.support.builders import (
    archive,
    company,
    detail,
    dump_record,
    search,
    stored,
    build_zip,
)
from tests.support.tables import (
    assert_rows_equal,
    make_unreadable,
    collect_rows,
    write_tables,
)

VALID_ARCHIVE = archive(1, build_zip([company('ООО "Нурк"', "61.1")]))
CAPTURES = {
    "api_search_pages": [search(1, ["a", "gone"])],
    "api_vacancy_details": [detail(1, "a", skills=["Go", 'S"Q\nL'])],
}


class InjectedFailure(Exception):
    """Raised by these tests to simulate a job failure."""


def inject_failure_after(patch, target, name, calls=1):
    """Patch a callable to complete ``calls`` calls, raising instead of returning from the last."""
    original, results = getattr(target, name), []

    def failing_wrapper(*args, **kwargs):
        if len(results) < calls:
            results.append(original(*args, **kwargs))
        if len(results) == calls:
            raise InjectedFailure
        return results[-1]

    patch.setattr(target, name, failing_wrapper)


def list_merged_folders(warehouse, table):
    return {
        path.name
        for path in Path(
            resolve_filesystem(warehouse.path("merged", table))[1]
        ).iterdir()
    }


def test_late_duplicate_and_interrupted_appends_count_once(
    spark, tmp_path, warehouse, monkeypatch
):
    def append_vacancies(*row_ids):
        return write_tables(
            tmp_path, stored_vacancies=[stored(n, "Нурк", "Go") for n in row_ids]
        )

    data = append_vacancies(10, 20, 30)
    assert_rows_equal(
        incremental_skill_counts(spark, data.dir, warehouse), [("Нурк", "Go", 3, 10)]
    )
    make_unreadable(data, "stored_vacancies")
    append_vacancies(5, 20, 25, 40)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure_after(patch, MergeTable, "merge")
        incremental_skill_counts(spark, data.dir, warehouse)
    totals_df = incremental_skill_counts(spark, data.dir, warehouse, appends=1)
    assert_rows_equal(totals_df, [("Нурк", "Go", 6, 5)])


def test_incremental_merge_processes_only_new_rows(spark, tmp_path, warehouse):
    def ingest_batch(batch_no):
        archive_row = archive(
            batch_no, build_zip([company("new", "61", inn=str(batch_no))])
        )
        details = [detail(batch_no, f"url {batch_no}")]
        data = write_tables(
            tmp_path, registry_archives=[archive_row], api_vacancy_details=details
        )
        for upsert in (upsert_registry, upsert_vacancies):
            assert upsert(spark, data.dir, warehouse, batches=1).count() == batch_no
        make_unreadable(
            data, "registry_records", "registry_archives", "api_vacancy_details"
        )
        return [list_merged_folders(warehouse, table) for table in table_names]

    table_names = ["current_companies", "open_vacancies"]
    for table, before, after in zip(table_names, ingest_batch(1), ingest_batch(2)):
        new_paths = (
            warehouse.path("merged", table, folder) for folder in after - before
        )
        assert spark.read.parquet(*new_paths).count() == 1


def test_ranking_resumes_after_failure_in_each_stage(
    spark, tmp_path, warehouse, monkeypatch
):
    old_rows = [stored(1, "Нурк", "Go")]
    data = write_tables(
        tmp_path,
        registry_archives=[VALID_ARCHIVE],
        stored_vacancies=old_rows,
        **CAPTURES,
    )
    for step in [
        "import_vacancies",
        "land",
        "append_companies",
        "load_first_page_vacancies",
    ]:
        with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
            inject_failure_after(patch, job, step)
            job.resume_skill_ranking(spark, data.dir, warehouse)
    make_unreadable(data, "registry_archives", "stored_vacancies", *CAPTURES)
    resumed_df = job.resume_skill_ranking(spark, data.dir, warehouse)
    assert_rows_equal(resumed_df, [("Go", 2, 1), ('S"Q\nL', 1, 1)])
    assert warehouse.row_count("companies") == 1


@pytest.mark.parametrize("stage", ["filter", "vacancies"])
def test_incomplete_stage_cannot_be_skipped(spark, tmp_path, warehouse, stage):
    with pytest.raises(MissingStageError):
        job.telecom_skill_ranking(
            spark, tmp_path, warehouse, stages=job.Stages(**{stage: False})
        )


def test_corrupt_download_preserves_last_published_ranking(spark, tmp_path, warehouse):
    truncated_archive = archive(2, VALID_ARCHIVE["content"][:-30])
    data = write_tables(
        tmp_path, registry_archives=[VALID_ARCHIVE, truncated_archive], **CAPTURES
    )
    downloads_df = read_downloads(spark, data.dir, "registry_archives")
    valid_df = downloads_df.filter("archive_id = 1")
    assert refresh_ranking(valid_df, data.dir, warehouse) == (
        "published",
        None,
        1,
        1,
        2,
        2,
    )
    assert refresh_ranking(downloads_df, data.dir, warehouse) == (
        "stopped",
        2,
        1,
        2,
        2,
        2,
    )
    with pytest.raises(CorruptArchiveError, match="archive 2"):
        stages = job.Stages(land=False, vacancies=False)
        job.telecom_skill_ranking(
            spark, data.dir, warehouse, stages=stages, strict=True
        )


def test_removed_search_leaves_no_stale_ranking_file(spark, tmp_path, warehouse):
    for text in ("old", "new"):
        data = write_tables(
            tmp_path / text,
            registry_records=[dump_record(1, 'АО "Нурк"', "61")],
            stored_vacancies=[stored(1, "Нурк", text, search_text=text)],
        )
        ranking_json_by_search(spark, data.dir, warehouse)
    published_dir = Path(
        resolve_filesystem(
            get_published_folder(warehouse.path(SEARCH_RANKINGS_FOLDER))
        )[1]
    )
    assert [json.loads(file.read_text()) for file in published_dir.iterdir()] == [
        {"new": 1}
    ]


def test_skipped_links_accumulate_by_load(spark, tmp_path, warehouse):
    data = write_tables(tmp_path, **CAPTURES)
    for _ in range(2):
        load_first_page_vacancies(spark, data.dir, warehouse)
    skipped_counts_df = (
        warehouse.read("vacancies_skipped").groupBy("load_id", "url").count()
    )
    assert_rows_equal(skipped_counts_df.drop("load_id"), [("gone", 1)] * 2)


def test_stream_raises_schema_mismatch_on_batch_tables(spark, tmp_path, warehouse):
    data = write_tables(tmp_path, **CAPTURES)
    capture_rejects(spark, data.dir, warehouse)
    with pytest.raises(SchemaMismatchError, match="capture_rejects"):
        stream_vacancy_captures(spark, data.dir, warehouse)


def test_surrogate_keys_are_stable_across_failures_and_reruns(
    spark, tmp_path, warehouse, monkeypatch
):
    initial_rows = [
        stored(5, "АО Нурк", "Go, , Go"),
        stored(6, None, "SQL"),
        stored(7, "Волт", None),
    ]
    data = write_tables(tmp_path, stored_vacancies=initial_rows)
    initial_result = collect_rows(
        build_vacancy_star_schema(spark, data.dir, warehouse, loads=1)
    )
    assert sorted(tuple(row.values()) for row in initial_result) == [
        (5, 0, 2, "Нурк", 2, "Go"),
        (5, 1, 2, "Нурк", 1, ""),
        (5, 2, 2, "Нурк", 2, "Go"),
        (6, 0, None, None, 3, "SQL"),
    ]

    write_tables(tmp_path, stored_vacancies=[stored(1, "", "Ada, SQL"), *initial_rows])
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure_after(patch, Warehouse, "append", calls=3)
        build_vacancy_star_schema(spark, data.dir, warehouse, loads=1)
    rerun_df = build_vacancy_star_schema(spark, data.dir, warehouse, loads=1)
    assert_rows_equal(
        rerun_df, [(1, 0, 3, "", 4, "Ada"), (1, 1, 3, "", 3, "SQL"), *initial_result]
    )
    assert warehouse.row_count("fact_vacancy") == warehouse.row_count("dim_skill") == 4
