"""Tests for the end-to-end ranking job, restart behavior and ranking output files."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from skillmill.errors import MissingStageError, NoLinksError
from skillmill.filesystem import resolve_filesystem
from skillmill.plans.ranking.job import (
    Stages,
    resume_skill_ranking,
    telecom_skill_ranking,
)
from skillmill.plans.ranking.upkeep import SkillTotals, incremental_skill_counts
from skillmill.plans.skills import rankings
from skillmill.sinks.files import get_published_folder
from skillmill.sinks.ranking_json import RANKING_FILE
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.tables import read_table
from tests.support import plain
from tests.support.builders import (
    archive,
    company,
    detail,
    dump_record,
    search,
    stored,
    build_zip,
)
from tests.support.tables import assert_rows_equal, write_tables


def get_local_path(warehouse, name):
    return Path(resolve_filesystem(warehouse.path(name))[1])


def get_matching_skill_texts(tables, vacancies):
    names = plain.get_telecom_names(plain.get_archive_records(tables))
    return [
        row["key_skills"]
        for row in vacancies
        if plain.employer(row["company_name"]) in names
    ]


def get_first_page_vacancies(tables):
    rows = tables.stated("load_first_page_vacancies")
    return sorted(rows, key=lambda row: (row["run_id"], row["item_no"]))


def test_ranking_job_end_to_end(spark, tables, warehouse):
    expected = plain.ranking(
        get_matching_skill_texts(tables, get_first_page_vacancies(tables))
    )
    ranking_df = telecom_skill_ranking(spark, tables.dir, warehouse)
    assert_rows_equal(
        ranking_df, [(*entry, rank) for rank, entry in enumerate(expected, 1)]
    )
    assert (
        get_local_path(warehouse, RANKING_FILE).read_bytes()
        == plain.format_ranking_json(expected).encode()
    )


def test_resumed_job_adds_each_new_vacancy_once(spark, tables, warehouse):
    old_texts = get_matching_skill_texts(tables, plain.stored_vacancies(tables))
    new_texts = get_matching_skill_texts(tables, get_first_page_vacancies(tables))
    expected = plain.ranking(old_texts + new_texts)
    added = Counter(dict(plain.ranking(new_texts)))
    result_df = resume_skill_ranking(spark, tables.dir, warehouse)
    assert_rows_equal(
        result_df, [(skill, mentions, added[skill]) for skill, mentions in expected]
    )
    assert (
        get_local_path(warehouse, RANKING_FILE).read_bytes()
        == plain.format_ranking_json(expected).encode()
    )


def test_failed_stage_write_leaves_no_partial_output(
    spark, tmp_path, warehouse, monkeypatch
):
    captures = {
        "api_search_pages": [search(1, ["a", "b"])],
        "api_vacancy_details": [detail(1, "a"), detail(2, "b", skills=["SQL", "Go"])],
    }
    registry = [archive(1, build_zip([company('ООО "Нурк"', "61.1")]))]
    full_data = write_tables(
        tmp_path / "complete", registry_archives=registry, **captures
    )
    original_append = Warehouse.append

    def fail_at_second_vacancy(self, name, df, *args):
        if name == "vacancies":
            sorted_df = df.repartition(1).sortWithinPartitions("url")
            url = when(col("url") == "a", col("url")).otherwise(
                raise_error("disk full")
            )
            df = sorted_df.withColumn("url", url)
        return original_append(self, name, df, *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Warehouse, "append", fail_at_second_vacancy)
        telecom_skill_ranking(spark, full_data.dir, warehouse)
    assert (warehouse.row_count("companies"), warehouse.row_count("vacancies")) == (
        1,
        0,
    )
    assert not get_local_path(warehouse, RANKING_FILE).exists()

    captures_only = write_tables(tmp_path / "captures", **captures)
    reopened_warehouse = Warehouse(
        spark, warehouse.folder, f"{warehouse.database}_later"
    )
    stages = Stages(land=False, filter=False)
    ranking_df = telecom_skill_ranking(
        spark, captures_only.dir, reopened_warehouse, stages=stages
    )
    assert_rows_equal(ranking_df, [("Go", 2, 1), ("SQL", 1, 2)])


def test_ties_follow_table_order_at_bigint_id_bounds(spark, tmp_path, warehouse):
    min_id, max_id = -(2**63), 2**63 - 1
    data = write_tables(
        tmp_path,
        registry_archives=[archive(1, build_zip([company('ООО "Нурк"', "61")]))],
        stored_vacancies=[stored(min_id, "Нурк", "f, e"), stored(max_id, "Нурк", "d")],
        api_search_pages=[
            search(1, "cb", run_id=min_id),
            search(2, "a", run_id=max_id),
        ],
        api_vacancy_details=[
            detail(n, url, skills=[url]) for n, url in enumerate("abc")
        ],
    )
    resume_skill_ranking(spark, data.dir, warehouse)
    expected = plain.format_ranking_json(dict.fromkeys("fedcba", 1))
    assert get_local_path(warehouse, RANKING_FILE).read_text() == expected


def test_job_fails_before_ranking_when_stage_input_is_missing(
    spark, tmp_path, warehouse
):
    data = write_tables(tmp_path)
    with pytest.raises(MissingStageError):
        telecom_skill_ranking(spark, data.dir, warehouse, stages=Stages(land=False))
    with pytest.raises(NoLinksError):
        telecom_skill_ranking(spark, data.dir, warehouse)
    assert not get_local_path(warehouse, RANKING_FILE).exists()


def test_rank_stored_skills_overwrites_ranking_file(spark, tmp_path, warehouse):
    registry = [
        ('ООО "НУРК"', "61.20"),
        ('ПАО "ВОЛТ"', "61.10"),
        ('АО "БАНК"', "64.19"),
    ]
    registry += [("БЕЗ КАВЫЧЕК", "61.10"), ('ООО "НУРК"', "61.10")]
    vacancies = [
        ("ПАО НУРК", "Python, SQL, Linux"),
        ("НУРК, филиал", "Python, Git"),
        (None, "Go"),
    ]
    vacancies += [
        ('ООО "НУРК"', "Kafka"),
        ("ао волт", "Redis"),
        ("ВОЛТ", "SQL, Python"),
    ]
    data = write_tables(
        tmp_path,
        registry_records=[
            dump_record(record_id, *row) for record_id, row in enumerate(registry)
        ],
        stored_vacancies=[stored(row_id, *row) for row_id, row in enumerate(vacancies)],
    )
    top_skills = [("Python", 3), ("SQL", 2)]
    for options, expected in [
        ({}, [*top_skills, ("Linux", 1), ("Git", 1)]),
        ({"ties": "skill"}, [*top_skills, ("Git", 1), ("Linux", 1)]),
        ({"prefix": "64"}, []),
    ]:
        rankings.rank_stored_skills(spark, data.dir, warehouse, **options)
        assert get_local_path(
            warehouse, RANKING_FILE
        ).read_text() == plain.format_ranking_json(expected)


def test_rankings_by_search(spark, tables, warehouse):
    def get_search_key(row):
        return row["search_text"], 113 if row["area"] is None else row["area"]

    expected = []
    telecom_rows = [row for row in plain.stored_vacancies(tables) if row["telecom"]]
    for key, rows in plain.group_by(telecom_rows, get_search_key).items():
        ranking = plain.ranking(row["key_skills"] for row in rows)
        expected.append((*key, len(ranking), plain.format_ranking_json(ranking)))
    for _ in range(2):
        assert_rows_equal(
            rankings.ranking_json_by_search(spark, tables.dir, warehouse), expected
        )
    published_dir = get_published_folder(
        warehouse.path(rankings.SEARCH_RANKINGS_FOLDER)
    )
    files = Path(resolve_filesystem(published_dir)[1]).iterdir()
    assert sorted(file.read_bytes() for file in files) == sorted(
        r[-1].encode() for r in expected
    )


def test_replayed_batch_is_not_double_counted(spark, tmp_path, warehouse):
    rows = [
        stored(9, "Нурк", "Go, Go"),
        stored(4, "АО Нурк", "Go"),
        stored(5, None, "Go"),
    ]
    data = write_tables(tmp_path, stored_vacancies=rows)
    vacancies_df = read_table(spark, data.dir, "stored_vacancies")
    first_df = vacancies_df.filter("row_id = 9")
    second_df = vacancies_df.filter("row_id < 9")
    assert SkillTotals(warehouse).add(first_df)
    restarted_totals = SkillTotals(warehouse)
    assert restarted_totals.add(second_df)
    restarted_totals.compact()
    assert not restarted_totals.add(first_df)
    assert_rows_equal(restarted_totals.read(), [("Нурк", "Go", 3, 4)])


def test_totals_accumulate_across_incremental_runs(spark, tmp_path, warehouse):
    for row_ids, mentions in [(range(-9, -2), 7), (range(5), 12), ([], 12)]:
        rows = [stored(row_id, "Нурк", "Go") for row_id in row_ids]
        data = write_tables(tmp_path, stored_vacancies=rows)
        totals_df = incremental_skill_counts(spark, data.dir, warehouse)
        assert_rows_equal(totals_df, [("Нурк", "Go", mentions, -9)])
