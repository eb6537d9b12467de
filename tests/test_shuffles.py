"""Tests for shuffles in multi-step jobs and consistent edge-case results across execution paths."""

from typing import NamedTuple

import pytest

from skillmill.plans.captures.collector import (
    collect_vacancies_api,
    select_paginated_candidates,
)
from skillmill.plans.ranking.upkeep import SkillTotals, incremental_skill_counts
from skillmill.sources.tables import read_table
from tests.support.builders import timestamp_at, detail, search, stored
from tests.support.tables import assert_rows_equal, write_tables


class Shuffle(NamedTuple):
    keys: str
    fields: str


@pytest.fixture
def shuffles(spark, cluster_like, monkeypatch):
    """Return a live view of shuffles in the plans of checkpointed, persisted or written DataFrames."""
    shuffles_by_id = {}

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            walk_plan(node.executedPlan())
        if node.nodeName() == "Exchange":
            partitioning = node.outputPartitioning().toString()
            shuffles_by_id[node.id()] = Shuffle(
                partitioning, node.schema().catalogString()
            )
        for index in range(node.children().size()):
            walk_plan(node.children().apply(index))

    def record_shuffles(method):
        def wrapper(df, *args):
            walk_plan(df._jdf.queryExecution().executedPlan())
            return method(df, *args)

        return wrapper

    df_class = type(spark.range(0))
    monkeypatch.setattr(df_class, "checkpoint", record_shuffles(df_class.checkpoint))
    monkeypatch.setattr(df_class, "persist", record_shuffles(df_class.persist))
    monkeypatch.setattr(
        df_class, "write", property(record_shuffles(df_class.write.fget))
    )
    return shuffles_by_id.values()


def test_vacancy_descriptions_are_shuffled_once(spark, tmp_path, shuffles):
    details = [detail(1, "a"), detail(2, "b")]
    data = write_tables(
        tmp_path, api_search_pages=[search(1, "ab")], api_vacancy_details=details
    )
    assert collect_vacancies_api(spark, data.dir).count() == 2
    assert sum("job_description" in shuffle.fields for shuffle in shuffles) == 1


@pytest.mark.parametrize(
    "threshold, repeats", [("10m", 1), ("1k", 1), ("1k", 40), ("-1", 40)]
)
def test_latest_capture_join_handles_edge_cases(
    spark, tmp_path, cluster_like, threshold, repeats
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    details = [
        detail(1, "edited", timestamp_at(days=2), skills=["new"]),
        detail(2, "edited", timestamp_at(days=1), skills=["old"]),
        detail(3, "closed"),
        detail(4, "closed", status=404),
        *[detail(5, "copied")] * 2,
        detail(5, "same id", skills=["other"]),
        detail(6, "undated", skills=["dated"]),
        detail(7, "undated", None),
        detail(None, "no id"),
        detail(8, None),
    ]
    urls = ["edited"] * repeats + [
        "closed",
        "copied",
        "same id",
        "undated",
        "no id",
        None,
        "none",
    ]
    data = write_tables(
        tmp_path, api_search_pages=[search(1, urls)], api_vacancy_details=details
    )
    other_rows = [
        ("copied", "Go"),
        ("same id", "other"),
        ("undated", "dated"),
        ("no id", "Go"),
    ]
    assert_rows_equal(
        collect_vacancies_api(spark, data.dir).select("url", "key_skills"),
        [("edited", "new")] * repeats + other_rows,
    )


def test_pagination_does_not_shuffle_links(spark, shuffles):
    pages = [(1, 0), (1, 1), (1, 2), (2, 7), (3, None), (None, 0), (None, 1)]
    links = [(*page, item_no, "a", None) for page in pages for item_no in range(2)]
    schema = "run_id bigint, page int, item_no int, url string, reason string"
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    candidates_df = select_paginated_candidates(
        spark.createDataFrame(links, schema), limit=3
    ).checkpoint()
    assert_rows_equal(candidates_df, links[:3] + links[6:])
    assert [shuffle for shuffle in shuffles if "links_before" in shuffle.fields] == []
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    assert_rows_equal(
        select_paginated_candidates(spark.createDataFrame([], schema), limit=3), []
    )


def test_vacancies_with_new_ids_are_not_shuffled_by_id(spark, tmp_path, shuffles):
    data = write_tables(
        tmp_path, stored_vacancies=[stored(n, "Нурк", "Go") for n in range(4)]
    )
    assert_rows_equal(
        incremental_skill_counts(spark, data.dir, appends=2), [("Нурк", "Go", 4, 0)]
    )
    assert (
        shuffles
        and [shuffle for shuffle in shuffles if "(row_id" in shuffle.keys] == []
    )


@pytest.mark.parametrize("appends", [1, 3])
def test_totals_handle_edge_cases_and_employer_skew(
    spark, tmp_path, cluster_like, appends
):
    rows = [
        stored(n, "ООО Нурк" if n % 2 else "Нурк, филиал", "Go, SQL")
        for n in range(10, 40)
    ]
    rows += [rows[0], *[stored(1, "Икс", "Go, , Go")] * 3, stored(50, "Икс", "Go")]
    rows += [stored(2, None, "Go"), stored(3, "Икс", None), stored(4, "", "")]
    conflicting_rows = [stored(5, "Альфа", "C"), stored(5, "Бета", "C")]
    data = write_tables(tmp_path, stored_vacancies=rows + conflicting_rows)
    totals_df = incremental_skill_counts(spark, data.dir, appends=appends)
    expected = [("Нурк", "Go", 30, 10), ("Нурк", "SQL", 30, 10)]
    expected += [("Икс", "Go", 3, 1), ("Икс", "", 1, 1), ("", "", 1, 4)]
    assert_rows_equal(totals_df.filter("skill != 'C'"), expected)
    assert_rows_equal(totals_df.filter("skill = 'C'").drop("employer"), [("C", 1, 5)])


def test_batch_is_shuffled_once_before_skills_are_exploded(
    spark, tmp_path, warehouse, shuffles
):
    data = write_tables(
        tmp_path, stored_vacancies=[stored(n, "Нурк", "Go, C") for n in range(3)]
    )
    totals = SkillTotals(warehouse)
    assert totals.add(read_table(spark, data.dir, "stored_vacancies"))
    assert_rows_equal(totals.read(), [("Нурк", "Go", 3, 0), ("Нурк", "C", 3, 0)])
    (skill_shuffle,) = (shuffle for shuffle in shuffles if "skill" in shuffle.fields)
    assert "key_skills" in skill_shuffle.fields
