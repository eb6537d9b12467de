"""Test the command-line interface."""

import json

import pytest

from skillmill import cli
from skillmill.errors import CorruptArchiveError
from tests.support.builders import (
    archive,
    company,
    detail,
    dump_record,
    search,
    build_zip,
)
from tests.support.tables import assert_rows_equal, write_tables

# A synthetic vacancy page.
PAGE = (
    "<p class=vacancy-company-details>Нурк<p class=vacancy-title>Dev<p class=vacancy-description>"
    "a\r\nb<p class=bloko-tag-list><i class=bloko-tag__section_text>CSS</i>"
)


@pytest.fixture
def run(spark, warehouse):
    warehouse_args = ["--warehouse", warehouse.folder, "--database", warehouse.database]
    return lambda *args: cli.run_command(
        spark, cli.parse_arguments([*map(str, args), *warehouse_args])
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ["telecom_skill_ranking", "drop_tables", *cli.get_default_jobs()]
    )


def test_runs_ranking_in_two_steps_then_drops_vacancies(
    spark, tmp_path, warehouse, run
):
    data = write_tables(
        tmp_path / "data",
        registry_archives=[archive(1, build_zip([company('ООО "Нурк"', "62.01")]))],
        api_search_pages=[search(1, ["a"])],
        api_vacancy_details=[detail(1, "a")],
    )

    run(
        "telecom_skill_ranking",
        data.dir,
        "--prefix",
        "62",
        "--no-vacancies",
        "--no-rank",
    )
    output_path = str(tmp_path / "result")
    run(
        "telecom_skill_ranking",
        data.dir,
        "--no-land",
        "--no-filter",
        "--output",
        output_path,
    )
    assert_rows_equal(spark.read.parquet(output_path), [("Go", 1, 1)])
    assert json.loads((tmp_path / "warehouse" / "skill_ranking.json").read_text()) == {
        "Go": 1
    }
    run("drop_tables", "--vacancies")
    assert warehouse.exists("companies") and not warehouse.exists("vacancies")


def test_strict_mode_raises_on_corrupt_archive(tmp_path, run):
    data = write_tables(tmp_path / "data", registry_archives=[archive(7, b"no zip")])
    with pytest.raises(CorruptArchiveError, match="archive 7"):
        run(
            "telecom_skill_ranking", data.dir, "--strict", "--no-vacancies", "--no-rank"
        )


def test_ranking_filters_by_search_text_and_area(spark, tmp_path, warehouse, run):
    html_fields = {"html": "<a class=serp-item__title href=a>", "url": "search"}
    data = write_tables(
        tmp_path / "data",
        registry_records=[dump_record(1, 'АО "Нурк"', "61")],
        api_search_pages=[
            search(1, ["b"], run_id=2) | {"area": 113},
            search(2, ["a"], run_id=1),
            search(3, ["c"], run_id=3) | {"area": 1},
            search(4, ["c"], run_id=4) | {"search_text": "Developer"},
        ],
        api_vacancy_details=[
            detail(n, url, skills=[url, "Go"]) for n, url in enumerate("abc")
        ],
        html_search_pages=[
            search(1, []) | html_fields,
            search(2, []) | html_fields | {"area": 2},
        ],
        html_vacancy_pages=[detail(1, "a") | {"html": PAGE}],
    )
    args = [
        "--search-text",
        "developer",
        "--area",
        113,
        "--output",
        tmp_path / "result",
    ]
    run("rank_collected_skills", data.dir, *args)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        [
            ("api", "Go", 2, 1),
            ("api", "a", 1, 2),
            ("api", "b", 1, 3),
            ("html", "CSS", 1, 1),
        ],
    )
    assert warehouse.row_count("vacancies_api") == 2
    assert json.loads((tmp_path / "warehouse/html_skill_ranking.json").read_text()) == {
        "CSS": 1
    }


def test_reports_load_status_for_every_saved_file(spark, tmp_path, run):
    input_dir = tmp_path / "saved 100%"
    input_dir.mkdir()
    body = detail(1, "")["body"].replace(", ", ",\n")
    files = {
        "1.json": body,
        "a copy.json": body,
        "2.json": "",
        "3.html": PAGE,
        "4 %41.html": "",
    }
    for name, text in (files | {"5.html": "<p>", "notes.txt": "x"}).items():
        (input_dir / name).write_bytes(text.encode())
    run("load_saved_responses", input_dir, "--output", tmp_path / "result")
    vacancy = ("loaded", "Нурк", "Developer", "<p>Work</p>", "Go")
    null_fields = [None] * 4
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        [
            ("1.json", "api", *vacancy),
            ("a copy.json", "api", *vacancy),
            ("2.json", "api", "bad_body", *null_fields),
            ("3.html", "html", "loaded", "Нурк", "Dev", "a\r\nb", "CSS"),
            ("4 %41.html", "html", "bad_body", *null_fields),
            ("5.html", "html", "no_company", *null_fields),
            ("notes.txt", None, "unknown_type", *null_fields),
        ],
    )
