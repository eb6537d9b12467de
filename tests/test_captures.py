"""Test HTML parsing, the collector and the load jobs against their reference implementations."""

from collections import Counter

import pytest

from skillmill.errors import InvalidLinkError, NoLinksError
from skillmill.plans.captures import audits, collector, loads, searches, vacancies
from skillmill.plans.captures.changes import OpenVacancies
from skillmill.sources.captures import read_saved_responses
from skillmill.sources.tables import read_table
from skillmill.streaming.vacancies import stream_vacancy_captures
from tests.support import plain
from tests.support.builders import timestamp_at, detail, search
from tests.support.tables import assert_rows_equal, write_tables

FIELDS = ("company_name", "position", "job_description", "key_skills")


def parse_vacancy_pages(tables):
    return [
        plain.parse_vacancy_page(row)
        for row in plain.captures(tables, "html_vacancy_pages")
    ]


def parse_vacancy_details(tables):
    details = sorted(
        tables.stated("details"), key=lambda r: (r["fetched_at"], r["capture_id"])
    )
    return [row | {"vacancy": [row[field] for field in FIELDS]} for row in details]


def get_api_and_html_captures(tables):
    api_captures = [row | {"source": "api"} for row in parse_vacancy_details(tables)]
    return api_captures + [
        row | {"source": "html"} for row in parse_vacancy_pages(tables)
    ]


def to_stored_fields(row):
    return (*row["vacancy"][:3], ", ".join(row["vacancy"][3]))


def get_expected_html_vacancies(tables):
    latest_by_url = {page["url"]: page for page in parse_vacancy_pages(tables)}
    for capture in plain.captures(tables, "html_search_pages"):
        valid_rows = [
            (capture["capture_id"], link_no, url, *to_stored_fields(latest_by_url[url]))
            for link_no, (_, url) in enumerate(plain.extract_search_page_links(capture))
            if url in latest_by_url and not latest_by_url[url]["reason"]
        ]
        yield from valid_rows[:100]


def test_extracts_links_from_search_pages(spark, tables):
    expected = [
        (capture["capture_id"], link_no, *link)
        for capture in plain.captures(tables, "html_search_pages")
        for link_no, link in enumerate(plain.extract_search_page_links(capture))
    ]
    assert_rows_equal(searches.html_search_links(spark, tables.dir), expected)


def test_parses_vacancies_from_html(spark, tables):
    valid_pages = [page for page in parse_vacancy_pages(tables) if not page["reason"]]
    expected = [
        (page["capture_id"], page["url"], *page["vacancy"]) for page in valid_pages
    ]
    assert_rows_equal(vacancies.vacancies_from_html(spark, tables.dir), expected)


def test_reports_rejected_api_and_html_captures(spark, tables):
    rejects = [row for row in get_api_and_html_captures(tables) if row["reason"]]
    expected = plain.columns(rejects, "source capture_id url status reason")
    assert_rows_equal(vacancies.capture_rejects(spark, tables.dir), expected)


def test_stream_stores_or_rejects_each_capture_exactly_once(spark, tables, warehouse):
    captures = get_api_and_html_captures(tables)
    valid_captures = [row for row in captures if not row["reason"]]
    expected = [
        (row["source"], row["capture_id"], row["url"], *to_stored_fields(row))
        for row in valid_captures
    ]
    assert_rows_equal(stream_vacancy_captures(spark, tables.dir, warehouse), expected)
    assert warehouse.row_count(vacancies.REJECT_TABLE) == len(captures) - len(
        valid_captures
    )


def test_reconciles_html_and_api_vacancies(spark, tables):
    def get_latest_by_vacancy_id(rows):
        valid_rows = (row for row in rows if not row["reason"])
        return {
            row["url"].partition("?")[0].rpartition("/")[2]: row["vacancy"]
            for row in valid_rows
        }

    api = get_latest_by_vacancy_id(parse_vacancy_details(tables))
    html = get_latest_by_vacancy_id(parse_vacancy_pages(tables))
    expected = [
        (vacancy_id, "api" if vacancy_id in api else "html", *[None] * 4)
        for vacancy_id in api.keys() ^ html.keys()
    ]
    for vacancy_id in api.keys() & html.keys():
        name, position, description, skills = api[vacancy_id]
        normalized = [
            *map(plain.spaced, (name, position, plain.parse_html(description).text()))
        ]
        normalized.append(list(map(plain.spaced, skills)))
        expected.append(
            (
                vacancy_id,
                "both",
                *(a == b for a, b in zip(normalized, html[vacancy_id])),
            )
        )
    assert_rows_equal(audits.html_api_reconciliation(spark, tables.dir), expected)


def test_collects_vacancies_from_html(spark, tables):
    assert_rows_equal(
        collector.collect_vacancies_html(spark, tables.dir),
        get_expected_html_vacancies(tables),
    )


def test_collector_summary_includes_every_run(spark, tables, warehouse):
    counts_by_run = Counter(
        ("vacancies_pars", row[0]) for row in get_expected_html_vacancies(tables)
    )
    counts_by_run.update(
        ("vacancies_api", row["run_id"])
        for row in tables.stated("collect_vacancies_api")
    )
    runs = {
        ("vacancies_pars", row["capture_id"])
        for row in tables.rows("html_search_pages")
    }
    runs |= {
        ("vacancies_api", row["run_id"]) for row in tables.rows("api_search_pages")
    }
    summary_df = collector.collect_vacancies_by_mode(spark, tables.dir, warehouse)
    assert_rows_equal(
        summary_df,
        [(*run, counts_by_run[run], counts_by_run[run] < 100) for run in runs],
    )
    for table in ("vacancies_pars", "vacancies_api"):
        assert warehouse.row_count(table) == sum(
            n for run, n in counts_by_run.items() if run[0] == table
        )


def test_collector_modes(spark, tmp_path, warehouse, caplog):
    data = write_tables(
        tmp_path,
        api_search_pages=[search(1, ["a"])],
        api_vacancy_details=[detail(1, "a")],
    )

    def run_and_count_rows(mode):
        collector.collect_vacancies_by_mode(spark, data.dir, warehouse, mode)
        return warehouse.row_count("vacancies_pars"), warehouse.row_count(
            "vacancies_api"
        )

    assert run_and_count_rows("drop") == (None, None)
    assert run_and_count_rows("api") == (None, 1)
    assert "1 runs gave under 100 vacancies" in caplog.text
    assert run_and_count_rows("html") == (0, 1)
    assert run_and_count_rows("neither") == (0, 1)
    assert run_and_count_rows("drop") == (None, None)


def test_run_attempts_fewer_links_as_it_approaches_limit(spark, tmp_path, warehouse):
    missing, valid = ["absent"], ["good"]
    pages = [
        valid * 2,
        *[missing * 5 + valid] * 9,
        missing * 4 + valid * 2,
        ["empty"] + valid * 3,
        valid,
    ]
    data = write_tables(
        tmp_path,
        api_search_pages=[
            search(page_no, urls, page=page_no) for page_no, urls in enumerate(pages)
        ],
        api_vacancy_details=[detail(1, "good"), detail(2, "empty", skills=[])],
    )
    collected_df = collector.collect_vacancies_api(spark, data.dir, warehouse, limit=5)
    assert_rows_equal(
        collected_df.select("page", "item_no"),
        [(0, 0), (0, 1), (10, 4), (11, 1), (11, 2)],
    )
    skip_counts_df = warehouse.read("vacancies_api_skipped").groupBy("reason").count()
    assert_rows_equal(skip_counts_df, [("no_capture", 9 * 5 + 4), ("empty_skills", 1)])


def test_first_page_load_raises_without_links(spark, tmp_path):
    data = write_tables(
        tmp_path, api_search_pages=[search(1, []), search(2, ["a"], page=1)]
    )
    with pytest.raises(NoLinksError):
        loads.load_first_page_vacancies(spark, data.dir)


def test_strict_batches_store_whole_pages_or_fail(spark, tmp_path, warehouse):
    data = write_tables(
        tmp_path,
        api_search_pages=[search(1, ["good", "empty"]), search(2, ["good", "gone"])],
        api_vacancy_details=[
            detail(1, "good"),
            detail(2, "empty", skills=[]),
            detail(3, "gone", status=404),
        ],
    )
    with pytest.raises(InvalidLinkError, match="link gone"):
        loads.strict_api_batches(spark, data.dir, warehouse, fail=True)
    assert not warehouse.exists(loads.STRICT_TABLE)
    loads.strict_api_batches(spark, data.dir, warehouse)
    assert_rows_equal(
        warehouse.read(loads.STRICT_TABLE).select("capture_id", "url"), [(1, "good")]
    )


def test_only_newer_capture_reopens_vacancy(spark, tmp_path, warehouse):
    rows = [
        detail(1, "a", timestamp_at(days=2), 404),
        detail(2, "a", timestamp_at(days=1)),
        detail(3, "a", timestamp_at(days=3)),
    ]
    data = write_tables(tmp_path, api_vacancy_details=rows)
    captures_df = read_table(spark, data.dir, "api_vacancy_details")
    for capture_id, expected_open in [(1, []), (2, []), (3, [(3,)]), (1, [(3,)])]:
        table = OpenVacancies(warehouse)
        table.merge(captures_df.filter(f"capture_id = {capture_id}"))
        assert_rows_equal(table.read().select("capture_id"), expected_open)


def test_parses_saved_responses_as_captures(spark, tmp_path):
    (tmp_path / "17.json").write_text(
        detail(1, "")["body"].replace(", ", ",\n"), encoding="utf-8"
    )
    (tmp_path / "18.json").write_bytes(b"\xff{")
    responses_df = read_saved_responses(
        spark, str(tmp_path), "body", "https://jobs.example/"
    )
    assert_rows_equal(
        vacancies.parse_api_details(responses_df).select(
            "url", "company_name", "reason"
        ),
        [
            ("https://jobs.example/17", "Нурк", None),
            ("https://jobs.example/18", None, "bad_body"),
        ],
    )
