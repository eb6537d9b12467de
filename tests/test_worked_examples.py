"""Tests against hand-computed results on synthetic data with ties, nulls and boundary values."""

import json
from datetime import date

import pytest

from skillmill.cli import get_default_jobs
from tests.support.builders import (
    build_activity_data,
    timestamp_at,
    detail,
    dump_record,
    search,
    stored,
)
from tests.support.tables import assert_rows_equal, write_tables

NURK = 'ООО "НУРК"'
VOLT = 'ПАО "ВОЛТ"'
BANK = 'АО "БАНК"'
QUIET = 'АО "ТИХО"'
JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))
END_OF_JANUARY = timestamp_at(days=31, seconds=-1)
HALF_PAST = timestamp_at(seconds=1800.9)


def codes(*secondary_codes):
    return [{"КодОКВЭД": code} for code in secondary_codes]


def record(record_id, name, data, inn):
    return dump_record(record_id, name, None, inn) | {"data": json.dumps(data)}


def page(page_count, *urls):
    return {
        "body": json.dumps(
            {"pages": page_count, "items": [{"url": url} for url in urls]}
        )
    }


def build_ranked_rows(group, *entries):
    return [(group, rank, *entry) for rank, entry in enumerate(entries, 1)]


REGISTRY = [
    dump_record(1, NURK, "61.10.1", "1"),
    dump_record(2, VOLT, "61.2", "2"),
    record(
        3,
        VOLT,
        build_activity_data("62.01", codes("61.3", "61.1", "61.3", "46.61")),
        "3",
    ),
    record(4, BANK, build_activity_data("64.19", codes("61.9")[0]), "4"),
    record(5, QUIET, {"СвОКВЭД": {"СвОКВЭДДоп": codes("61.1")}}, "5"),
    record(6, NURK, build_activity_data("61.10.1", codes("61.2")), "1"),
    dump_record(7, None, None, "") | {"data": "{"},
    dump_record(8, " ", "62x0", "8"),
    dump_record(9, 'АО "ПУСТО"', "", "9"),
    record(10, NURK, {"СвОКВЭД": 1}, ""),
]
TREE = {"J": None, "61": "J", "61.1": "61", "61.10.1": "61.1", "61.2": "61"}
TREE |= {"62.01": "62", "64": "K"}
DICTIONARY = [
    {"code": code, "parent_code": TREE[code], "section": "J", "name": f"#{code}"}
    for code in [*TREE, "61"]
]
VACANCIES = [
    stored(1, "ООО НУРК", "Go, SQL, Go", position="Developer (MIDDLE)"),
    stored(
        2,
        "ВОЛТ, филиал",
        "SQL, ",
        position="middle developers",
        fetched_at=END_OF_JANUARY,
    ),
    stored(
        3,
        "ООО НУРК",
        "Go, SQL, Go",
        position="Developer (MIDDLE)",
        fetched_at=timestamp_at(days=31),
    ),
    stored(
        4, "ВОЛТ", "Ada", position="Junior/Senior", fetched_at=timestamp_at(days=91)
    ),
    stored(5, "БАНК", "SQL, Cobol", position="middle developer"),
    stored(6, "ТИХО", None),
    stored(7, "", ""),
    stored(8, None, "Go", source="html"),
    stored(9, "нурк", None),
    stored(10, "ТИХО", ""),
]
SEARCHES = [
    *[search(1, []) | page(3, "a?x=1", None, "b")] * 2,
    search(2, [], page=2, fetched_at=timestamp_at(hours=1)) | page(4, "b", "c"),
    search(3, ["z"], page=2, fetched_at=timestamp_at(hours=2)) | {"status": 403},
    search(4, [], 2, fetched_at=timestamp_at(hours=-1))
    | page("many", "c", "d")
    | {"search_text": "tester"},
    search(5, [], 3) | {"body": '{"items": [{"url": "z"}'},
]
CYRILLIC = {"id": "7", "name": "НУРК"}
LATIN = {"id": "7", "name": "Nurk"}
DETAILS = [
    *[detail(1, "a", timestamp_at(days=1), skills=["Go", "SQL"], employer=CYRILLIC)]
    * 2,
    detail(2, "a", timestamp_at(days=3), skills=[]),
    detail(
        3, "a", timestamp_at(days=4), skills=["SQL", "Ada", "Ada"], employer=CYRILLIC
    ),
    detail(4, "a", timestamp_at(days=6), 404),
    detail(5, "b", HALF_PAST, skills=["SQL"], employer=LATIN),
    detail(6, "b", timestamp_at(days=1), 404),
    detail(7, "b", timestamp_at(days=8), skills=["SQL"], employer=LATIN),
    detail(8, "c", timestamp_at(hours=5), 429),
    detail(9, "c", timestamp_at(hours=5), None),
    detail(10, "e", skills=["SQL", ""], employer=LATIN | {"id": "8"}),
    detail(11, "e", timestamp_at(hours=47), 404),
]

COMBINED_SKILL_COUNTS = [("Go", 4), ("SQL", 3), ("", 1), ("Ada", 1)]
NURK_SKILL_COUNTS = [("Go", 4), ("SQL", 2)]
VOLT_SKILL_COUNTS = [("SQL", 1), ("", 1), ("Ada", 1)]
RECORD_IDS_BY_PREFIX = {
    "6": "123468",
    "61": "126",
    "61.1": "16",
    "61.10.1": "16",
    "62.0": "3",
}

# Maps each job name to (columns to compare, expected rows).
EXPECTED = {
    "validate_registry_records": (
        "*",
        [(5, "no_main_activity"), (9, "no_code"), (10, "no_activity"), (10, "no_inn")]
        + [(7, "no_name"), (7, "no_full_name"), (7, "no_inn"), (7, "bad_data")],
    ),
    "secondary_telecom_companies": (
        "*",
        [
            (3, VOLT, "3", "62.01", ["61.1", "61.3"]),
            (4, BANK, "4", "64.19", ["61.9"]),
            (5, QUIET, "5", None, ["61.1"]),
        ],
    ),
    "filter_registry_by_prefixes": (
        "prefix record_id",
        [
            (prefix, int(digit))
            for prefix, ids in RECORD_IDS_BY_PREFIX.items()
            for digit in ids
        ],
    ),
    "resolve_activity_codes": (
        "okved records activity_name match_kind",
        [("61.10.1", 2, "#61.10.1", "exact"), ("61.2", 1, "#61.2", "exact")]
        + [("62.01", 1, "#62.01", "exact"), ("64.19", 1, "#64", "broader")]
        + [("62x0", 1, None, "unknown"), ("", 1, None, "unknown")],
    ),
    "activity_tree_rollup": (
        "*",
        [("J", 0, 3, 2), ("61", 0, 3, 2), ("61.1", 0, 2, 1), ("61.10.1", 2, 2, 1)]
        + [("61.2", 1, 1, 1), ("62.01", 1, 1, 1), ("64", 0, 0, 0)],
    ),
    "ambiguous_registry_names": ("*", [("ВОЛТ", 2, 1, 2)]),
    "api_search_links": (
        "*",
        [
            (1, 0, 1, 0, "a", 3),
            (1, 2, 1, 0, "b", 3),
            (2, 0, 1, 2, "b", 4),
            (2, 1, 1, 2, "c", 4),
        ]
        + [(4, 0, 2, 0, "c", None), (4, 1, 2, 0, "d", None)],
    ),
    "fetch_backlog": (
        "*",
        [
            ("c", 2, timestamp_at(hours=-1), 2, None),
            ("d", 1, timestamp_at(hours=-1), 0, None),
        ],
    ),
    "search_paging_gaps": (
        "*",
        [(1, 2, 4, 2, 4, 3), (2, 1, None, None, 2, 2), (3, 0, None, None, 0, 0)],
    ),
    "search_yield": ("*", [("developer", 113, 4, 3, 2), ("tester", 113, 2, 2, 1)]),
    "vacancy_skill_changes": (
        "*",
        [
            (3, "Ada", "a", timestamp_at(days=4), "added"),
            (3, "Go", "a", timestamp_at(days=4), "removed"),
        ],
    ),
    "find_telecom_vacancies": (
        "row_id company_name",
        [(1, "ООО НУРК"), (3, "ООО НУРК")],
    ),
    "unmatched_employers": (
        "*",
        [("БАНК", 1, "other_activity"), ("ТИХО", 2, "no_main_code")]
        + [("", 1, "not_in_registry"), ("нурк", 1, "not_in_registry")],
    ),
    "match_by_employer_id": (
        "*",
        [("7", "НУРК", 1, 1, 1), ("7", "Nurk", 1, 1, 0), ("8", "Nurk", 1, 0, 0)],
    ),
    "telecom_employer_profiles": (
        "*",
        [
            ("НУРК", 2, 1, 2, timestamp_at(), timestamp_at(days=31), ["Go", "SQL"]),
            ("ВОЛТ", 2, 2, 2, END_OF_JANUARY, timestamp_at(days=91), ["Ada", "SQL"]),
        ],
    ),
    "top_skills_by_activity_class": (
        "*",
        build_ranked_rows("61", *COMBINED_SKILL_COUNTS)
        + build_ranked_rows("62", *VOLT_SKILL_COUNTS)
        + build_ranked_rows("64", ("SQL", 1), ("Cobol", 1)),
    ),
    "top_skills_by_telecom_subcode": (
        "activity_name rank skill mentions",
        [
            *build_ranked_rows("#61", *COMBINED_SKILL_COUNTS),
            *build_ranked_rows("#61.2", *VOLT_SKILL_COUNTS),
        ]
        + [
            *build_ranked_rows("#61.1", *NURK_SKILL_COUNTS),
            *build_ranked_rows("#61.10.1", *NURK_SKILL_COUNTS),
        ],
    ),
    "top_skills_by_seniority": (
        "*",
        build_ranked_rows("middle", *COMBINED_SKILL_COUNTS[:3])
        + [("junior", 1, "Ada", 1), ("senior", 1, "Ada", 1)],
    ),
    "telecom_skill_lift": (
        "*",
        [
            ("Go", 3, 2, 5 / 3),
            ("SQL", 4, 3, 1.875),
            ("Ada", 1, 1, 2.5),
            ("Cobol", 1, 0, 0.0),
        ],
    ),
    "skill_monthly_trend": (
        "*",
        [(JANUARY, "Go", 2, 1, 0, None), (JANUARY, "SQL", 2, 1, 0, None)]
        + [(JANUARY, "", 1, 3, 0, None), (APRIL, "Ada", 1, 1, 0, None)]
        + [(FEBRUARY, "Go", 2, 1, 2, 1), (FEBRUARY, "SQL", 1, 2, 2, 1)],
    ),
    "dedupe_stored_vacancies": (
        "row_id copies last_seen",
        [
            (1, 2, timestamp_at(days=31)),
            (2, 1, END_OF_JANUARY),
            (4, 1, timestamp_at(days=91)),
        ]
        + [(row_id, 1, timestamp_at()) for row_id in range(5, 11)],
    ),
    "telecom_skill_concentration": (
        "*",
        [("Go", 2, 1, "НУРК", 1.0, 1.0), ("SQL", 3, 2, "НУРК", 2 / 3, 1.8)]
        + [("Ada", 1, 1, "ВОЛТ", 1.0, 1.0)],
    ),
    "telecom_ranking_stability": (
        "skill best_rank worst_rank",
        [("Go", 1, 1), ("SQL", 2, 3), ("", 1, 3), ("Ada", 2, 4)],
    ),
    "vacancy_time_to_close": (
        "*",
        [("SQL", 1, 1, 3, 2 / 3), ("SQL", 5, 1, 2, 1 / 3), ("Ada", 5, 1, 1, 0.0)],
    ),
    "stream_fetch_health": (
        "hour_start captures ok blocked gone failed",
        [(timestamp_at(hours=hour), 1, 1, 0, 0, 0) for hour in (-1, 1, 72, 96, 192)]
        + [(timestamp_at(), 2, 2, 0, 0, 0)] * 2
        + [
            (timestamp_at(hours=2), 1, 0, 1, 0, 0),
            (timestamp_at(hours=5), 2, 0, 1, 0, 1),
            (timestamp_at(days=1), 2, 1, 0, 1, 0),
        ]
        + [
            (timestamp_at(hours=47), 1, 0, 0, 1, 0),
            (timestamp_at(days=6), 1, 0, 0, 1, 0),
        ],
    ),
    "stream_skill_demand_windows": (
        "*",
        [
            (timestamp_at(weeks=last_week - week_offset), *counts)
            for last_week, *counts in [
                (0, "Go", 2, 1),
                (0, "SQL", 2, 2),
                (0, "Cobol", 1, 1),
            ]
            + [(4, "Go", 1, 1), (4, "SQL", 2, 2), (13, "Ada", 1, 1)]
            for week_offset in range(4)
        ],
    ),
    "stream_link_fetches": (
        "capture_id url detail_capture_id delay_seconds",
        [
            (1, "a", 1, 86_400),
            (1, "b", 5, 1800),
            (2, "b", None, None),
            (2, "c", None, None),
        ]
        + [(4, "c", None, None), (4, "d", None, None)],
    ),
    "stream_vacancy_lifetimes": (
        "*",
        [
            ("a", 3, timestamp_at(days=1), timestamp_at(days=4), timestamp_at(days=6)),
            ("b", 2, HALF_PAST, timestamp_at(days=8), None),
        ]
        + [("e", 1, timestamp_at(), timestamp_at(), timestamp_at(hours=47))],
    ),
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("market"),
        registry_records=REGISTRY,
        activity_codes=DICTIONARY,
        stored_vacancies=VACANCIES,
        api_search_pages=SEARCHES,
        api_vacancy_details=DETAILS,
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(spark, market, job):
    columns, expected_rows = EXPECTED[job]
    assert_rows_equal(
        get_default_jobs()[job](spark, market.dir).select(*columns.split()),
        expected_rows,
    )
