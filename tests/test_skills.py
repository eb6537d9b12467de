"""Test skill analyses against brute-force results and estimates against their error bounds."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from skillmill.plans.skills import estimates, network, trends, wording
from tests.support import plain
from tests.support.builders import (
    archive,
    timestamp_at,
    company,
    dump_record,
    stored,
    build_zip,
)
from tests.support.tables import assert_rows_equal, collect_rows, write_tables


def build_weight_matrix(tables):
    vacancies = plain.stored_vacancies(tables)
    skill_index = {
        skill: n
        for n, skill in enumerate({s for row in vacancies for s in row["skills"]})
    }
    weights = np.zeros((len(skill_index), len(skill_index)))
    for row in vacancies:
        for a, b in permutations(row["skills"], 2):
            weights[skill_index[a], skill_index[b]] += 1
    return skill_index, weights


def test_spelling_variants_are_merged(spark, tables):
    def normalize_skill(skill):
        return "".join(
            c
            for c in plain.normalize_text(skill)
            if plain.is_word_character(c) or c in "+#"
        )

    counts = dict(
        plain.ranking(row["key_skills"] for row in tables.rows("stored_vacancies"))
    )
    expected = [
        (
            key,
            min(group, key=lambda s: (-counts[s], s)),
            len(group),
            sum(map(counts.get, group)),
        )
        for key, group in plain.group_by(counts, normalize_skill).items()
        if key
    ]
    assert_rows_equal(wording.merge_skill_spellings(spark, tables.dir), expected)


def test_skill_counts_use_point_in_time_registry(spark, tables):
    histories_by_name = defaultdict(list)
    for history in plain.get_company_versions(tables).values():
        for name in plain.get_telecom_names(history):
            histories_by_name[name].append(history)
    mentions, vacancy_counts = Counter(), Counter()
    for row in plain.stored_vacancies(tables):
        as_of_histories = [
            [
                v
                for v in history
                if not v["fetched_at"] or v["fetched_at"] <= row["fetched_at"]
            ]
            for history in histories_by_name[row["employer"]]
        ]
        if row["employer"] in plain.get_telecom_names(
            history[-1] for history in as_of_histories if history
        ):
            mentions.update(plain.pieces(row["key_skills"]))
            vacancy_counts.update(set(plain.pieces(row["key_skills"])))
    expected = [
        (skill, count, vacancy_counts[skill]) for skill, count in mentions.items()
    ]
    assert_rows_equal(trends.telecom_skills_as_of(spark, tables.dir), expected)


def test_registry_version_is_effective_from_fetch_timestamp(spark, tmp_path):
    times = {
        "before": timestamp_at(microseconds=-1),
        "leaving": timestamp_at(),
        "away": timestamp_at(hours=1),
        "back": timestamp_at(days=1),
    }
    data = write_tables(
        tmp_path,
        registry_records=[dump_record(1, 'АО "Нурк"', "61")],
        registry_archives=[
            archive(1, build_zip([company('АО "Нурк"', "62")]), times["leaving"]),
            archive(2, build_zip([company('АО "Нурк"', "61")]), times["back"]),
        ],
        stored_vacancies=[
            stored(n, "Нурк", s, fetched_at=times[s]) for n, s in enumerate(times)
        ],
    )
    assert_rows_equal(
        trends.telecom_skills_as_of(spark, data.dir), [("before", 1, 1), ("back", 1, 1)]
    )


def test_skill_pairs_do_not_truncate_long_lists(spark, tmp_path):
    skill_lists = [
        ", ".join(f"s{n}" for n in range(size)) for size in (64, 65, 66, 129, 200, 200)
    ]
    data = write_tables(
        tmp_path,
        stored_vacancies=[stored(n, "x", s) for n, s in enumerate(skill_lists)],
    )
    assert_rows_equal(network.skill_pairs(spark, data.dir), data.stated("skill_pairs"))


def test_itemset_support_counts_each_vacancy_with_identical_skills(spark, tmp_path):
    skill_lists = ["a, b, c"] * 6 + ["c, b, a, a"] * 4 + ["a, b", "c, d", None]
    data = write_tables(
        tmp_path,
        registry_records=[dump_record(1, 'АО "Нурк"', "61")],
        stored_vacancies=[
            stored(row_id, "Нурк", skills) for row_id, skills in enumerate(skill_lists)
        ],
    )
    expected = [("a, b", 2, 11), ("a, c", 2, 10), ("b, c", 2, 10), ("a, b, c", 3, 10)]
    assert_rows_equal(network.frequent_skill_sets(spark, data.dir), expected)


def test_centrality_approximates_exact_pagerank(spark, tables):
    skill_index, weights = build_weight_matrix(tables)
    size = len(skill_index)
    strengths = weights.sum(axis=0)
    transition_matrix = np.where(
        strengths > 0, weights / np.maximum(strengths, 1), 1 / size
    )
    exact = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )
    actual = collect_rows(network.skill_centrality(spark, tables.dir))
    assert sorted(row["skill"] for row in actual) == sorted(skill_index)
    assert sum(row["score"] for row in actual) == pytest.approx(1)
    for row in actual:
        assert row["neighbours"] == np.count_nonzero(weights[skill_index[row["skill"]]])
        assert row["score"] == pytest.approx(
            exact[skill_index[row["skill"]]], rel=0.001
        )


def test_community_detection_recovers_known_clusters(spark, tmp_path, cluster_like):
    stacks = {
        "Go": ["Go", "gRPC", "etcd"],
        "R": ["R", "Stan", "ggplot", "dplyr"],
        "Sole": ["Sole"],
    }
    skill_lists = [", ".join(stack) for stack in stacks.values()] * 5 + ["Go, R"]
    data = write_tables(
        tmp_path,
        stored_vacancies=[stored(n, "x", s) for n, s in enumerate(skill_lists)],
    )
    expected = [
        (skill, label, len(stack)) for label, stack in stacks.items() for skill in stack
    ]
    assert_rows_equal(
        network.skill_communities(spark, data.dir).drop("vacancies"), expected
    )


def test_communities_have_high_modularity_on_large_dataset(spark, large_tables):
    skill_index, weights = build_weight_matrix(large_tables)
    actual = collect_rows(network.skill_communities(spark, large_tables.dir))
    assert sorted(row["skill"] for row in actual) == sorted(skill_index)
    norm_weights = weights / weights.sum()
    modularity = 0
    for rows in plain.group_by(actual, lambda row: row["community"]).values():
        members = [skill_index[row["skill"]] for row in rows]
        modularity += (
            norm_weights[members][:, members].sum() - norm_weights[members].sum() ** 2
        )
    assert modularity > 0.4


def test_approx_employer_counts_are_within_error_bounds(spark, tables):
    employers = defaultdict(set)
    for row in plain.stored_vacancies(tables):
        for skill in row["skills"] if row["employer"] is not None else ():
            for period in ("all", f"{row['fetched_at']:%Y-%m}"):
                employers[skill, period].add(row["employer"])
    actual = collect_rows(estimates.approx_employers_per_skill(spark, tables.dir))
    assert sorted((row["skill"], row["period"]) for row in actual) == sorted(employers)
    exact_counts = np.array(
        [len(employers[row["skill"], row["period"]]) for row in actual]
    )
    errors = abs(np.array([row["employers"] for row in actual]) - exact_counts)
    assert (errors <= np.maximum(0.05 * exact_counts, 1)).mean() >= 0.99
    assert (errors <= np.maximum(0.15 * exact_counts, 2)).all()


def assert_frequent_skills(spark, tables):
    counts = dict(
        plain.ranking(row["key_skills"] for row in tables.rows("stored_vacancies"))
    )
    total = sum(counts.values())
    actual = dict(estimates.approx_frequent_skills(spark, tables.dir).collect())
    assert {skill for skill, count in counts.items() if count >= 0.005 * total} <= set(
        actual
    )
    for skill, estimate in actual.items():
        assert counts[skill] >= 0.004 * total
        assert abs(estimate - counts[skill]) <= 0.001 * total


def test_frequent_skills(spark, tables):
    assert_frequent_skills(spark, tables)


def test_frequent_skills_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    skills = [f"rare {n}" for n in range(99_101)] + ["in"] * 500 + ["out"] * 399
    skill_lists = [", ".join(skills[start::1000]) for start in range(1000)]
    data = write_tables(
        tmp_path,
        stored_vacancies=[stored(n, "x", s) for n, s in enumerate(skill_lists)],
    )
    assert_frequent_skills(spark, data)


def test_salary_quartiles(spark, tables):
    details = sorted(
        tables.stated("details"), key=lambda r: (r["fetched_at"], r["capture_id"])
    )
    salaries_by_skill = defaultdict(list)
    for row in {row["url"]: row for row in details if not row["reason"]}.values():
        salary = plain.parse_json_or_none(row["document"]).get("salary")
        amount = plain.get_nested(salary, "from")
        if (
            plain.get_nested(salary, "currency") == "RUR"
            and type(amount) in (int, float)
            and amount > 0
        ):
            for skill in set(row["key_skills"]) - {""}:
                salaries_by_skill[skill].append(amount)
    actual = collect_rows(estimates.approx_salary_by_skill(spark, tables.dir))
    assert sorted(row["skill"] for row in actual) == sorted(salaries_by_skill)
    for row in actual:
        salaries = np.array(salaries_by_skill[row["skill"]])
        assert row["vacancies"] == len(salaries)
        for quantile, value in [
            (0.25, row["p25"]),
            (0.5, row["p50"]),
            (0.75, row["p75"]),
        ]:
            assert value in salaries
            assert (salaries < value).mean() <= quantile + 0.01
            assert (salaries <= value).mean() >= quantile - 0.01
