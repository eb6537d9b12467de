"""Tests for non-exact employer name matching and employer similarity search."""

from collections import Counter

from skillmill.plans.employers import evidence, matching, profiles
from skillmill.plans.employers.resolution import resolve_employers_to_companies
from skillmill.plans.skills.reliability import telecom_skills_by_match_rule
from tests.support import plain
from tests.support.builders import archive, company, dump_record, stored, build_zip
from tests.support.tables import assert_rows_equal, collect_rows, write_tables


def name_key(name):
    text = plain.normalize_text(name).replace("ё", "е")
    words = "".join(c if plain.is_word_character(c) else " " for c in text).split()
    return " ".join(
        word for word in words if word not in ("ооо", "ао", "пао", "оао", "зао")
    )


def get_telecom_name_keys(tables):
    telecom_records = [
        row for row in plain.get_dump_records(tables) if plain.is_telecom(row["okved"])
    ]
    return {name_key(row["name"] or "") for row in telecom_records} - {""}


def labels(labeled_pairs):
    columns = ("pair_id", "company_name", "registry_name", "same_company")
    return [
        dict(zip(columns, (pair_id, *pair)))
        for pair_id, pair in enumerate(labeled_pairs)
    ]


def test_normalized_match(spark, tables):
    telecom_keys = get_telecom_name_keys(tables)
    by_name = plain.group_by(
        plain.stored_vacancies(tables), lambda row: row["company_name"]
    )
    expected = [
        (name, key, len(rows), int(key in telecom_keys), int(rows[0]["telecom"]))
        for name, rows in by_name.items()
        if name is not None
        for key in [name_key(name.partition(",")[0])]
    ]
    assert_rows_equal(matching.normalized_name_match(spark, tables.dir), expected)


def test_skill_ranking_with_exact_and_normalized_matching(spark, tables):
    telecom_keys = get_telecom_name_keys(tables)
    normalized_counts = Counter()
    exact_counts = Counter()
    for row in plain.stored_vacancies(tables):
        if name_key((row["company_name"] or "").partition(",")[0]) in telecom_keys:
            normalized_counts.update(plain.pieces(row["key_skills"]))
        if row["telecom"]:
            exact_counts.update(plain.pieces(row["key_skills"]))

    def get_rank(skill):
        return 1 + sum(
            mentions > normalized_counts[skill]
            for mentions in normalized_counts.values()
        )

    expected = [
        (s, normalized_counts[s], exact_counts[s], get_rank(s))
        for s in normalized_counts + exact_counts
    ]
    assert_rows_equal(telecom_skills_by_match_rule(spark, tables.dir), expected)


def test_match_rules_are_evaluated_against_labels(spark, tmp_path):
    name_variants = [
        "ПАО НУРКТЕЛ",
        "ЗАО НУРКТЕЛ",
        "«Нурктел», филиал",
        "Nurktel",
        "НУРКТЕЛЛ",
        None,
    ]
    labeled_pairs = [(variant, 'ООО "НУРКТЕЛ"', True) for variant in name_variants]
    labeled_pairs += [
        ("КАКАО МИР", 'АО "КАКАО МИР"', True),
        ("КАКАО МИР", 'АО "КАКМИР"', False),
    ]
    labeled_pairs += [
        ("НУРК", 'АО "МУРК"', False),
        ("ООО", "АО", False),
        ("НУРК", 'АО "НУРК"', None),
    ]
    data = write_tables(tmp_path, name_match_labels=labels(labeled_pairs))
    assert_rows_equal(
        evidence.match_rule_accuracy(spark, data.dir),
        [
            ("exact", 10, 2, 1 / 2, 1 / 7),
            ("anchored", 10, 2, 1.0, 2 / 7),
            ("fuzzy", 10, 5, 4 / 5, 4 / 7),
            ("normalized", 10, 4, 1.0, 4 / 7),
            ("romanized", 10, 5, 1.0, 5 / 7),
        ],
    )


def test_fuzzy_match_equals_brute_force(spark, tables):
    candidates = {
        name
        for name in plain.get_telecom_names(plain.get_dump_records(tables))
        if len(name) >= 6
    }
    employers = {
        row["employer"] or "" for row in plain.stored_vacancies(tables)
    } - candidates
    expected = []
    for employer in (name for name in employers if len(name) >= 6):
        similar_length_names = (
            name for name in candidates if abs(len(name) - len(employer)) <= 4
        )
        distances = [
            (plain.edit_distance(employer.lower(), name.lower()), name)
            for name in similar_length_names
        ]
        distance, nearest = min(distances, default=(3, None))
        if distance <= 2:
            expected.append((employer, nearest, distance))
    assert_rows_equal(matching.fuzzy_name_match(spark, tables.dir), expected)


def test_similar_employers_approximate_exact_top_five(spark, tables):
    vacancies = [
        row for row in plain.stored_vacancies(tables) if row["employer"] is not None
    ]
    by_employer = plain.group_by(vacancies, lambda row: row["employer"])
    skill_sets = {
        name: {s for row in rows for s in row["skills"]}
        for name, rows in by_employer.items()
    }
    pairs = collect_rows(profiles.similar_employers(spark, tables.dir))
    neighbours = plain.group_by(pairs, lambda row: row["employer"])
    telecom_employers = {row["employer"] for row in vacancies if row["telecom"]}
    assert set(neighbours) <= telecom_employers
    optimal_total = 0
    for name in telecom_employers:
        skills = skill_sets[name]
        exact_scores = {
            o: len(skills & s) / len(skills | s)
            for o, s in skill_sets.items()
            if o != name and skills & s
        }
        optimal_total += sum(sorted(exact_scores.values())[-5:])
        assert len({row["other_employer"] for row in neighbours[name]}) == min(
            5, len(exact_scores)
        )
        assert all(
            row["similarity"] == exact_scores[row["other_employer"]]
            for row in neighbours[name]
        )
    actual_total = sum(
        row["similarity"] for rows in neighbours.values() for row in rows
    )
    assert 0.9 * optimal_total <= actual_total <= optimal_total + 1e-9


def test_resolution_uses_all_match_methods(spark, tmp_path):
    registry = ['ООО "НУРКТЕЛ"', 'АО "НУРКТЕЛ"', 'ООО "СТАРОСВЯЗЬ"', "ЗАО «ЁЛКА ЦЕНТР»"]
    registry += ['ООО "ВОЛТАРИЯ"']
    names = [
        "ООО Нурктел",
        "НУРКТЕЛ, АО",
        "Нурктел",
        "Старосвязь",
        "Elka Tsentr, филиал",
    ]
    names += ["Волтрия", "Волтарий", "Zingo", "Неизвестная", "ООО ", None]
    labeled_pairs = [("Zingo", registry[4], vote) for vote in (True, True, False)]
    labeled_pairs += [
        ("Волтарий", registry[4], False),
        ("ООО Нурктел", registry[4], True),
    ]
    data = write_tables(
        tmp_path,
        registry_records=[
            dump_record(n, name, "61", str(n)) for n, name in enumerate(registry)
        ],
        registry_archives=[
            archive(1, build_zip([company('ООО "НОВОСВЯЗЬ"', "61", "2")]))
        ],
        stored_vacancies=[
            stored(row_id, name, "Go") for row_id, name in enumerate(names)
        ],
        name_match_labels=labels(labeled_pairs),
    )
    resolved_df = resolve_employers_to_companies(spark, data.dir)
    assert_rows_equal(
        resolved_df.select("company_name", "inn", "method", "candidates"),
        [
            ("ООО Нурктел", "0", "name", 1),
            ("НУРКТЕЛ, АО", "1", "name", 1),
            ("Нурктел", "1", "name", 2),
            ("Старосвязь", "2", "former_name", 1),
            ("Elka Tsentr, филиал", "3", "name", 1),
            ("Волтрия", "4", "typo", 1),
            ("Волтарий", None, "unresolved", 0),
            ("Zingo", "4", "verdict", 1),
            ("Неизвестная", None, "unresolved", 0),
            ("ООО ", None, "unresolved", 0),
        ],
    )


def test_resolution_returns_one_row_per_name(spark, tables):
    resolved = collect_rows(resolve_employers_to_companies(spark, tables.dir))
    names = {row["company_name"] for row in tables.rows("stored_vacancies")} - {None}
    assert sorted(row["company_name"] for row in resolved) == sorted(names)
    assert {row["inn"] for row in resolved} <= {
        None,
        *plain.get_company_versions(tables),
    }
    assert all(0 <= row["confidence"] <= 1 for row in resolved)


def test_resolution_accuracy_on_held_out_labels(spark, large_tables, tmp_path):
    matches = [
        row for row in large_tables.rows("name_match_labels") if row["same_company"]
    ]
    matches = [row for row in matches if row["company_name"] and row["registry_name"]]
    data = write_tables(
        tmp_path,
        registry_records=large_tables.rows("registry_records"),
        registry_archives=large_tables.rows("registry_archives"),
        stored_vacancies=[
            stored(row["pair_id"], row["company_name"], "") for row in matches
        ],
    )
    resolved = collect_rows(resolve_employers_to_companies(spark, data.dir))
    inn_by_name = {row["company_name"]: row["inn"] for row in resolved}
    versions_by_inn = plain.get_company_versions(data)
    is_correct = [
        name_key(row["registry_name"])
        in {
            name_key(version["name"] or "")
            for version in versions_by_inn[inn_by_name[row["company_name"]]]
        }
        for row in matches
    ]
    assert sum(is_correct) / len(is_correct) >= 0.88
