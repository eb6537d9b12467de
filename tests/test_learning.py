"""Tests for model outputs: invariants on any dataset, held-out accuracy and data leakage."""

from collections import Counter
from datetime import UTC, date, datetime
from itertools import combinations, product

import pandas as pd
import pytest

from skillmill.learning import roles, synonyms
from skillmill.learning.forecast import forecast_skill_demand
from skillmill.learning.name_match import learn_name_match
from skillmill.learning.roles import cluster_vacancy_roles
from skillmill.learning.suggestions import predict_missing_skills
from skillmill.learning.synonyms import learn_skill_synonyms, find_similar_spellings
from skillmill.learning.trade_classifier import predict_telecom_employers
from skillmill.operators.joins import LookupTable
from tests.support import plain
from tests.support.builders import dump_record, stored
from tests.support.tables import assert_rows_equal, collect_rows, write_tables

OCTOBER = datetime(2023, 10, 1, tzinfo=UTC)


def area_under_curve(rows, label_col):
    pdf = pd.DataFrame(rows).dropna(subset=label_col)
    is_positive = pdf[label_col].astype(bool)
    mean_negatives_outranked = (
        pdf["score"].rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    )
    return mean_negatives_outranked / (~is_positive).sum()


def by(key, df):
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def test_every_name_pair_is_scored(spark, tables):
    predictions = by("pair_id", learn_name_match(spark, tables.dir))
    labels = {
        row["pair_id"]: row["same_company"] for row in tables.rows("name_match_labels")
    }
    assert {
        pair_id: row["same_company"] for pair_id, row in predictions.items()
    } == labels
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    assert all(
        row["predicted"] == (row["score"] >= 0.5) for row in predictions.values()
    )


def test_name_match_accuracy(spark, large_tables):
    predictions = collect_rows(learn_name_match(spark, large_tables.dir).dropna())
    assert sum(
        row["predicted"] == row["same_company"] for row in predictions
    ) >= 0.93 * len(predictions)
    assert area_under_curve(predictions, "same_company") >= 0.95


def test_name_match_has_no_label_leakage(spark, tmp_path):
    def score_with_label(label):
        pairs = [("Нурк", 'АО "НУРК"', label)] * 30
        for n in range(40):
            pairs.append(
                (f"Имя {n}", f'АО "ИМЯ {n}{"" if n % 2 else " ДРУГОЕ"}"', n % 2 == 1)
            )
        columns = ("pair_id", "company_name", "registry_name", "same_company")
        labels = [
            dict(zip(columns, (pair_id, *pair))) for pair_id, pair in enumerate(pairs)
        ]
        data = write_tables(tmp_path / str(label), name_match_labels=labels)
        return by("pair_id", learn_name_match(spark, data.dir))[0]["score"]

    assert score_with_label(True) == pytest.approx(score_with_label(False), abs=1e-9)


def test_every_employer_with_skills_is_scored(spark, tables):
    predictions = by("employer", predict_telecom_employers(spark, tables.dir))
    rows = [
        r
        for r in plain.stored_vacancies(tables)
        if r["skills"] and r["employer"] is not None
    ]
    assert {name: row["telecom"] for name, row in predictions.items()} == {
        row["employer"]: row["telecom"] for row in rows
    }
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_telecom_classifier_auc(spark, large_tables):
    predictions = collect_rows(predict_telecom_employers(spark, large_tables.dir))
    assert area_under_curve(predictions, "telecom") >= 0.82


def test_telecom_classifier_has_no_label_leakage(spark, tmp_path):
    def score_with_activity_code(code):
        data = write_tables(
            tmp_path / code,
            registry_records=[dump_record(0, 'АО "0"', code)],
            stored_vacancies=[
                stored(n, str(n), f"Go, skill {n % 3}") for n in range(30)
            ],
        )
        return by("employer", predict_telecom_employers(spark, data.dir))["0"]["score"]

    assert score_with_activity_code("61") == pytest.approx(
        score_with_activity_code("62"), abs=1e-12
    )


def split_by_time(tables):
    vacancies = plain.stored_vacancies(tables)
    train_rows = [
        row for row in vacancies if row["skills"] and row["fetched_at"] < OCTOBER
    ]
    holdout_rows = [
        row for row in vacancies if not row["skills"] or row["fetched_at"] >= OCTOBER
    ]
    return Counter(skill for row in train_rows for skill in row["skills"]), holdout_rows


def test_suggestions_depend_only_on_position_and_description(spark, tables):
    train_counts, holdout_rows = split_by_time(tables)
    predictions = by("row_id", predict_missing_skills(spark, tables.dir))
    assert {row_id: row["listed"] for row_id, row in predictions.items()} == {
        row["row_id"]: len(row["skills"]) for row in holdout_rows
    }
    rows_by_text = plain.group_by(
        holdout_rows, lambda r: (r["position"] or "", r["job_description"] or "")
    )
    for rows in rows_by_text.values():
        (suggested,) = {tuple(predictions[row["row_id"]]["suggested"]) for row in rows}
        assert (
            len(suggested)
            == len(set(suggested) & set(train_counts))
            == min(5, len(train_counts))
        )


def test_suggestions_outperform_popularity_baseline(spark, large_tables):
    train_counts, holdout_rows = split_by_time(large_tables)
    predictions = by("row_id", predict_missing_skills(spark, large_tables.dir))
    hits = sum(
        len(row["skills"] & set(predictions[row["row_id"]]["suggested"]))
        for row in holdout_rows
    )
    assert hits >= 3 * sum(
        len(row["skills"] & set(dict(train_counts.most_common(5))))
        for row in holdout_rows
    )


def test_suggestions_use_rare_description_words_as_features(spark, tmp_path):
    train_fields = {"fetched_at": datetime(2023, 1, 1, tzinfo=UTC)}
    rows = [
        stored(n, "x", "A, B, C, D, E", job_description="we work", **train_fields)
        for n in range(900)
    ]
    rows.append(
        stored(
            -1, "x", "Fortran", job_description="we work on glaciers", **train_fields
        )
    )
    rows.append(stored(-2, "x", None, job_description="Glaciers! We work."))
    predictions_df = predict_missing_skills(
        spark, write_tables(tmp_path, stored_vacancies=rows).dir
    )
    assert_rows_equal(predictions_df, [(-2, 0, ["Fortran", "A", "B", "C", "D"])])


def test_roles_with_rare_skills_form_separate_clusters(spark, tmp_path):
    common_skills = ", ".join(f"common {n}" for n in range(4200))
    skill_lists = [common_skills] * 9 + [
        f"{r}1, {r}2, {r}3, {r} {n}" for r in "ab" for n in range(4)
    ]
    rows = [stored(row_id, "x", skills) for row_id, skills in enumerate(skill_lists)]
    data = write_tables(tmp_path, stored_vacancies=rows)
    assignments = by("row_id", cluster_vacancy_roles(spark, data.dir, roles=3))
    clusters = plain.group_by(
        sorted(assignments), lambda row_id: assignments[row_id]["cluster"]
    ).values()
    assert sorted(clusters) == [[*range(9)], [*range(9, 13)], [*range(13, 17)]]


def test_centroids_are_joined_per_block_not_per_vacancy(spark, tmp_path, monkeypatch):
    join_row_counts = []
    original_join = LookupTable.join

    def spy_join(lookup, rows, how):
        if lookup.on == ["skill"]:
            join_row_counts.append(rows.count())
        return original_join(lookup, rows, how)

    monkeypatch.setattr(LookupTable, "join", spy_join)
    skill_lists = [
        [f"{r}{n}" for n in subset]
        for r in "ab"
        for subset in combinations(range(16), 12)
    ]
    rows = [
        stored(row_id, "x", ", ".join(skills))
        for row_id, skills in enumerate(skill_lists)
    ]
    data = write_tables(tmp_path, stored_vacancies=rows)
    assignments = by("row_id", cluster_vacancy_roles(spark, data.dir, roles=2))
    clusters = plain.group_by(
        sorted(assignments), lambda row_id: assignments[row_id]["cluster"]
    ).values()
    assert sorted(clusters) == [[*range(1820)], [*range(1820, 3640)]]
    assert max(join_row_counts) <= 32 * spark.sparkContext.defaultParallelism


def test_role_clusters_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, request
):
    skill_lists = [
        ", ".join(subset)
        for subset in combinations(["a,", " b", "я", "C#", "e f", "g"], 3)
    ]
    rows = [
        stored(row_id, "x", skills)
        for row_id, skills in enumerate(skill_lists + skill_lists[:5] * 3)
    ]
    data = write_tables(tmp_path, stored_vacancies=rows)
    expected = collect_rows(cluster_vacancy_roles(spark, data.dir, roles=3))
    request.getfixturevalue("cluster_like")
    monkeypatch.setattr(roles, "BLOCK_BYTES", 1)
    assert_rows_equal(cluster_vacancy_roles(spark, data.dir, roles=3), expected)


def test_identical_skill_sets_share_a_cluster(spark, tables):
    assignments = by("row_id", cluster_vacancy_roles(spark, tables.dir))
    rows = [row for row in plain.stored_vacancies(tables) if row["skills"]]
    skill_counts = {row["row_id"]: len(row["skills"]) for row in rows}
    assert {
        row_id: row["skills"] for row_id, row in assignments.items()
    } == skill_counts
    for group in plain.group_by(rows, lambda row: frozenset(row["skills"])).values():
        (cluster,) = {assignments[row["row_id"]]["cluster"] for row in group}
        assert 0 <= cluster < 16


def test_role_clustering_reduces_sum_of_squared_errors(spark, large_tables):
    def compute_sse(rows):
        counts = Counter(skill for row in rows for skill in row["skills"]).values()
        return sum(count - count**2 / len(rows) for count in counts)

    assignments = by("row_id", cluster_vacancy_roles(spark, large_tables.dir))
    rows = [row for row in plain.stored_vacancies(large_tables) if row["skills"]]
    clusters = plain.group_by(rows, lambda row: assignments[row["row_id"]]["cluster"])
    assert sum(map(compute_sse, clusters.values())) <= 0.88 * compute_sse(rows)


def compute_monthly_shares(tables):
    shares = Counter()
    vacancies = plain.stored_vacancies(tables)
    rows_by_month = plain.group_by(
        vacancies, lambda row: row["fetched_at"].date().replace(day=1)
    )
    for month, rows in rows_by_month.items():
        for skill, count in Counter(
            skill for row in rows for skill in row["skills"]
        ).items():
            shares[skill, month] = count / len(rows)
    return shares


def test_forecast_covers_common_skills_and_ignores_future_rows(spark, tables, tmp_path):
    shares, (train_counts, _) = compute_monthly_shares(tables), split_by_time(tables)
    forecast_df = forecast_skill_demand(spark, tables.dir)
    skill_months = [
        (s, date(2023, month, 1))
        for s in train_counts
        if train_counts[s] >= 20
        for month in (10, 11, 12)
    ]
    assert_rows_equal(
        forecast_df.drop("forecast_share"),
        [(*key, shares[key]) for key in skill_months],
    )
    assert all(0 <= row["forecast_share"] <= 1 for row in collect_rows(forecast_df))

    train_rows = [
        row for row in tables.rows("stored_vacancies") if row["fetched_at"] < OCTOBER
    ]
    train_only_forecast_df = forecast_skill_demand(
        spark, write_tables(tmp_path, stored_vacancies=train_rows).dir
    )
    assert_rows_equal(
        train_only_forecast_df.drop("actual_share"),
        collect_rows(forecast_df.drop("actual_share")),
    )


def test_forecast_outperforms_naive_baseline(spark, large_tables):
    shares = compute_monthly_shares(large_tables)
    rows = collect_rows(forecast_skill_demand(spark, large_tables.dir))
    error = sum(abs(row["forecast_share"] - row["actual_share"]) for row in rows)
    baseline_error = sum(
        abs(shares[row["skill"], date(2023, 9, 1)] - row["actual_share"])
        for row in rows
    )
    assert error < 0.9 * baseline_error


def test_synonyms_require_lexical_and_context_similarity(spark, tmp_path):
    data_skills = [
        "Kafka",
        "Kafka",
        "Apache Kafka",
        "Кафка",
        "ML",
        "ML",
        "Machine Learning",
    ]
    skill_lists = [f"{skill}, Spark, SQL" for skill in data_skills]
    skill_lists += ["C, Linux", "C++, Linux", "Spark Plugs, Engines"]
    rows = [
        stored(row_id, "x", skills) for row_id, skills in enumerate(skill_lists * 5)
    ]
    synonyms_df = learn_skill_synonyms(
        spark, write_tables(tmp_path, stored_vacancies=rows).dir
    )
    assert_rows_equal(
        synonyms_df.where("skill != canonical_skill").drop(
            "context_similarity", "mentions"
        ),
        [
            ("Apache Kafka", "Kafka", 20, 3),
            ("Кафка", "Kafka", 20, 3),
            ("Machine Learning", "ML", 15, 4),
        ],
    )


def test_merges_abbreviations_but_not_related_skills(spark, tmp_path):
    backend_skills = [
        "PostgreSQL",
        "Kubernetes",
        "JavaScript",
        "SQL",
        "MS SQL",
        "Oracle SQL",
    ] * 6
    backend_skills += ["Postgres", "K8s", "JS"] * 2
    skill_lists = [f"{skill}, Linux, Git" for skill in backend_skills]
    skill_lists += [
        "React, CSS, HTML",
        "React Native, CSS, HTML",
        "React, React Native, CSS, HTML",
    ] * 6
    rows = [stored(row_id, "x", skills) for row_id, skills in enumerate(skill_lists)]
    synonyms_df = learn_skill_synonyms(
        spark, write_tables(tmp_path, stored_vacancies=rows).dir
    )
    assert_rows_equal(
        synonyms_df.where("skill != canonical_skill").select(
            "skill", "canonical_skill"
        ),
        [("Postgres", "PostgreSQL"), ("K8s", "Kubernetes"), ("JS", "JavaScript")],
    )


def test_merges_rare_spellings_when_popular_skills_share_trigrams(spark, tmp_path):
    # Synthetic skill names, each containing one trigram from the rare pair.
    popular_skills = [
        f"{prefix}{'postgresql'[n : n + 3]}"
        for n in range(8)
        for prefix in ("Wuzzy", "Kvix")
    ]
    skill_lists = [f"{skill}, Excel" for skill in popular_skills * 9]
    skill_lists += [
        f"{skill}, Linux, Git" for skill in ["PostgreSQL"] * 4 + ["Postgres"] * 2
    ]
    rows = [stored(row_id, "x", skills) for row_id, skills in enumerate(skill_lists)]
    synonyms_df = learn_skill_synonyms(
        spark, write_tables(tmp_path, stored_vacancies=rows).dir
    )
    assert_rows_equal(
        synonyms_df.where("skill != canonical_skill").drop(
            "context_similarity", "mentions", "rank"
        ),
        [("Postgres", "PostgreSQL", 6)],
    )


def test_similar_spellings_include_all_pairs_across_tiles(
    spark, cluster_like, monkeypatch
):
    monkeypatch.setattr(synonyms, "TILE_KEYS", 20)
    words = [
        "".join(letters)
        for size in range(4, 9)
        for letters in product("aя", repeat=size)
    ]
    keys = words + [f"{word}{digit}" for word in words[::9] for digit in "12"]
    rows = sorted((i % 7, key, key) for i, key in enumerate(keys))
    trigrams = {
        key: {key[n : n + 3] for n in range(len(key) - 2)} for _, key, _ in rows
    }
    expected = [
        (a, b, 0)
        for a, b in combinations(trigrams, 2)
        if a.strip("aя") == b.strip("aя")
        and 5 * len(trigrams[a] & trigrams[b]) >= 3 * len(trigrams[a] | trigrams[b])
    ]
    skills_df = spark.createDataFrame(
        rows, "mentions bigint, skill_key string, skill string"
    )
    assert_rows_equal(find_similar_spellings(skills_df), expected)


def test_merges_toolkit_variants_into_base_skill(spark, large_tables):
    synonym_rows = collect_rows(learn_skill_synonyms(spark, large_tables.dir))
    toolkit_skills = {
        row["skill"] for row in synonym_rows if row["skill"].endswith(" Toolkit")
    }
    merged = {
        r["skill"]: r["canonical_skill"]
        for r in synonym_rows
        if r["skill"] != r["canonical_skill"]
    }
    assert toolkit_skills and merged == {
        skill: skill.removesuffix(" Toolkit") for skill in toolkit_skills
    }


def test_merging_synonyms_preserves_total_mentions(spark, tables):
    synonym_rows = collect_rows(learn_skill_synonyms(spark, tables.dir))
    counts = plain.ranking(row["key_skills"] for row in tables.rows("stored_vacancies"))
    valid_skill_counts = [
        n for skill, n in counts if any(c.isalnum() or c in "+#" for c in skill)
    ]
    merged_counts = {
        row["canonical_skill"]: row["merged_mentions"] for row in synonym_rows
    }
    assert sum(merged_counts.values()) == sum(valid_skill_counts)
