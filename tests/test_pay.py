"""Tests for pay prediction: held-out accuracy, salary edge cases and target leakage."""

import math
from statistics import median

import pytest

from skillmill.learning.pay import predict_vacancy_pay
from skillmill.plans.captures.vacancies import vacancies_from_api
from tests.support.builders import detail
from tests.support.tables import collect_rows, write_tables


def build_salary_capture(capture_id, url, pay, currency="RUR", **fields):
    return detail(capture_id, url, salary={"from": pay, "currency": currency}, **fields)


def collect_pay_estimates(spark, data_dir, captures):
    data = write_tables(data_dir, api_vacancy_details=captures)
    rows = collect_rows(predict_vacancy_pay(spark, data.dir, folds=2))
    assert len({row["url"] for row in rows}) == len(rows)
    return {row["url"]: (row["pay"], row["predicted_pay"]) for row in rows}


def test_estimates_outperform_median_baseline(spark, large_tables):
    rows = collect_rows(predict_vacancy_pay(spark, large_tables.dir))
    assert (
        len(rows)
        == vacancies_from_api(spark, large_tables.dir).select("url").distinct().count()
    )
    assert all(0 < row["predicted_pay"] < math.inf for row in rows)
    labeled_rows = [row for row in rows if row["pay"] is not None]
    median_pay = median(row["pay"] for row in labeled_rows)
    error = sum(abs(row["predicted_pay"] - row["pay"]) for row in labeled_rows)
    assert error <= 0.5 * sum(abs(median_pay - row["pay"]) for row in labeled_rows)


def test_handles_salary_edge_cases_without_target_leakage(spark, tmp_path):
    levels = [("Junior", 50_000), ("Senior", 200_000)]
    captures = [
        build_salary_capture(n, f"v{n}", levels[n % 2][1], name=levels[n % 2][0])
        for n in range(40)
    ]
    captures += [
        captures[0],
        build_salary_capture(50, "text", "90000"),
        build_salary_capture(51, "dollars", 900, "USD", name="Senior"),
        build_salary_capture(52, "zero", 0, name="Junior"),
        build_salary_capture(53, "withdrawn", 70_000),
        build_salary_capture(54, "withdrawn", None),
        build_salary_capture(55, "v1", 1, status=404),
        build_salary_capture(56, "blank", None, name="", description="", skills=[""]),
        build_salary_capture(57, None, None, name="Unheard of"),
    ]
    low_pay_results, high_pay_results = (
        collect_pay_estimates(
            spark,
            tmp_path / str(pay),
            [*captures, build_salary_capture(60, "own", pay)],
        )
        for pay in (10, 1e300)
    )
    assert low_pay_results["own"][1] == pytest.approx(high_pay_results["own"][1])
    assert (low_pay_results["own"][0], low_pay_results["v1"][0]) == (10, 200_000)
    null_pay_urls = {url for url, (pay, _) in low_pay_results.items() if pay is None}
    assert null_pay_urls == {"text", "dollars", "zero", "withdrawn", "blank", None}
    assert low_pay_results["dollars"][1] > 2 * low_pay_results["zero"][1]
    assert all(
        0 < estimate < math.inf
        for _, estimate in [*low_pay_results.values(), *high_pay_results.values()]
    )


@pytest.mark.parametrize(
    "pays, expected",
    [
        ({}, {}),
        ({"a": 5, "b": None}, {"a": (5, None), "b": (None, None)}),
        ({"a": 5, "b": 7}, {"a": (5, 7), "b": (7, 5)}),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, tmp_path, pays, expected):
    captures = [
        build_salary_capture(capture_id, *url_and_pay)
        for capture_id, url_and_pay in enumerate(pays.items())
    ]
    assert collect_pay_estimates(spark, tmp_path, captures) == expected
