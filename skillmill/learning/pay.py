"""Estimate the minimum salary of every vacancy, training on those that specify one."""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import count

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    pmod,
    regexp_extract_all,
    regexp_replace,
    stddev_pop,
    transform,
    xxhash64,
)

from skillmill.operators.ordering import latest_per_key
from skillmill.plans.captures.vacancies import accepted, parse_api_details
from skillmill.plans.skills.estimates import min_salary_roubles
from skillmill.runtime import run_concurrently, stash
from skillmill.sources.captures import CAPTURE_ORDER
from skillmill.sources.tables import read_table

NUM_FOLDS = 5
FEATURE_COLUMNS = ("position", "job_description", "key_skills")

# Terms are hashed into a fixed number of features, so model size does not grow with the data.
NUM_HASH_FEATURES = 1 << 17

_INTERDECILE_RANGE_STDDEVS = 2.56


def predict_vacancy_pay(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Predict each vacancy's minimum pay in roubles, so comparisons can include those without one.

    Uses the latest accepted capture per URL. ``pay`` is null unless that capture specifies it, and
    ``predicted_pay`` is an out-of-fold prediction from a model that was not trained on the URL.
    """
    details = accepted(
        parse_api_details(read_table(spark, data_dir, "api_vacancy_details"))
    )
    captures = details.select(
        "url", *CAPTURE_ORDER, min_salary_roubles().alias("pay"), *FEATURE_COLUMNS
    )
    return estimate_pay(latest_per_key(captures, ["url"], CAPTURE_ORDER), folds)


def estimate_pay(vacancies: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Return (url, pay, predicted_pay) using cross-fitted lasso regression on log pay.

    Features are the tokens of ``position`` and ``job_description`` plus the ``key_skills``.
    Predictions are clipped to the pay range of the training data; empty texts and unseen words
    get a baseline prediction. Predictions are null only if fewer than two URLs have a finite pay.
    """
    if folds < 2:
        raise ValueError("cross-fitting takes at least two folds")
    featurized = stash(_with_features(vacancies))
    examples = featurized.filter(log("pay") < math.inf).withColumn("label", log("pay"))
    if len(examples.select("url").distinct().take(2)) < 2:
        return featurized.select(
            "url", "pay", lit(None).cast("double").alias("predicted_pay")
        )

    fold = _assign_folds(examples, folds)
    fit_tasks = (
        partial(
            _fit_and_predict,
            examples.filter(fold != fold_id),
            featurized.filter(fold == fold_id),
        )
        for fold_id in range(folds)
    )
    return reduce(DataFrame.union, run_concurrently(vacancies.sparkSession, *fit_tasks))


def _with_features(vacancies: DataFrame) -> DataFrame:
    """Build binary hashed term features, prefixing each term with its source field."""

    def prefix_terms(field: str, terms: Column | str) -> Column:
        prefix = lit(f"{field}:")
        return transform(
            coalesce(terms, array()), lambda term: concat(prefix, lower(term))
        )

    terms = concat(
        prefix_terms("title", _tokenize(col("position"))),
        prefix_terms(
            "text", _tokenize(regexp_replace("job_description", "<[^<>]*>", " "))
        ),
        prefix_terms("skill", "key_skills"),
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        vacancies.select("url", "pay", terms.alias("terms"))
    ).drop("terms")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}+#]+"), 0)


def _assign_folds(examples: DataFrame, folds: int) -> Column:
    """Hash URLs into folds, trying seeds until every fold has a non-empty training set."""
    candidates = (pmod(xxhash64(lit(seed), "url"), folds) for seed in count())
    return next(
        fold for fold in candidates if examples.select(fold).distinct().count() > 1
    )


def _fit_and_predict(examples: DataFrame, held_out: DataFrame) -> DataFrame:
    deciles = percentile_approx("label", [0.1, 0.9])
    num_examples, min_pay, max_pay, stddev, (p10, p90) = examples.agg(
        F.count("*"), F.min("pay"), F.max("pay"), stddev_pop("label"), deciles
    ).first()
    # Use the interdecile range so that one mistyped pay cannot inflate the penalty for all terms.
    scale = (p90 - p10) / _INTERDECILE_RANGE_STDDEVS or stddev
    # A term gets a non-zero coefficient only if its correlation with pay exceeds the noise level.
    lasso = LinearRegression(
        regParam=scale / math.sqrt(num_examples), elasticNetParam=1, tol=1e-3
    )
    predictions = lasso.fit(examples).transform(held_out)
    clipped_pay = least(greatest(exp("prediction"), lit(min_pay)), lit(max_pay))
    return predictions.select("url", "pay", clipped_pay.alias("predicted_pay"))
