"""Train a classifier on labeled pairs to predict whether two names refer to the same company."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_overlap,
    bround,
    coalesce,
    col,
    exp,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    size,
    split,
    xxhash64,
    zip_with,
)

from skillmill.functions.names import comparable_name
from skillmill.functions.text import substring_before
from skillmill.operators.joins import compute_per_distinct_value
from skillmill.runtime import materialize, run_concurrently
from skillmill.sources.tables import read_table

NUM_FOLDS = 4
NUM_FEATURES = 8


def build_pair_features(pairs_df: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Replace the two name columns with similarity ``features`` and a cross-validation ``fold``.

    The fold depends only on the normalized names, so all labels for the same pair of names fall
    into one fold regardless of spelling.
    """
    company_name, registry_name = (
        coalesce(c, lit("")) for c in ("company_name", "registry_name")
    )
    a = col("a")
    b = col("b")
    edit_distance = col("edits")
    words_a = split(a, " ")
    words_b = split(b, " ")
    features = array(
        (edit_distance == 0).cast("double"),
        (edit_distance <= 2).cast("double"),
        least(edit_distance, lit(8)) / 8,
        bround(edit_distance / greatest(length(a), length(b), lit(1)), 1),
        arrays_overlap(words_a, words_b).cast("double"),
        (size(words_a) == size(words_b)).cast("double"),
        (company_name.rlike("[A-Za-z]") != registry_name.rlike("[A-Za-z]")).cast(
            "double"
        ),
        ((a == "") | (b == "")).cast("double"),
    )
    fold = pmod(xxhash64(least(a, b), greatest(a, b)), folds).cast("int")
    keyed_df = compute_per_distinct_value(
        pairs_df,
        "company_name",
        "a",
        lambda name: comparable_name(substring_before(name, ",")),
    )
    return (
        compute_per_distinct_value(keyed_df, "registry_name", "b", comparable_name)
        .fillna("", ["a", "b"])
        .withColumn("edits", levenshtein(a, b))
        .withColumns({"features": features, "fold": fold})
        .drop("company_name", "registry_name", "a", "b", "edits")
    )


def learn_name_match(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Score each name pair with a logistic regression trained on labels from the other folds.

    The features have low cardinality, so training runs on distinct feature vectors weighted by
    count, and its cost does not grow with the number of labeled pairs.
    """
    pairs_df = materialize(
        build_pair_features(read_table(spark, data_dir, "name_match_labels"), folds)
    )
    weighted_examples_df = materialize(
        pairs_df.filter(col("same_company").isNotNull())
        .groupBy("fold", "features", col("same_company").cast("double").alias("label"))
        .count()
    )
    fit_tasks = (
        partial(
            _fit_logistic_regression, weighted_examples_df.filter(col("fold") != fold)
        )
        for fold in range(folds)
    )
    fold_weights = lit(run_concurrently(spark, *fit_tasks))

    terms = zip_with(
        fold_weights[col("fold")], array_append("features", 1.0), lambda w, x: w * x
    )
    score = 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))
    scored_df = pairs_df.select("pair_id", "same_company", score.alias("score"))
    return scored_df.withColumn("predicted", col("score") >= 0.5)


def _fit_logistic_regression(examples: DataFrame) -> list[float]:
    """Fit the model and return its coefficients followed by the intercept.

    If either class is missing, return an intercept-only model of the smoothed base rate.
    """
    label_counts = dict(examples.groupBy("label").agg(F.sum("count")).collect())
    if len(label_counts) < 2:
        return [0.0] * NUM_FEATURES + [
            math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
        ]
    estimator = LogisticRegression(
        weightCol="count", regParam=0.005, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(col("features")))
    )
    return [*model.coefficients.toArray().tolist(), model.intercept]
