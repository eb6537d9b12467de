"""Classify whether employers belong to an industry based on the skills they require."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, floor, lit, log, pmod, sqrt, xxhash64

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.operators.joins import lookup_join
from skillmill.plans.employers.profiles import employer_skills
from skillmill.runtime import materialize

NUM_FOLDS = 10
PRIOR_WEIGHT = 20

# Sums use integer thousandths, so they are order-independent and subtracting a fold is exact.
_FIXED_POINT_SCALE = 1_000


def score_employers(skill_counts: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Score the employers in (employer, telecom, skill, vacancies) using cross-fitted naive Bayes.

    A skill's weight is its log-odds ratio for the industry, shrunk towards zero for rare skills.
    Each employer's counts are divided by the square root of their sum, so that a large employer
    does not dominate its class. The model is additive: each fold's model is the total minus that
    fold, so a single aggregation fits all of them.
    """
    skill_counts = materialize(skill_counts)
    employer_totals = skill_counts.groupBy("employer").agg(
        F.sum("vacancies").alias("size")
    )
    fold, mass = col("fold"), col("mass")
    positive_mass = mass * col("telecom")
    features = lookup_join(skill_counts, employer_totals, "employer").select(
        "employer",
        "telecom",
        "skill",
        pmod(xxhash64("employer"), folds).cast("int").alias("fold"),
        ceil(_FIXED_POINT_SCALE * col("vacancies") / sqrt("size")).alias("mass"),
    )
    features = materialize(features)
    sums = [F.sum(positive_mass).alias("in_trade"), F.sum(mass).alias("mass")]
    skill_totals = materialize(features.groupBy("skill", "fold").agg(*sums))
    fold_totals = skill_totals.groupBy("fold").sum("in_trade", "mass").collect()

    def out_of_fold_rate(held_out: int) -> float:
        training = [totals for totals in fold_totals if totals.fold != held_out]
        return (sum(t[1] for t in training) + _FIXED_POINT_SCALE) / (
            sum(t[2] for t in training) + 2 * _FIXED_POINT_SCALE
        )

    def out_of_fold_sum(column: str) -> Column:
        return (
            F.sum(column).over(Window.partitionBy("skill")) - col(column)
        ) / _FIXED_POINT_SCALE

    base_rate = lit([out_of_fold_rate(fold_id) for fold_id in range(folds)])[fold]
    prior = PRIOR_WEIGHT * base_rate
    rate = (out_of_fold_sum("in_trade") + prior) / (
        out_of_fold_sum("mass") + PRIOR_WEIGHT
    )
    log_odds_ratio = floor(
        _FIXED_POINT_SCALE * (_log_odds(rate) - _log_odds(base_rate)) + 0.5
    )
    weights = skill_totals.select("skill", "fold", log_odds_ratio.alias("weight"))
    log_odds = (
        _log_odds(base_rate) + F.sum(mass * col("weight")) / _FIXED_POINT_SCALE**2
    )
    return (
        lookup_join(features, weights, ["skill", "fold"])
        .groupBy("employer", "telecom", "fold")
        .agg((1 / (1 + exp(-log_odds))).alias("score"))
        .drop("fold")
    )


def predict_telecom_employers(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Score how closely each employer's skills match the industry's.

    A high score without the ``telecom`` flag suggests a company that name matching missed.
    """
    return score_employers(employer_skills(spark, data_dir, prefix))


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
