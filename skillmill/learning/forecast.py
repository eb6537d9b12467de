"""Forecast each common skill's share of vacancies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    months_between,
    posexplode,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from skillmill.functions.dates import utc_month
from skillmill.functions.skills import skills_with_total_marker
from skillmill.operators.joins import LookupTable
from skillmill.runtime import materialize
from skillmill.sources.tables import read_table

FIRST_MONTH = date(2023, 10, 1)

# A slope this many standard errors from zero is shrunk by half.
TREND_SHRINKAGE = 2.0


def forecast_skill_demand(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    months: int = 3,
    min_vacancies: int = 20,
) -> DataFrame:
    """Return forecast and actual skill shares from ``first_month``, training only on earlier rows.

    Fits a linear trend to each skill's monthly shares, weighted by monthly vacancy counts. The
    slope is shrunk according to its sampling variance, so rare skills stay close to their mean.
    """
    start_month = trunc(lit(first_month), "month")
    step, count = col("step"), col("count")
    monthly_counts_df = materialize(
        read_table(spark, data_dir, "stored_vacancies")
        .withColumn(
            "step", months_between(utc_month("fetched_at"), start_month).cast("int")
        )
        .filter(step < months)
        .select("step", explode(skills_with_total_marker()).alias("skill"))
        .groupBy("skill", "step")
        .count()
    )
    monthly_totals = LookupTable(
        monthly_counts_df.filter("skill IS NULL").select("step", count.alias("size")),
        "step",
    )
    moments = [F.sum(col("size") * F.pow(step, power)) for power in range(3)]
    row_count, first_moment, second_moment = (
        m or 0.0 for m in monthly_totals.table.filter(step < 0).agg(*moments).first()
    )
    mean_step = first_moment / row_count if row_count else 0.0
    centered_sum_squares = second_moment - first_moment * mean_step

    train_count = when(step < 0, count)
    fitted_df = (
        monthly_totals.join(monthly_counts_df.filter("skill IS NOT NULL"))
        .groupBy("skill")
        .agg(
            F.sum(train_count).alias("seen"),
            try_divide(F.sum(train_count), lit(row_count)).alias("level"),
            try_divide(
                F.sum(train_count * step) - mean_step * F.sum(train_count),
                lit(centered_sum_squares),
            ).alias("slope"),
            array(
                *(
                    F.max(when(step == month_offset, count / col("size")))
                    for month_offset in range(months)
                )
            ).alias("actual"),
        )
        .filter(col("seen") >= min_vacancies)
    )
    level, slope = col("level"), col("slope")
    scaled_variance = try_divide(
        TREND_SHRINKAGE**2 * level * (1 - level), lit(centered_sum_squares)
    )
    trend = zeroifnull(try_divide(slope**3, slope**2 + scaled_variance))
    forecast = least(greatest(level + trend * (step - mean_step), lit(0.0)), lit(1.0))
    return fitted_df.select("*", posexplode("actual").alias("step", "share")).select(
        "skill",
        add_months(start_month, step).alias("month"),
        zeroifnull("share").alias("actual_share"),
        forecast.alias("forecast_share"),
    )
