"""Find companies that share a name, which makes matching by name ambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.names import short_name
from skillmill.operators.components import connected_components
from skillmill.operators.joins import lookup_join
from skillmill.plans.employers.matching import count_by_employer, read_vacancies
from skillmill.plans.registry.records import with_main_code
from skillmill.runtime import materialize
from skillmill.sources.tables import read_table


def ambiguous_registry_names(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Return the industry's short names shared by several companies, with their vacancy counts."""
    records = read_table(spark, data_dir, "registry_records").filter(col("inn") != "")
    shared_names = (
        with_main_code(records.filter(short_name().isNotNull()))
        .groupBy(short_name().alias("short_name"), "inn")
        .agg(bool_or(col("okved").startswith(prefix)).alias("in_trade"))
        .groupBy("short_name")
        .agg(
            count("*").alias("companies"),
            count_if("in_trade").alias("telecom_companies"),
        )
        .filter("companies >= 2 AND telecom_companies >= 1")
    )
    vacancy_counts = count_by_employer(read_vacancies(spark, data_dir)).toDF(
        "short_name", "vacancies"
    )
    return shared_names.join(vacancy_counts, "short_name", "left").fillna(
        {"vacancies": 0}
    )


def company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies into connected components linked by shared current or former names.

    Each company is linked only to the lowest INN with the same name, so the number of edges per
    name grows linearly rather than quadratically.
    """
    records = read_table(spark, data_dir, "registry_records").filter(col("inn") != "")
    record_names = records.select("record_id", "inn", short_name().alias("short_name"))
    valid_names = record_names.filter("short_name != ''")
    shared_names = (
        valid_names.groupBy("short_name")
        .agg(F.min("inn").alias("first_inn"), F.max("inn").alias("last_inn"))
        .filter("first_inn != last_inn")
        .drop("last_inn")
    )
    edges = lookup_join(valid_names, shared_names, "short_name").filter(
        "inn != first_inn"
    )
    components = materialize(
        connected_components(edges.select("inn", "first_inn").toDF("a", "b"))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_inn"), count("*").alias("group_size")
    )
    group_members = lookup_join(components, groups, "component").withColumnRenamed(
        "node", "inn"
    )
    companies = records.select("inn").distinct().join(group_members, "inn", "left")
    return companies.select(
        "inn",
        coalesce("group_inn", "inn").alias("group_inn"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
