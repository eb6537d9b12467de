"""Create, load and drop the company and vacancy tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.plans.captures.loads import VACANCY_TABLE, VACANCY_TABLE_FIELDS
from skillmill.plans.captures.vacancies import VACANCY_COLUMNS
from skillmill.plans.dictionary.editions import DICTIONARY_TABLE
from skillmill.plans.employers.matching import trade_companies
from skillmill.plans.registry.deliveries import TELECOM_TABLE
from skillmill.plans.registry.records import COMPANY_COLUMNS
from skillmill.runtime import run_concurrently
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.tables import COMPANY_FIELDS, read_table

COMPANY_TABLE = "companies"
COMPANY_TABLE_FIELDS = (
    f"{COMPANY_FIELDS}, okved string, archive_id bigint, member_no int, record_no int"
)


def create_tables(warehouse: Warehouse) -> None:
    """Create the company and vacancy tables if they do not exist."""
    warehouse.create(COMPANY_TABLE, COMPANY_TABLE_FIELDS)
    warehouse.create(VACANCY_TABLE, VACANCY_TABLE_FIELDS)


def drop_tables(
    warehouse: Warehouse,
    companies: bool = False,
    vacancies: bool = False,
    telecom_companies: bool = False,
    activity_codes: bool = False,
) -> None:
    """Drop the selected tables, if they exist, so that a rerun starts clean."""
    drop_flags = {
        COMPANY_TABLE: companies,
        VACANCY_TABLE: vacancies,
        TELECOM_TABLE: telecom_companies,
        DICTIONARY_TABLE: activity_codes,
    }
    warehouse.drop(*(table for table, should_drop in drop_flags.items() if should_drop))


def import_vacancies(vacancies: DataFrame, warehouse: Warehouse) -> int:
    """Append vacancies stored by earlier collection runs."""
    warehouse.create(VACANCY_TABLE, VACANCY_TABLE_FIELDS)
    return warehouse.append(VACANCY_TABLE, vacancies.select("row_id", *VACANCY_COLUMNS))


def load_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    prefix: str = TELECOM_PREFIX,
) -> None:
    """Append the industry's dump records and all stored vacancies, without deduplicating."""
    create_tables(warehouse)
    companies = trade_companies(spark, data_dir, prefix).select(*COMPANY_COLUMNS)
    run_concurrently(
        spark,
        lambda: warehouse.append(COMPANY_TABLE, companies),
        lambda: import_vacancies(
            read_table(spark, data_dir, "stored_vacancies"), warehouse
        ),
    )


def reset_and_reload_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create, load twice, drop and reload both tables, recording row counts after each step.

    Demonstrates that a rerun duplicates the rows and that dropping the tables resets them.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table_stats = []

    def record_row_counts(step: int) -> None:
        for table in (COMPANY_TABLE, VACANCY_TABLE):
            row_count = warehouse.row_count(table)
            table_stats.append(
                {
                    "step": step,
                    "table_name": table,
                    "table_exists": row_count is not None,
                    "row_count": row_count,
                }
            )

    create_tables(warehouse)
    record_row_counts(1)
    load_tables(spark, data_dir, warehouse)
    record_row_counts(2)
    create_tables(warehouse)
    load_tables(spark, data_dir, warehouse)
    record_row_counts(3)
    drop_tables(warehouse, companies=True)
    record_row_counts(4)
    drop_tables(warehouse, companies=True, vacancies=True)
    record_row_counts(5)
    load_tables(spark, data_dir, warehouse)
    record_row_counts(6)
    schema = "step int, table_name string, table_exists boolean, row_count bigint"
    return spark.createDataFrame(pa.Table.from_pylist(table_stats), schema)
