"""Load vacancies from a directory of raw responses, one per file, and record each file's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skillmill.functions.skills import skills_to_text
from skillmill.plans.captures.collector import SOURCE_TABLES, TABLE_FIELDS
from skillmill.plans.captures.vacancies import (
    VACANCY_COLUMNS,
    parse_api_details,
    parse_spread_pages,
)
from skillmill.runtime import stash
from skillmill.sinks.reports import append_findings
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import read_saved_responses

REJECTED_FILES_TABLE = "rejected_files"


def parse_saved_responses(files: DataFrame) -> DataFrame:
    """Parse each file into a vacancy or a rejection ``reason``; its extension sets ``source``."""
    is_json, is_html = (
        files.file_name.endswith(extension) for extension in (".json", ".html")
    )
    api = parse_api_details(files.filter(is_json)).withColumn("source", lit("api"))
    pages = files.filter(is_html).withColumnRenamed("body", "html")
    html = parse_spread_pages(pages).withColumn("source", lit("html"))
    unsupported = files.filter(~is_json & ~is_html).withColumn(
        "reason", lit("unknown_type")
    )
    columns = ["file_name", "source", "reason", *VACANCY_COLUMNS]
    parsed = api.select(*columns).union(html.select(*columns))
    parsed = parsed.withColumn("key_skills", skills_to_text())
    return parsed.unionByName(
        unsupported.select("file_name", "reason"), allowMissingColumns=True
    )


def load_saved_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the vacancies from a directory of saved API bodies (.json) and web pages (.html).

    ``data_dir`` is that directory; no capture table is needed. Files that yield no vacancy go to
    table rejected_files with a reason. Returns the outcome of every file recorded in the tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    parsed = stash(parse_saved_responses(read_saved_responses(spark, data_dir, "body")))
    rejects = parsed.filter("reason IS NOT NULL").select(
        "file_name", "source", "reason"
    )
    append_findings(
        warehouse, REJECTED_FILES_TABLE, rejects, "saved files gave no vacancy"
    )

    outcomes = warehouse.read(REJECTED_FILES_TABLE).select(*rejects.columns)
    for source, table in SOURCE_TABLES.items():
        accepted = parsed.filter(parsed.reason.isNull() & (parsed.source == source))
        warehouse.create(table, TABLE_FIELDS[table])
        warehouse.append(table, accepted.select("file_name", *VACANCY_COLUMNS))
        loaded = warehouse.read(table).filter("file_name IS NOT NULL")
        loaded = loaded.withColumns({"source": lit(source), "reason": lit("loaded")})
        outcomes = outcomes.unionByName(
            loaded.select(*parsed.columns), allowMissingColumns=True
        )
    return outcomes.withColumnRenamed("reason", "outcome")
