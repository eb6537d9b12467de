"""Change tracking for vacancies that are edited, closed and reopened between fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, lit, stack, struct

from skillmill.functions.skills import skills_to_text
from skillmill.operators.batches import split_by_key_range
from skillmill.operators.ordering import (
    RunningAggregate,
    latest_per_key,
    with_running_aggregates,
)
from skillmill.plans.captures.vacancies import (
    VACANCY_COLUMNS,
    accepted,
    parse_api_details,
)
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import (
    CAPTURE_ORDER,
    HTTP_NOT_FOUND,
    HTTP_OK,
    deduplicate_captures,
)
from skillmill.sources.intake import ingest_new_files
from skillmill.sources.tables import VACANCY_FIELDS, read_table, table_path


def vacancy_skill_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills added to or removed from a vacancy since its previous accepted capture."""
    details = accepted(
        parse_api_details(read_table(spark, data_dir, "api_vacancy_details"))
    )
    captures = deduplicate_captures(details.select("url", *CAPTURE_ORDER, "key_skills"))
    previous_capture = RunningAggregate(F.max, struct(*CAPTURE_ORDER, "key_skills"))
    with_previous = with_running_aggregates(
        captures, ["url"], CAPTURE_ORDER, before=previous_capture
    )
    differences = stack(
        lit(2),
        lit("added"),
        array_except("key_skills", "before.key_skills"),
        lit("removed"),
        array_except("before.key_skills", "key_skills"),
    )
    return with_previous.select("*", differences.alias("change", "skills")).select(
        "capture_id",
        explode("skills").alias("skill"),
        "url",
        col("fetched_at").alias("changed_at"),
        "change",
    )


class OpenVacancies:
    """Table of currently open vacancies. Tolerates out-of-order and duplicate captures.

    A closed vacancy is kept as a tombstone, so a late-arriving older capture cannot reopen it.
    """

    FIELDS = f"url string, capture_id bigint, fetched_at timestamp, {VACANCY_FIELDS}, closed boolean"

    def __init__(self, warehouse: Warehouse):
        self._table = MergeTable(
            warehouse,
            "open_vacancies",
            self.FIELDS,
            lambda df: latest_per_key(df, ["url"], CAPTURE_ORDER),
        )

    def merge(self, captures: DataFrame) -> None:
        """Merge API detail captures: upsert accepted ones and soft-delete on a 404."""
        parsed = parse_api_details(
            captures.filter(col("status").isin(HTTP_OK, HTTP_NOT_FOUND))
        )
        stored_fields = {
            "key_skills": skills_to_text(),
            "closed": col("status") == HTTP_NOT_FOUND,
        }
        updates = parsed.withColumns(stored_fields).filter(
            col("closed") | col("reason").isNull()
        )
        self._table.merge(
            updates.select("url", *CAPTURE_ORDER, *VACANCY_COLUMNS, "closed")
        )

    def compact(self) -> None:
        """Rewrite the table so that reading it is a plain scan."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the latest version of each open vacancy."""
        return self._table.read().filter(~col("closed")).drop("closed")


def upsert_vacancies(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Merge API detail captures into the open vacancies table in batches.

    The load is incremental: a rerun on the same warehouse processes only new input files.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    vacancies = OpenVacancies(warehouse)

    def merge_in_batches(captures: DataFrame) -> None:
        for batch in split_by_key_range(captures, "capture_id", batches):
            vacancies.merge(batch)

    source_args = data_dir, "api_vacancy_details"
    ingest_new_files(
        warehouse,
        "open_vacancies",
        table_path(*source_args),
        read_table(spark, *source_args),
        merge_in_batches,
    )
    return vacancies.read()
