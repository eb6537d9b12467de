"""Deduplicate the append-only vacancy table and maintain running totals to keep ranking cheap."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, explode, row_number

from skillmill.functions.skills import mentions
from skillmill.operators.batches import split_by_key_range, filter_new_rows
from skillmill.operators.joins import MIN_SLICE_ROWS, HotKeys
from skillmill.plans.captures.vacancies import VACANCY_COLUMNS
from skillmill.plans.employers.matching import with_employer
from skillmill.runtime import materialize, materialize_with_count, get_parallelism
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.intake import ingest_new_files
from skillmill.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DISTINCT_TABLE = "distinct_vacancies"


def dedupe_stored_vacancies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write deduplicated vacancies with their copy counts and first and last fetch times."""
    warehouse = warehouse or Warehouse.scratch(spark)
    vacancies = read_table(spark, data_dir, "stored_vacancies")
    deduplicated = vacancies.groupBy(*VACANCY_COLUMNS).agg(
        F.min("row_id").alias("row_id"),
        count("*").alias("copies"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    rows_written = warehouse.replace(DISTINCT_TABLE, deduplicated)
    log.info("%d vacancies read, %d written", vacancies.count(), rows_written)
    return warehouse.read(DISTINCT_TABLE).select(
        "row_id",
        "company_name",
        "position",
        "key_skills",
        "copies",
        "first_seen",
        "last_seen",
    )


class SkillTotals:
    """Mention counts per employer and skill, for building rankings without rereading vacancies.

    Processed vacancy ids are stored in the same table, so they are committed atomically with their
    counts. This makes late, out-of-order and duplicate vacancies safe to add.
    """

    FIELDS = "employer string, skill string, row_id bigint, mentions bigint, first_row_id bigint"

    def __init__(self, warehouse: Warehouse):
        self._table = MergeTable(warehouse, "skill_totals", self.FIELDS, self._add_up)

    def add(self, batch: DataFrame) -> bool:
        """Add unprocessed vacancies to the totals; return False if there are none."""
        named_vacancies = batch.filter("company_name IS NOT NULL")
        projected = named_vacancies.select("row_id", "company_name", "key_skills")
        unprocessed = filter_new_rows(projected, self._table.versions(), "row_id")
        new_vacancies, row_count = materialize_with_count(
            with_employer(unprocessed).drop("company_name")
        )
        if not row_count:
            return False
        # Check the ids first so that full rows are shuffled only when there are duplicates.
        if new_vacancies.select("row_id").distinct().count() < row_count:
            new_vacancies = materialize(new_vacancies.dropDuplicates(["row_id"]))
        skill_counts = _count_skills(new_vacancies, row_count)
        changes = skill_counts.unionByName(
            new_vacancies.select("row_id"), allowMissingColumns=True
        )
        return self._table.merge(changes, combined=True)

    def compact(self) -> None:
        """Compact the totals so that reading them is a plain scan."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return the totals across all batches added so far."""
        return self._table.read().filter("row_id IS NULL").drop("row_id")

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("employer", "skill", "row_id").agg(
            F.sum("mentions").alias("mentions"),
            F.min("first_row_id").alias("first_row_id"),
        )


def _count_skills(vacancies: DataFrame, max_rows: int) -> DataFrame:
    """Compute ``mentions`` and ``first_row_id`` per employer and skill.

    ``max_rows`` is an upper bound on the number of vacancies, used to choose the partition count.

    Most employers repeat few skills, so map-side aggregation saves little. Their vacancies are
    shuffled before exploding, which moves far less data than one row per mention, and counted in a
    single sort; a hash aggregate would hold both its partial and final hash tables in the same task.
    Skewed (hot) employers are pre-aggregated map-side and then distributed by skill.
    """

    def explode_mentions(df: DataFrame) -> DataFrame:
        return df.select("employer", explode(mentions()).alias("skill"), "row_id")

    hot_keys = HotKeys(vacancies, ["employer"])
    skewed, non_skewed = (
        hot_keys.split(vacancies) if hot_keys else (vacancies.limit(0), vacancies)
    )
    num_partitions = min(
        get_parallelism(vacancies.sparkSession), 1 + max_rows // MIN_SLICE_ROWS
    )
    window = Window.partitionBy("employer", "skill").orderBy(asc_nulls_last("row_id"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed_counts = (
        explode_mentions(non_skewed.repartition(num_partitions, "employer"))
        .withColumns(
            {
                "mentions": count("*").over(unbounded_window),
                "nth": row_number().over(window),
            }
        )
        .filter(col("nth") == 1)
        .select("employer", "skill", "mentions", col("row_id").alias("first_row_id"))
    )
    skewed_counts = (
        explode_mentions(skewed)
        .groupBy("employer", "skill")
        .agg(count("*").alias("mentions"), F.min("row_id").alias("first_row_id"))
    )
    return non_skewed_counts.unionByName(skewed_counts)


def incremental_skill_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    appends: int = 3,
) -> DataFrame:
    """Build the skill totals per employer from the stored vacancies, one batch at a time.

    Rerunning on the same warehouse, after an interruption or when new data arrives, reads only the
    files that have not been fully processed, regardless of their row ids.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = SkillTotals(warehouse)

    def update_totals(vacancies: DataFrame) -> None:
        for batch in split_by_key_range(vacancies, "row_id", appends):
            totals.add(batch)

    source = data_dir, "stored_vacancies"
    ingest_new_files(
        warehouse,
        "skill_totals",
        table_path(*source),
        read_table(spark, *source),
        update_totals,
    )
    return totals.read()
