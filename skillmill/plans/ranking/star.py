"""A vacancy star schema with stable surrogate keys, so reports need not clean or split text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from skillmill.functions.skills import mentions
from skillmill.operators.batches import split_by_key_range, filter_new_rows
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.operators.ordering import number_rows
from skillmill.plans.employers.matching import with_employer
from skillmill.runtime import materialize_with_count, run_concurrently, stash
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.intake import ingest_new_files
from skillmill.sources.tables import read_table, table_path

TABLES = {
    "dim_employer": "employer_id bigint, employer string",
    "dim_skill": "skill_id bigint, skill string",
    "fact_vacancy": (
        "row_id bigint, fetched_at timestamp, employer_id bigint, position string, "
        "job_description string"
    ),
    "fact_mention": "row_id bigint, mention_no int, skill_id bigint",
}


class VacancyStarSchema:
    """Employer and skill dimensions with vacancy and mention fact tables.

    Only missing rows are inserted, and a vacancy is written after its dimension and mention rows.
    Loads are therefore idempotent, even after a partial failure. Only one writer may run at a time.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        for name, schema in TABLES.items():
            warehouse.create(name, schema)

    def load(self, vacancies: DataFrame) -> int:
        """Load denormalized vacancy rows and return the number of new vacancies."""
        warehouse = self._warehouse
        existing = self._warehouse.read("fact_vacancy")
        deduplicated = with_employer(
            filter_new_rows(vacancies, existing, "row_id").dropDuplicates(["row_id"])
        )
        new_vacancies, row_count = materialize_with_count(deduplicated, stash)
        if not row_count:
            return 0
        skill_mentions = new_vacancies.select(
            "row_id", posexplode(mentions()).alias("mention_no", "skill")
        )
        employer_lookup, skill_lookup = run_concurrently(
            warehouse.spark,
            lambda: self._ids(new_vacancies, "employer"),
            lambda: self._ids(skill_mentions, "skill"),
        )
        new_mentions = filter_new_rows(
            skill_mentions, warehouse.read("fact_mention"), "row_id"
        )
        warehouse.append("fact_mention", skill_lookup.join(new_mentions).drop("skill"))
        return warehouse.append(
            "fact_vacancy",
            employer_lookup.join(new_vacancies, "left").select(*existing.columns),
        )

    def mentions(self) -> DataFrame:
        """Return every mention with the ids and names of its employer and skill."""
        read = self._warehouse.read
        vacancies = read("fact_vacancy").select("row_id", "employer_id")
        vacancy_employers = lookup_join(
            vacancies, read("dim_employer"), "employer_id", "left"
        )
        skill_mentions = lookup_join(
            read("fact_mention"), read("dim_skill"), "skill_id"
        )
        columns = [
            "row_id",
            "mention_no",
            "employer_id",
            "employer",
            "skill_id",
            "skill",
        ]
        return skill_mentions.join(vacancy_employers, "row_id").select(*columns)

    def _ids(self, df: DataFrame, dimension: str) -> LookupTable:
        """Insert new dimension values with sequential ids, and return an id lookup for ``df``."""
        table = f"dim_{dimension}"
        id_col = f"{dimension}_id"
        values = LookupTable(df.select(dimension).dropna().distinct(), dimension)
        existing = self._warehouse.read(table)
        max_id = existing.agg(F.max(id_col)).first()[0] or 0
        new_values = values.table.join(
            values.join(existing, "left_semi"), dimension, "left_anti"
        )
        surrogate_key = (col("rank").cast("bigint") + max_id).alias(id_col)
        self._warehouse.append(
            table, number_rows(new_values, [dimension]).select(surrogate_key, dimension)
        )
        return LookupTable(
            values.join(self._warehouse.read(table), "left_semi"), dimension
        )


def build_vacancy_star_schema(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    loads: int = 2,
) -> DataFrame:
    """Load the stored vacancies into employer, skill, vacancy and mention tables in batches.

    Rerunning on the same warehouse reads only new input files and preserves existing ids.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    star_schema = VacancyStarSchema(warehouse)

    def load_batches(vacancies: DataFrame) -> None:
        for batch in split_by_key_range(vacancies, "row_id", loads):
            star_schema.load(batch)

    source = data_dir, "stored_vacancies"
    ingest_new_files(
        warehouse,
        "vacancy_star",
        table_path(*source),
        read_table(spark, *source),
        load_batches,
    )
    return star_schema.mentions()
