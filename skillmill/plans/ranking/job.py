"""The end-to-end job that builds a JSON skill ranking from registry archives and API captures.

Its four stages exchange data through the warehouse, and each writes its output in one commit. After
an interruption, rerun the job with the completed stages disabled, or resume it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, explode, lit

from skillmill.errors import MissingStageError
from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.skills import mentions
from skillmill.operators.mentions import count_mentions, rank_skills
from skillmill.plans.captures.loads import VACANCY_TABLE, load_first_page_vacancies
from skillmill.plans.employers.matching import filter_vacancies_by_employer
from skillmill.plans.ranking.tables import (
    COMPANY_TABLE,
    create_tables,
    import_vacancies,
)
from skillmill.plans.registry.deliveries import LANDING_FOLDER, append_companies
from skillmill.runtime import run_concurrently
from skillmill.sinks.ranking_json import RANKING_FILE, write_ranking_json
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.archives import land, read_downloads
from skillmill.sources.captures import ALL_SEARCHES, SearchFilter
from skillmill.sources.tables import read_table

LANDED_TABLE = "landed_archives"


@dataclass(frozen=True)
class Stages:
    """Which stages to run. A disabled stage reads no input; its stored output is reused."""

    land: bool = True
    filter: bool = True
    vacancies: bool = True
    rank: bool = True


ALL_STAGES = Stages()


class _LoadStep(NamedTuple):
    """A step that appends to ``table``; the SQL predicate ``its_rows`` identifies its rows."""

    name: str
    table: str
    its_rows: str

    def finish(self, warehouse: Warehouse) -> None:
        warehouse.mark(self.table, self.name)

    def is_finished(self, warehouse: Warehouse) -> bool:
        """Return whether the step has completed.

        Its rows are committed atomically, so any matching row proves completion. The marker covers
        loads that wrote no rows.
        """
        if not warehouse.exists(self.table):
            return False
        loaded_rows = warehouse.read(self.table).filter(self.its_rows)
        return warehouse.is_marked(self.table, self.name) or not loaded_rows.isEmpty()


_COMPANY_LOAD = _LoadStep("filtered", COMPANY_TABLE, "true")
_IMPORT_LOAD = _LoadStep("imported", VACANCY_TABLE, "row_id IS NOT NULL")
_SEARCH_LOAD = _LoadStep("searched", VACANCY_TABLE, "run_id IS NOT NULL")


def telecom_skill_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
    stages: Stages = ALL_STAGES,
    search: SearchFilter = ALL_SEARCHES,
    strict: bool = False,
    *,
    downloads: DataFrame | None = None,
) -> DataFrame:
    """Land the registry, load the industry's companies and the vacancies, and rank their skills.

    The registry stages run concurrently with the vacancy stage. If any fails, ranking is skipped
    and the previous ranking file is left unchanged. With ``strict``, a corrupt archive counts as a
    failure and no companies are added. Disabling a stage whose output is required but missing
    raises ``MissingStageError``. Pass ``downloads`` to override the archives in ``data_dir``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    _require_stored_results(warehouse, stages)
    create_tables(warehouse)

    def load_companies() -> None:
        if stages.land:
            archives = downloads or read_downloads(spark, data_dir, "registry_archives")
            warehouse.replace(
                LANDED_TABLE, land(archives, warehouse.path(LANDING_FOLDER))
            )
        if stages.filter:
            append_companies(
                warehouse.read(LANDED_TABLE), warehouse, COMPANY_TABLE, prefix, strict
            )
            _COMPANY_LOAD.finish(warehouse)

    def load_vacancies() -> None:
        if stages.vacancies:
            load_first_page_vacancies(spark, data_dir, warehouse, search)
            _SEARCH_LOAD.finish(warehouse)

    run_concurrently(spark, load_companies, load_vacancies)
    if not stages.rank:
        return spark.createDataFrame([], "skill string, mentions bigint, rank int")

    ranking = rank_skills(
        count_mentions(read_matched_vacancies(warehouse), order="place")
    )
    write_ranking_json(ranking, warehouse.path(RANKING_FILE), order=())
    return ranking


def get_pending_stages(warehouse: Warehouse) -> Stages:
    """Return the load stages that have not completed yet, plus the ranking stage."""
    companies_pending = not _COMPANY_LOAD.is_finished(warehouse)
    return Stages(
        land=companies_pending and not warehouse.exists(LANDED_TABLE),
        filter=companies_pending,
        vacancies=not _SEARCH_LOAD.is_finished(warehouse),
    )


def _require_stored_results(warehouse: Warehouse, stages: Stages) -> None:
    if stages.filter and not stages.land and not warehouse.exists(LANDED_TABLE):
        raise MissingStageError(
            "no archives have been landed; switch the landing stage on"
        )
    for is_enabled, loads in [
        (stages.filter, [_COMPANY_LOAD]),
        (stages.vacancies, [_IMPORT_LOAD, _SEARCH_LOAD]),
    ]:
        if (
            stages.rank
            and not is_enabled
            and not any(load.is_finished(warehouse) for load in loads)
        ):
            raise MissingStageError(
                f"no {loads[0].table} have been loaded; switch their stage on"
            )


def read_matched_vacancies(warehouse: Warehouse) -> DataFrame:
    """Read the stored vacancies that match a stored company, adding the sort key ``place``.

    Imported rows sort first, by row id. Search results (``is_new``) follow, by run and then item.
    """
    row_id_offset = lit(Decimal(2**64))
    search_sort_key = (row_id_offset + col("run_id")) * 2**31 + col("item_no")
    vacancies = warehouse.read(VACANCY_TABLE).select(
        col("run_id").isNotNull().alias("is_new"),
        coalesce(search_sort_key, "row_id").alias("place"),
        "company_name",
        "key_skills",
    )
    return filter_vacancies_by_employer(vacancies, warehouse.read(COMPANY_TABLE))


def resume_skill_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Run the job in two passes on top of the stored vacancies, and report newly added mentions.

    The first pass stops once the companies are stored. The second reuses them without reading the
    registry, loads the vacancies and writes the ranking. Rerunning on the same warehouse skips
    completed loads, whether the previous run finished or was interrupted at any point.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not _IMPORT_LOAD.is_finished(warehouse):
        import_vacancies(read_table(spark, data_dir, "stored_vacancies"), warehouse)
        _IMPORT_LOAD.finish(warehouse)
    run_stages = partial(telecom_skill_ranking, spark, data_dir, warehouse, prefix)
    run_stages(replace(get_pending_stages(warehouse), vacancies=False, rank=False))
    ranking = run_stages(get_pending_stages(warehouse))
    new_mention_counts = (
        read_matched_vacancies(warehouse)
        .filter("is_new")
        .select(explode(mentions()).alias("skill"))
        .groupBy("skill")
        .agg(count("*").alias("new_mentions"))
    )
    return (
        ranking.drop("rank")
        .join(new_mention_counts, "skill", "left")
        .fillna({"new_mentions": 0})
    )
