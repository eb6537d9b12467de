"""Incrementally update skill demand as vacancies arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    stack,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.skills import mentions, skill_set, skills_to_text
from skillmill.operators.joins import LookupTable
from skillmill.operators.mentions import ranking_order
from skillmill.operators.ordering import latest_per_key, rank_counts
from skillmill.plans.captures.vacancies import accepted, parse_api_details
from skillmill.plans.employers.matching import (
    employer_names,
    trade_companies,
    with_employer,
)
from skillmill.runtime import run_concurrently
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.ranking_json import RANKING_FILE, write_ranking_json
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import CAPTURE_ORDER
from skillmill.streaming.job import StreamingJob
from skillmill.streaming.updates import UpdateModeTable


class LiveRanking(StreamingJob):
    """Rank the skills requested by ``companies``, using the latest version of each vacancy.

    Totals are updated incrementally rather than recomputed. For each updated vacancy, a
    micro-batch subtracts the old mentions from the stored totals and adds the new ones.
    """

    name = "live_ranking"
    inputs = ("api_vacancy_details",)

    def __init__(self, warehouse: Warehouse, companies: DataFrame):
        super().__init__(warehouse)
        employers = employer_names(companies).distinct().withColumn("counts", lit(True))
        self._employers = LookupTable(employers, "employer")
        self._vacancies = MergeTable(
            warehouse,
            "counted_vacancies",
            "url string, fetched_at timestamp, capture_id bigint, key_skills string",
            self._newest,
        )
        self._totals = MergeTable(
            warehouse, self.name, "skill string, mentions bigint", self._sum
        )

    def writer(self, details: DataFrame) -> DataStreamWriter:
        vacancies = with_employer(accepted(parse_api_details(details)))
        projected = vacancies.select("url", *CAPTURE_ORDER, "employer", "key_skills")
        return projected.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return rank_counts(self._totals.read(), "mentions")

    def _apply(self, vacancies: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch. Totals commit first, as they read the previous vacancy versions."""
        joined = self._employers.join(self._newest(vacancies), "left", costly=True)
        skills_if_matched = when(col("counts"), skills_to_text()).alias("key_skills")
        incoming = LookupTable(
            joined.select("url", *CAPTURE_ORDER, skills_if_matched), "url"
        )

        version = struct(*CAPTURE_ORDER, "key_skills")
        stored = self._newest(
            incoming.narrowed().join(self._vacancies.versions(), "left_semi")
        )
        upserts = (
            incoming.table.select("url", version.alias("new"))
            .join(stored.select("url", version.alias("old")), "url", "left")
            .filter(col("old").isNull() | (col("new") > col("old")))
        )
        signed_skills = stack(
            lit(2), "new.key_skills", lit(1), "old.key_skills", lit(-1)
        )
        deltas = upserts.select(signed_skills.alias("key_skills", "mentions"))
        self._totals.merge(deltas.withColumn("skill", explode(mentions())), batch_id)
        path = self.warehouse.path(RANKING_FILE)
        run_concurrently(
            self.spark,
            lambda: self._vacancies.merge(incoming.table, batch_id),
            lambda: write_ranking_json(
                self._totals.read(), path, ranking_order("skill")
            ),
        )

    @staticmethod
    def _newest(captures: DataFrame) -> DataFrame:
        return latest_per_key(captures, ["url"], CAPTURE_ORDER)

    @staticmethod
    def _sum(deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy("skill").agg(F.sum("mentions").alias("mentions"))
        return totals.filter(col("mentions") != 0)


class DemandWindows(StreamingJob):
    """Count vacancies per skill in four-week sliding windows starting every Monday (UTC)."""

    name = "demand_windows"
    inputs = ("stored_vacancies",)

    FIELDS = (
        "window_start timestamp, skill string, vacancies bigint, api_vacancies bigint"
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._windows = UpdateModeTable(
            warehouse, self.name, self.FIELDS, ["window_start", "skill"]
        )

    def writer(self, vacancies: DataFrame) -> DataStreamWriter:
        # Windows align to the Unix epoch, a Thursday, so offset by four days to start on Monday.
        window = F.window("fetched_at", "28 days", "7 days", startTime="4 days")
        demand = (
            vacancies.select(
                "fetched_at", "source", explode(skill_set()).alias("skill")
            )
            .groupBy(window["start"].alias("window_start"), "skill")
            .agg(
                count("*").alias("vacancies"),
                count_if(col("source") == "api").alias("api_vacancies"),
            )
        )
        return self._windows.writer(demand)

    def result(self) -> DataFrame:
        return self._windows.read()


def stream_telecom_skill_ranking(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Stream captured vacancy details into the industry's skill ranking and its JSON file."""
    companies = trade_companies(spark, data_dir, prefix)
    return LiveRanking(warehouse or Warehouse.scratch(spark), companies).catch_up(
        data_dir
    )


def stream_skill_demand_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track the demand for each skill in sliding four-week windows as vacancies are appended."""
    return DemandWindows(warehouse or Warehouse.scratch(spark)).catch_up(data_dir)
