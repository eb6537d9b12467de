"""A scheduled refresh that keeps the last good ranking if a registry download is corrupt."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from skillmill import filesystem
from skillmill.errors import CorruptArchiveError
from skillmill.plans.captures.loads import VACANCY_TABLE
from skillmill.plans.ranking.job import telecom_skill_ranking
from skillmill.plans.ranking.tables import COMPANY_TABLE
from skillmill.sinks.ranking_json import RANKING_FILE, read_ranking_json
from skillmill.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """The outcome of a refresh, with the resulting table row counts and ranking totals."""

    outcome: str
    broken_archive_id: int | None
    companies: int
    vacancies: int
    skills: int
    mentions: int


def refresh_ranking(
    downloads: DataFrame, data_dir: str, warehouse: Warehouse
) -> RefreshResult:
    """Run the full ranking job on the given registry ``downloads``.

    The outcome is 'published', or 'stopped' if an archive is corrupt. A stopped refresh adds no
    companies and keeps the last good ranking, but still stores its vacancies. Any other exception
    is propagated.
    """
    spark = warehouse.spark
    path = warehouse.path(RANKING_FILE)
    try:
        telecom_skill_ranking(
            spark, data_dir, warehouse, strict=True, downloads=downloads
        )
        status = "published", None
    except CorruptArchiveError as error:
        log.warning("the ranking stays as it was: %s", error)
        status = "stopped", error.archive
    totals = 0, 0
    if filesystem.exists(path):
        ranking = read_ranking_json(spark, path)
        totals = ranking.agg(count("*"), zeroifnull(F.sum("mentions"))).first()
    return RefreshResult(
        *status, *map(warehouse.row_count, (COMPANY_TABLE, VACANCY_TABLE)), *totals
    )
