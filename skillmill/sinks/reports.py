"""Load reporting: write all findings to tables and log a bounded summary."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skillmill.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

LOGGED_EXAMPLES = 20


def report_row_count(warehouse: Warehouse, table: str) -> int | None:
    """Log and return a table's row count."""
    row_count = warehouse.row_count(table)
    log.info("table %s holds %s rows", table, row_count)
    return row_count


def report_findings(
    warehouse: Warehouse, table: str, findings: DataFrame, description: str
) -> int:
    """Overwrite ``table`` with this load's findings and log a warning if there are any."""
    finding_count = (
        warehouse.replace if warehouse.exists(table) else warehouse.append
    )(table, findings)
    if finding_count:
        log.warning("%d %s; table %s lists them", finding_count, description, table)
    return finding_count


def append_findings(
    warehouse: Warehouse, table: str, findings: DataFrame, description: str
) -> int:
    """Append this load's findings to ``table`` under a new ``load_id``."""
    load_id = uuid.uuid4().hex
    finding_count = warehouse.append(
        table, findings.withColumn("load_id", lit(load_id))
    )
    if finding_count:
        log.warning(
            "%d %s; table %s lists them under load %s",
            finding_count,
            description,
            table,
            load_id,
        )
    return finding_count


def report_broken_archives(warehouse: Warehouse, table: str, broken: DataFrame) -> int:
    """Record the broken archives in ``table`` and log up to ``LOGGED_EXAMPLES`` of them."""
    broken_count = report_findings(warehouse, table, broken, "archives are broken")
    if broken_count:
        for archive in broken.orderBy(broken.columns[0]).take(LOGGED_EXAMPLES):
            member_suffix = (
                f" in member {archive.bad_member}" if archive.bad_member else ""
            )
            log.warning(
                "archive %s is broken%s: %s", archive[0], member_suffix, archive.detail
            )
    return broken_count


def report_counts(
    df: DataFrame, group_columns: Sequence[str], description: str
) -> dict[tuple, int]:
    """Log and return row counts by ``group_columns``, which must have low cardinality."""
    counts = {
        tuple(row[:-1]): row[-1] for row in df.groupBy(*group_columns).count().collect()
    }
    for group_key, row_count in sorted(counts.items()):
        log.info("%s, %s: %d", description, " ".join(group_key), row_count)
    return counts
