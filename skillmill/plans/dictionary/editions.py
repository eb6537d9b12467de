"""Load downloaded dictionary editions and merge the latest into the stored dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from skillmill.operators.ordering import latest_per_key
from skillmill.sinks.reports import report_broken_archives, report_row_count
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.archives import (
    UnpackResult,
    parse_records,
    read_downloads,
    unpack_archives,
)
from skillmill.sources.tables import DICTIONARY_FIELDS, read_table

DICTIONARY_TABLE = "okved"
MERGED_TABLE = "okved_merged"
ENTRY_COLUMNS = ["parent_code", "section", "name", "comment"]


def unpack_editions(archives: DataFrame) -> UnpackResult:
    """Extract the dictionary entries of each archive. Only its first member is the dictionary."""
    return unpack_archives(
        archives,
        lambda entries: parse_records(entries, DICTIONARY_FIELDS).drop("record"),
        "first",
    )


def load_activity_codes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the entries of every valid dictionary archive to table okved."""
    warehouse = warehouse or Warehouse.scratch(spark)
    records, corrupt_archives = unpack_editions(
        read_downloads(spark, data_dir, "dictionary_archives")
    )
    report_broken_archives(warehouse, "broken_dictionary_archives", corrupt_archives)
    entries = records.select("archive_id", "record_no", "code", *ENTRY_COLUMNS)
    warehouse.append(DICTIONARY_TABLE, entries)
    report_row_count(warehouse, DICTIONARY_TABLE)
    return warehouse.read(DICTIONARY_TABLE)


def get_latest_edition(records: DataFrame) -> DataFrame | None:
    """Return one row per code from the latest non-empty archive, or None if there is none."""
    latest_archive_id = records.agg(
        max_by("archive_id", struct("fetched_at", "archive_id"))
    ).first()[0]
    if latest_archive_id is None:
        return None
    entries = records.filter(
        (col("archive_id") == latest_archive_id) & col("code").isNotNull()
    )
    return latest_per_key(entries, ["code"], ["record_no"]).select(
        "code", *ENTRY_COLUMNS
    )


def compare_editions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return every code in either edition with its ``change`` type and most recent entry."""
    before, after = col("before"), col("after")
    joined = old.select("code", struct(*ENTRY_COLUMNS).alias("before")).join(
        new.select("code", struct(*ENTRY_COLUMNS).alias("after")), "code", "full"
    )
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .when(before.eqNullSafe(after), "same")
        .otherwise("changed")
    )
    merged = joined.select(
        "code", change_type.alias("change"), coalesce(after, before).alias("entry")
    )
    return merged.select("code", "change", "entry.*")


def merge_dictionary_edition(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the latest edition with the stored dictionary, keeping and flagging withdrawn codes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    old = read_table(spark, data_dir, "activity_codes").distinct()
    editions = unpack_editions(read_downloads(spark, data_dir, "dictionary_archives"))
    new = get_latest_edition(editions.records)
    warehouse.replace(MERGED_TABLE, compare_editions(old, old if new is None else new))
    return warehouse.read(MERGED_TABLE)
