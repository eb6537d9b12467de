"""Land, validate and unpack the registry's ZIP archive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, nullif, to_json, when

from skillmill.functions.activity import (
    MAIN_CODE_KEYS,
    MAIN_CODE_TYPE,
    TELECOM_PREFIX,
    get_main_code,
)
from skillmill.plans.registry.records import COMPANY_COLUMNS
from skillmill.sinks.reports import report_broken_archives, report_row_count
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.archives import (
    summarize_archive_status,
    land,
    parse_records,
    read_downloads,
    scan_archive_files,
    unpack_archives,
)
from skillmill.sources.tables import COMPANY_FIELDS
from skillmill.sources.zipped_json import make_prefix_predicate

RECORD_FIELDS = f"{COMPANY_FIELDS}, data {MAIN_CODE_TYPE}"
POSITION_COLUMNS = ["archive_id", "member_no", "record_no"]

TELECOM_TABLE = "telecom_companies"
UNPACKED_TABLE = "registry_deliveries"
BROKEN_TABLE = "broken_registry_archives"
LANDING_FOLDER = "landing"


def parse_company_entries(entries: DataFrame) -> DataFrame:
    """Parse scanned archive entries and add the five company columns."""
    return parse_records(entries, RECORD_FIELDS).withColumn(
        "okved", get_main_code(col("data"))
    )


def company_columns(entries: DataFrame) -> DataFrame:
    """Replace the raw record in each scanned entry with the five company columns."""
    return parse_company_entries(entries).drop("record", "data")


def append_companies(
    archives: DataFrame,
    warehouse: Warehouse,
    table: str,
    prefix: str,
    strict: bool = False,
) -> None:
    """Append records whose main activity code starts with ``prefix``; report corrupt archives."""
    matches_prefix = make_prefix_predicate(("data", *MAIN_CODE_KEYS), prefix)
    companies, corrupt_archives = unpack_archives(
        archives, company_columns, wanted=matches_prefix, strict=strict
    )
    report_broken_archives(warehouse, BROKEN_TABLE, corrupt_archives)
    warehouse.append(table, companies.select(*POSITION_COLUMNS, *COMPANY_COLUMNS))
    report_row_count(warehouse, table)


def load_telecom_companies(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Load registry archives into ``telecom_companies``, filtered by main activity code.

    Corrupt archives are skipped entirely. With ``strict``, they fail the load before any write.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    archives = read_downloads(spark, data_dir, "registry_archives")
    append_companies(archives, warehouse, TELECOM_TABLE, prefix, strict)
    return warehouse.read(TELECOM_TABLE)


def unpack_registry_archives(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Unpack all valid archives into one unfiltered table so downstream jobs need not read ZIPs."""
    warehouse = warehouse or Warehouse.scratch(spark)
    archives = read_downloads(spark, data_dir, "registry_archives")
    object_json = from_json("record", "data string")["data"]
    fallback_json = nullif(
        to_json(from_json("record", "data variant")["data"]), lit("null")
    )
    data_json = when(col("data").isNotNull(), object_json).otherwise(fallback_json)
    records, corrupt_archives = unpack_archives(
        archives,
        lambda entries: parse_company_entries(entries)
        .withColumn("data", data_json)
        .drop("record"),
    )
    report_broken_archives(warehouse, BROKEN_TABLE, corrupt_archives)
    columns = [*POSITION_COLUMNS, "member_name", *COMPANY_COLUMNS, "data"]
    warehouse.replace(UNPACKED_TABLE, records.select(*columns))
    return warehouse.read(UNPACKED_TABLE)


def land_archives(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Write each download to its own file in the landing directory; return paths and sizes."""
    downloads = read_downloads(spark, data_dir, "registry_archives")
    return land(downloads, warehouse.path(LANDING_FOLDER))


def land_registry_archives(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the downloads to the landing directory, then check each file's integrity."""
    landed = land_archives(spark, data_dir, warehouse or Warehouse.scratch(spark))
    entries = scan_archive_files(
        landed.select("archive_id", "path"), wanted=lambda record: False
    )
    statuses = summarize_archive_status(entries).drop("detail")
    return landed.select("archive_id", "size_bytes").join(statuses, "archive_id")
