"""Company history, keyed by non-empty tax ID (``inn``). Each record is one company version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, zeroifnull

from skillmill.functions.activity import TELECOM_PREFIX
from skillmill.functions.text import is_blank
from skillmill.operators.batches import split_by_key_range
from skillmill.operators.ordering import (
    RunningAggregate,
    latest_per_key,
    with_running_aggregates,
)
from skillmill.plans.registry.deliveries import company_columns
from skillmill.plans.registry.records import COMPANY_COLUMNS, with_main_code
from skillmill.runtime import run_concurrently
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.archives import (
    UnpackResult,
    downloads_path,
    read_downloads,
    unpack_archives,
)
from skillmill.sources.intake import ingest_new_files
from skillmill.sources.tables import COMPANY_FIELDS, read_table, table_path

# Dump versions set only record_no, so their null leading sort keys order them before deliveries.
VERSION_ORDER = ["fetched_at", "archive_id", "member_no", "record_no"]
VERSION_FIELDS = (
    f"{COMPANY_FIELDS}, okved string, "
    "fetched_at timestamp, archive_id bigint, member_no int, record_no bigint"
)
HISTORY_TABLE = "company_activity_history"


def dump_to_versions(records: DataFrame) -> DataFrame:
    """Convert registry dump records to the version schema."""
    return with_main_code(records).select(
        *COMPANY_COLUMNS,
        lit(None).cast("timestamp").alias("fetched_at"),
        lit(None).cast("bigint").alias("archive_id"),
        lit(None).cast("int").alias("member_no"),
        col("record_id").alias("record_no"),
    )


def unpack_delivery_versions(archives: DataFrame) -> UnpackResult:
    """Return the company versions from valid archives, along with the corrupt archives."""
    records, corrupt_archives = unpack_archives(archives, company_columns)
    versions = records.withColumn("record_no", col("record_no").cast("bigint"))
    return UnpackResult(
        versions.select(*COMPANY_COLUMNS, *VERSION_ORDER), corrupt_archives
    )


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all company versions from the dump and the deliveries."""
    dump_versions = dump_to_versions(read_table(spark, data_dir, "registry_records"))
    delivery_versions = unpack_delivery_versions(
        read_downloads(spark, data_dir, "registry_archives")
    ).records
    return dump_versions.unionByName(delivery_versions).filter(col("inn") != "")


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each company."""
    return latest_per_key(versions, ["inn"], VERSION_ORDER)


def effective_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the versions that took effect: the latest per company and fetch timestamp."""
    projected = versions.select("inn", *columns, *VERSION_ORDER)
    latest = latest_per_key(projected, ["inn", "fetched_at"], VERSION_ORDER)
    return latest.select("inn", col("fetched_at").alias("valid_from"), *columns)


class CompanyTable:
    """Table of the current record per company. Merges are idempotent and order-independent."""

    def __init__(self, warehouse: Warehouse, name: str = "current_companies"):
        self._current = MergeTable(warehouse, name, VERSION_FIELDS, current_versions)
        self._set_aside = MergeTable(
            warehouse, f"{name}_without_inn", VERSION_FIELDS, lambda df: df.distinct()
        )

    def merge(self, versions: DataFrame) -> None:
        """Upsert versions into the table and quarantine those without a tax ID."""
        run_concurrently(
            versions.sparkSession,
            lambda: self._current.merge(versions.filter(col("inn") != "")),
            lambda: self._set_aside.merge(versions.filter(is_blank("inn"))),
        )

    def compact(self) -> None:
        """Compact the table so that reads need only a plain scan."""
        self._current.compact()

    def read(self) -> DataFrame:
        """Return the current records; ``archive_id`` is null for records from the dump."""
        return self._current.read().select(
            "inn", "name", "full_name", "kpp", "okved", "archive_id"
        )

    def without_inn(self) -> DataFrame:
        """Return the records quarantined for a missing tax ID."""
        return self._set_aside.read()


def upsert_registry(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = 2,
) -> DataFrame:
    """Build the company table from the dump, then upsert the deliveries in batches.

    Reruns on the same warehouse are incremental: only data from new files is read and written.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    companies = CompanyTable(warehouse)

    def merge_dump(records: DataFrame) -> None:
        companies.merge(dump_to_versions(records))

    def merge_deliveries(archives: DataFrame) -> None:
        for batch in split_by_key_range(archives, "archive_id", batches):
            companies.merge(unpack_delivery_versions(batch).records)

    dump_args = data_dir, "registry_records"
    ingest_new_files(
        warehouse,
        "companies",
        table_path(*dump_args),
        read_table(spark, *dump_args),
        merge_dump,
    )
    archive_args = spark, data_dir, "registry_archives"
    ingest_new_files(
        warehouse,
        "companies",
        downloads_path(*archive_args),
        read_downloads(*archive_args),
        merge_deliveries,
    )
    return companies.read()


def build_activity_periods(versions: DataFrame) -> DataFrame:
    """Collapse consecutive versions with the same main code into numbered validity periods."""
    effective = effective_versions(versions, "okved")
    previous_version = RunningAggregate(F.max, struct("valid_from", "okved"))
    period_starts = (
        with_running_aggregates(
            effective, ["inn"], ["valid_from"], before=previous_version
        )
        .filter(col("before").isNull() | ~col("before.okved").eqNullSafe(col("okved")))
        .drop("before")
    )
    periods = with_running_aggregates(
        period_starts,
        ["inn"],
        ["valid_from"],
        earlier=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(F.min, "valid_from", later=True),
    )
    period_no = (zeroifnull("earlier") + 1).cast("int").alias("period_no")
    return periods.select("inn", period_no, "okved", "valid_from", "valid_to")


def company_activity_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each company's main activity code history (SCD Type 2), without gaps or overlaps."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.replace(
        HISTORY_TABLE, build_activity_periods(read_versions(spark, data_dir))
    )
    return warehouse.read(HISTORY_TABLE)


def telecom_membership_changes(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Classify the industry's company changes since the dump as new, entered, left or renamed."""

    def is_in_industry(code_column: str) -> Column:
        return coalesce(col(code_column).startswith(prefix), lit(False))

    version = struct("name", "okved")
    dump_record_no = when(col("archive_id").isNull(), col("record_no"))
    version_pairs = (
        read_versions(spark, data_dir)
        .groupBy("inn")
        .agg(
            max_by(version, dump_record_no).alias("old"),
            max_by(version, struct(*VERSION_ORDER)).alias("new"),
        )
    )
    was_member = is_in_industry("old.okved")
    is_member = is_in_industry("new.okved")
    change_type = (
        when(is_member & col("old").isNull(), "new")
        .when(is_member & ~was_member, "entered")
        .when(was_member & ~is_member, "left")
        .when(is_member & ~col("old.name").eqNullSafe(col("new.name")), "renamed")
    )
    return version_pairs.select(
        "inn",
        change_type.alias("change"),
        col("old.name").alias("old_name"),
        col("new.name").alias("new_name"),
        col("old.okved").alias("old_okved"),
        col("new.okved").alias("new_okved"),
    ).filter(col("change").isNotNull())
