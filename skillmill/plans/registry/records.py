"""Filter and flatten registry dump records by activity code."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from skillmill.functions.activity import (
    TELECOM_PREFIX,
    activity_class,
    extract_additional_codes,
    main_code,
    may_contain_code,
)
from skillmill.functions.evaluation import evaluate_once
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.tables import read_table

log = logging.getLogger(__name__)

COMPANY_COLUMNS = ["name", "full_name", "inn", "kpp", "okved"]
FLAT_TABLE = "registry_companies"
WATCHED_PREFIXES = ("6", "61", "61.1", "61.10.1", "62.0", "46.61")


def with_main_code(records: DataFrame) -> DataFrame:
    """Add ``okved``, the main activity code or null."""
    return records.withColumn("okved", evaluate_once(main_code("data")))


def filter_registry(records: DataFrame, prefix: str = TELECOM_PREFIX) -> DataFrame:
    """Return records whose main activity code, added as ``okved``, starts with ``prefix``."""
    candidates = records.filter(may_contain_code(col("data"), prefix))
    return with_main_code(candidates).filter(col("okved").startswith(prefix))


def filter_records_with_code(records: DataFrame) -> DataFrame:
    """Return records with a non-null main activity code, including empty strings."""
    return with_main_code(records).filter(col("okved").isNotNull())


def filter_registry_by_prefixes(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = WATCHED_PREFIXES
) -> DataFrame:
    """Return one row per record and prefix matching its main activity code, in a single scan."""
    records = filter_records_with_code(read_table(spark, data_dir, "registry_records"))
    prefix_array = lit(sorted(set(prefixes))).cast("array<string>")
    matches = F.filter(prefix_array, lambda prefix: col("okved").startswith(prefix))
    return records.select(
        explode(matches).alias("prefix"), "record_id", "name", "inn", "okved"
    )


def secondary_telecom_companies(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX
) -> DataFrame:
    """Return records that match ``prefix`` on an additional activity code but not the main one."""
    records = read_table(spark, data_dir, "registry_records")
    matching_codes = F.filter(
        extract_additional_codes("data"), lambda code: code.startswith(prefix)
    )
    secondary_matches = (
        records.filter(may_contain_code(col("data"), prefix))
        .withColumn(
            "telecom_codes", evaluate_once(sort_array(array_distinct(matching_codes)))
        )
        .filter(size("telecom_codes") > 0)
    )
    code = col("okved")
    secondary_only = with_main_code(secondary_matches).filter(
        code.isNull() | ~code.startswith(prefix)
    )
    return secondary_only.select("record_id", "name", "inn", "okved", "telecom_codes")


def flatten_registry(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write records with a main code to a flat table, partitioned by activity class for pruning."""
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "registry_records")
    flattened = (
        filter_records_with_code(records)
        .select(
            "record_id",
            *COMPANY_COLUMNS,
            activity_class("okved").alias("activity_class"),
        )
        .withColumn("class_folder", _class_partition_value(col("activity_class")))
        .hint("rebalance", "class_folder")
    )
    rows_written = warehouse.replace(FLAT_TABLE, flattened, partition_by="class_folder")
    log.info(
        "%d records written, %d have no main code",
        rows_written,
        records.count() - rows_written,
    )
    return warehouse.read(FLAT_TABLE).drop("class_folder")


def read_activity_class(warehouse: Warehouse, class_code: str) -> DataFrame:
    """Read the flattened companies of one activity class, scanning only its partition."""
    partition = warehouse.read(FLAT_TABLE).filter(
        col("class_folder") == _class_partition_value(lit(class_code))
    )
    return partition.filter(col("activity_class") == class_code).drop("class_folder")


def _class_partition_value(class_code: Column) -> Column:
    """Return the partition value. Malformed classes can be any text or empty, so share 'other'."""
    return when(class_code.rlike("^[0-9]{2}$"), class_code).otherwise("other")
