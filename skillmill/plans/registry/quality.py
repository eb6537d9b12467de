"""Validate required fields in registry records and profile their schemaless JSON."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when

from skillmill.functions.activity import (
    ACTIVITIES,
    MAIN_ACTIVITY,
    MAIN_CODE_TYPE,
    get_main_code,
)
from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.json_objects import parse_object
from skillmill.functions.text import is_blank
from skillmill.runtime import register_pickle_by_value, ensure_parallelism
from skillmill.sinks.reports import report_counts
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.tables import read_table
from skillmill.sources.zipped_json import refuse_constant

register_pickle_by_value(__name__)

REJECT_TABLE = "registry_rejects"
REQUIRED_COLUMNS = ("name", "full_name", "inn", "kpp")

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def validate_records(records: DataFrame) -> DataFrame:
    """Return one row per invalid record and ``problem``; for ``data``, only the outermost error."""
    data = col("_data")
    data_error = (
        when(data.isNull(), "bad_data")
        .when(data[ACTIVITIES].isNull(), "no_activity")
        .when(data[ACTIVITIES][MAIN_ACTIVITY].isNull(), "no_main_activity")
        .when(is_blank(get_main_code(data)), "no_code")
    )
    column_errors = [
        when(is_blank(column), f"no_{column}") for column in REQUIRED_COLUMNS
    ]
    return (
        records.withColumn("_data", evaluate_once(parse_object("data", MAIN_CODE_TYPE)))
        .select(
            *records.columns,
            explode(array(*column_errors, data_error)).alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def validate_registry_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write records missing a field required by the company load to the reject table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "registry_records")
    warehouse.replace(REJECT_TABLE, validate_records(records))
    errors = warehouse.read(REJECT_TABLE).select("record_id", "problem")
    report_counts(errors, ["problem"], "registry records")
    return errors


def profile_keys(documents: DataFrame) -> DataFrame:
    """Count each key path and value type in a single-column DataFrame of JSON objects.

    Keys and nesting depth are unknown, so no schema can be declared. Each Arrow batch is traversed
    once and emits only partial counts, which are then summed.
    """
    schema = "path string, json_type string, occurrences bigint, records bigint"
    return (
        documents.mapInArrow(_count_paths, schema)
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records")
        )
    )


def registry_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the key paths and value types in the registry's JSON to detect schema drift."""
    return profile_keys(
        ensure_parallelism(
            read_table(spark, data_dir, "registry_records").select("data")
        )
    )


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=refuse_constant)
    for batch in batches:
        shape_counts = Counter()
        for text in batch[0].drop_null().to_pylist():
            try:
                document = decoder.decode(text)
            except (ValueError, RecursionError):
                continue
            if isinstance(document, dict):
                shape_counts[_extract_typed_paths(document)] += 1
        occurrences, record_counts = Counter(), Counter()
        for shape, document_count in shape_counts.items():
            for typed_path, path_count in Counter(shape).items():
                occurrences[typed_path] += document_count * path_count
                record_counts[typed_path] += document_count
        if record_counts:
            yield pa.record_batch(
                {
                    "path": [
                        path.encode(errors="replace").decode()
                        for path, _ in record_counts
                    ],
                    "json_type": [
                        _JSON_TYPES[value_type] for _, value_type in record_counts
                    ],
                    "occurrences": [
                        occurrences[typed_path] for typed_path in record_counts
                    ],
                    "records": list(record_counts.values()),
                }
            )


def _extract_typed_paths(document: dict) -> tuple[tuple[str, type], ...]:
    path_values = list(document.items())
    for path, value in path_values:
        if type(value) is dict:
            path_values += [(f"{path}.{key}", child) for key, child in value.items()]
        elif type(value) is list:
            path_values += [(f"{path}[]", child) for child in value]
    return tuple([(path, type(value)) for path, value in path_values])
