"""Input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARCHIVE_FIELDS = (
    "archive_id bigint, fetched_at timestamp, file_name string, content binary"
)
_CAPTURE_FIELDS = "capture_id bigint, fetched_at timestamp"

DICTIONARY_FIELDS = (
    "code string, parent_code string, section string, name string, comment string"
)
COMPANY_FIELDS = "name string, full_name string, inn string, kpp string"
VACANCY_FIELDS = (
    "company_name string, position string, job_description string, key_skills string"
)

SCHEMAS = {
    "activity_codes": DICTIONARY_FIELDS,
    "dictionary_archives": _ARCHIVE_FIELDS,
    "registry_archives": _ARCHIVE_FIELDS,
    "registry_records": f"record_id bigint, {COMPANY_FIELDS}, data string",
    "stored_vacancies": (
        "row_id bigint, fetched_at timestamp, source string, search_text string, area int, "
        + VACANCY_FIELDS
    ),
    "name_match_labels": (
        "pair_id bigint, company_name string, registry_name string, same_company boolean"
    ),
    "api_search_pages": (
        f"{_CAPTURE_FIELDS}, run_id bigint, search_text string, area int, page int, status int, "
        "body string"
    ),
    "api_vacancy_details": f"{_CAPTURE_FIELDS}, url string, status int, body string",
    "html_search_pages": (
        f"{_CAPTURE_FIELDS}, url string, search_text string, area int, status int, html string"
    ),
    "html_vacancy_pages": f"{_CAPTURE_FIELDS}, url string, status int, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    The path is passed as a glob because Spark requires a non-glob path to be a directory.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
