"""Captures: HTTP responses saved by a fetcher, either as table rows or as individual files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from skillmill.sources.folders import read_folder

HTTP_OK = 200
HTTP_NOT_FOUND = 404
BLOCKED_STATUSES = (403, 429)

# Default area for searches that do not specify one.
COUNTRYWIDE_AREA_ID = 113

# Sort columns that order captures of the same resource from oldest to latest.
CAPTURE_ORDER = ("fetched_at", "capture_id")


@dataclass(frozen=True)
class SearchFilter:
    """Filter on the searches a job processes. An unset field matches all values."""

    search_text: str | None = None
    area: int | None = None

    def select(self, captures: DataFrame) -> DataFrame:
        """Return the captures matching this filter, treating a null area as countrywide."""
        if self.search_text is not None:
            captures = captures.filter(col("search_text") == self.search_text)
        if self.area is not None:
            area = int(self.area)
            matches_default = col("area").isNull() & lit(area == COUNTRYWIDE_AREA_ID)
            captures = captures.filter((col("area") == area) | matches_default)
        return captures


ALL_SEARCHES = SearchFilter()


def is_ok() -> Column:
    """Check whether the status is HTTP 200. A missing response yields false, not null."""
    return col("status").eqNullSafe(HTTP_OK)


def content_if_ok(content_col: str) -> Column:
    """Return the content of successful captures, else null, so error pages are never parsed."""
    return when(is_ok(), col(content_col))


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Deduplicate by ``capture_id``, since some responses are saved twice."""
    return captures.dropDuplicates(["capture_id"])


def read_saved_responses(
    spark: SparkSession,
    folder: str,
    content_col: Literal["body", "html"],
    base_url: str = "",
) -> DataFrame:
    """Read a folder of saved API bodies or web pages using the capture table schema.

    The URL is ``base_url`` plus the file name without its extension, and ``fetched_at`` is the
    modification time. Saved files have no status, so they are treated as successful responses.
    Every file produces a row with its ``file_name``; empty files have a null ``fetched_at``.
    """
    file_name = substring_index("path", "/", -1)
    return read_folder(spark, folder).select(
        xxhash64("path").alias("capture_id"),
        col("modified_at").alias("fetched_at"),
        concat(lit(base_url), regexp_replace(file_name, r"\.[^.]*$", "")).alias("url"),
        lit(HTTP_OK).alias("status"),
        coalesce(make_valid_utf8(col("content").cast("string")), lit("")).alias(
            content_col
        ),
        file_name.alias("file_name"),
    )
