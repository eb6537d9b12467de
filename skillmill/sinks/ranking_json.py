"""Read and write skill rankings as JSON: rank-ordered keys, 4-space indent, non-ASCII unescaped."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    from_json,
    lit,
    rtrim,
    size,
    when,
)

from skillmill.filesystem import (
    list_directory,
    resolve_filesystem,
    publishing,
    qualify_path,
)
from skillmill.functions.text import json_string
from skillmill.runtime import new_scratch_path

RANKING_FILE = "skill_ranking.json"

_OPEN = "{\n"
_BETWEEN = ",\n"
_CLOSE = "\n}"
_EMPTY = "{}"
_COPY_BYTES = 8 << 20


def format_ranking_entry() -> Column:
    """Format ``skill`` and ``mentions`` as an indented JSON key-value pair."""
    count = col("mentions").cast("string")
    return concat(lit("    "), json_string(col("skill")), lit(": "), count)


def ranking_document(entries: Column) -> Column:
    """Build the JSON document from an ordered array of formatted entries."""
    text = concat(lit(_OPEN), array_join(entries, _BETWEEN), lit(_CLOSE))
    return when(size(entries) > 0, text).otherwise(_EMPTY)


def write_ranking_json(
    ranking: DataFrame, path: str, order: Sequence[Column | str] = ("rank",)
) -> None:
    """Write a ranking of any size to a single JSON file, overwriting ``path``.

    Spark sorts and formats the entries in parallel. The part files are then concatenated through
    a fixed-size buffer, so the ranking is never held in memory. Pass an empty ``order`` if the
    ranking is already stored in order, as the output of ``rank_skills`` is.
    """
    spark = ranking.sparkSession
    staging_uri = qualify_path(spark, new_scratch_path(spark, "ranking"))
    sorted_ranking = ranking.orderBy(*order) if order else ranking
    sorted_ranking.select(format_ranking_entry()).write.text(
        staging_uri, lineSep=_BETWEEN
    )

    fs, staging_path = resolve_filesystem(staging_uri)
    parts = [
        p
        for p in list_directory(staging_uri)
        if p.base_name.startswith("part-") and p.size
    ]
    parts.sort(key=lambda part: int(re.match(r"part-(\d+)", part.base_name)[1]))
    remaining_bytes = sum(part.size for part in parts) - len(_BETWEEN)
    with publishing(qualify_path(spark, path)) as target:
        target.write((_OPEN if parts else _EMPTY).encode())
        for part in parts:
            with fs.open_input_stream(part.path) as source:
                while remaining_bytes and (
                    chunk := source.read(min(remaining_bytes, _COPY_BYTES))
                ):
                    target.write(chunk)
                    remaining_bytes -= len(chunk)
        target.write(_CLOSE.encode() if parts else b"")
    fs.delete_dir(staging_path)


def read_ranking_json(spark: SparkSession, path: str) -> DataFrame:
    """Parse a ranking file line by line into (skill, mentions) rows."""
    lines = spark.read.text(path, lineSep="\n").filter(col("value").startswith(" "))
    entry = concat(lit("{"), rtrim("value", lit(",")), lit("}"))
    return lines.select(explode(from_json(entry, "map<string, bigint>"))).toDF(
        "skill", "mentions"
    )
