"""DataFrame helpers that let operators accept tables with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from skillmill.llm.arrays import to_byte_buffers, iter_batch_slices
from skillmill.runtime import register_pickle_by_value, stash

register_pickle_by_value(__name__)

BATCH_BYTES = 16 << 20
MAX_ID = 2**63 - 1

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def map_text_batches(
    text: Column | str,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives each task's texts in batches of UTF-8 bytes."""

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[chunk]
            for texts in batches
            for chunk in iter_batch_slices(to_byte_buffers(texts)[1], batch_bytes)
        )

    return arrow_udf(apply_in_batches, return_type)(text_bytes(text))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    struct_df = rows.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def document_key(id_col: str, text_col: str) -> Column:
    """Build an (id, variant) key that distinguishes rows with the same id but different texts.

    The key is never null: a null id is replaced with ``MAX_ID``.
    """
    doc_id = coalesce(col(id_col).cast("bigint"), lit(MAX_ID))
    return F.struct(doc_id.alias("id"), xxhash64(text_bytes(text_col)).alias("variant"))


def bounded_sample(
    rows: DataFrame, key_col: str, n_rows: int, sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` rows with the lowest key hashes out of ``n_rows`` total.

    Keys are assumed to be unique. The result does not depend on partitioning.
    """
    hash_fraction = shiftrightunsigned(xxhash64(key_col), 1) / 2.0**63
    return (
        rows.filter(hash_fraction * n_rows <= 2 * sample_size + 64)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )


def finish_phase(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage and clean up upstream shuffle files immediately.

    Arrow batches are kept small meanwhile, since the JVM and Python both hold several copies.
    """
    conf = rows.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _PHASE_SETTINGS}
    for key, value in _PHASE_SETTINGS.items():
        conf.set(key, value)
    try:
        return stash(rows)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)
