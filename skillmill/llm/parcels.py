"""Batch many small records into one row of arrays per target shard to reduce shuffle overhead."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from skillmill.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    sizes_to_offsets,
    find_run_starts,
)
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def shard_batch_schema(record_schema: str) -> str:
    """Return the DDL schema of the shard batches for records with ``record_schema``."""
    columns = ["shard int"]
    for name, data_type in map(str.split, record_schema.split(", ")):
        packed_type = (
            "struct<sizes: array<int>, zstd: binary>"
            if data_type == "binary"
            else f"array<{data_type}>"
        )
        columns.append(f"{name} {packed_type}")
    return ", ".join(columns)


def pack_shard_batches(
    records: pa.RecordBatch, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack ``records`` into one row per shard, compressing each shard's binary values together."""
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    bounds = np.append(find_run_starts(shard_ids), len(shard_ids)).astype(np.int32)
    packed = {"shard": shard_ids[bounds[:-1]].astype(np.int32)}
    for name, column in zip(records.column_names, records.take(order).columns):
        if pa.types.is_large_binary(column.type):
            data, offsets = to_byte_buffers(column)
            compress = zstandard.ZstdCompressor(level=1).compress
            blobs = [
                compress(blob.as_buffer())
                for blob in from_byte_buffers(data, offsets[bounds])
            ]
            sizes = pa.ListArray.from_arrays(bounds, np.diff(offsets).astype(np.int32))
            fields = [sizes, pa.array(blobs, pa.binary())]
            packed[name] = pa.StructArray.from_arrays(fields, ["sizes", "zstd"])
        else:
            packed[name] = pa.ListArray.from_arrays(bounds, column)
    return pa.record_batch(packed)


def unpack_shard_batches(packed: pa.Table) -> pa.RecordBatch:
    """Unpack shard batches into one row per record."""
    records = {}
    for name in packed.column_names[1:]:
        column = packed[name].combine_chunks()
        if pa.types.is_struct(column.type):
            sizes, blobs = column.flatten()
            data = b"".join(
                map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())
            )
            records[name] = from_byte_buffers(
                data, sizes_to_offsets(sizes.flatten().to_numpy())
            )
        else:
            records[name] = pc.list_flatten(column)
    return pa.record_batch(records)
