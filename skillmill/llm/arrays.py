"""NumPy views of Arrow columns and indexing utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``; the inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to cumulative offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def iter_batch_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice the items at ``offsets`` into batches that exceed ``limit`` by at most their last item."""
    boundaries = [*find_run_starts(offsets[:-1] // limit).tolist(), len(offsets) - 1]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def split_distinct_chunks(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split ``texts`` into dictionary-encoded chunks, so repeated words are processed once.

    Splits between bytes a and b where ``boundary_table[a, b]`` is true. Returns the distinct
    chunks, the texts encoded as chunk indices, and the offsets of each text in those indices.
    """
    data, offsets = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = from_byte_buffers(data, boundaries).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )
