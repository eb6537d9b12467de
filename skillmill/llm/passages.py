"""Remove passages that occur in an earlier document, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of
its half-length substrings, so identical windows always share an anchor and adjacent windows usually
do. A *segment* is a run of windows with the same anchor. Sharding by anchor co-locates all copies
of a window regardless of how the documents are partitioned, so the result is exact; hashes only
determine which windows are compared.

1. Shuffle only the anchors to find the *excerpts*: the parts of each text with repeated anchors.
2. Shuffle the excerpts' segments to their shards, deduplicate them, and find identical windows
   using suffix arrays over the distinct segments of each anchor.
3. Join the duplicate spans back to their documents and remove them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from skillmill.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    sliding_uint64,
    iter_batch_slices,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from skillmill.llm.frames import (
    MAX_ID,
    document_key,
    finish_phase,
    text_bytes,
    unique_column_name,
)
from skillmill.llm.parcels import (
    pack_shard_batches,
    shard_batch_schema,
    unpack_shard_batches,
)
from skillmill.llm.suffix_array import permuted_lcp_array, suffix_array
from skillmill.runtime import (
    register_pickle_by_value,
    ensure_parallelism,
    get_parallelism,
)

register_pickle_by_value(__name__)

MIN_BYTES = 50
CELL_BYTES = 1 << 20
CELLS_PER_SHARD = 16
CROWDING_MARKS = 1 << 22

_BATCH_BYTES = 5 << 20
_HASH_BLOCK = 1 << 16
_SEGMENT_WINDOWS = 64
_SAMPLES_PER_CELL = 64
_SPAN_SCHEMA = "id bigint, variant bigint, start int, size int"
_KEY_COLUMNS = ["id", "variant"]
_SPAN_COLUMNS = [*_KEY_COLUMNS, "start", "size"]


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Adds ``removed``, the merged spans as (start, end) byte offsets into the UTF-8 text, and
    ``kept``, the remaining bytes, replacing any columns with those names. A span boundary may split
    a multi-byte character.

    Matches are computed on the original text and never cross document boundaries. Null and empty
    texts produce no bytes and no spans. Duplicates within a text, or between rows with the same id,
    are kept, and null ids sort last. Every row is returned exactly once regardless of length, so
    empty input returns no rows. ``cell_bytes``, the target size of each suffix array, does not
    affect the result.
    """
    annotated = _with_duplicate_spans(
        docs, "removed", id_col, text_col, min_bytes, cell_bytes
    )
    retained_bytes = arrow_udf(_join_retained_bytes, "binary")(
        text_bytes(text_col), "removed"
    )
    return annotated.withColumn("kept", retained_bytes)


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each text with what ``remove_repeated_passages`` retains, preserving other columns.

    Partially removed characters are removed entirely, and fully removed documents are dropped.
    Texts with no duplicate spans, including null and empty ones, are unchanged.
    """
    spans_col = unique_column_name(docs, "removed")
    annotated = _with_duplicate_spans(
        docs, spans_col, id_col, text_col, min_bytes, CELL_BYTES
    )
    is_unchanged = F.size(spans_col) == 0
    retained = annotated.filter(
        is_unchanged | (count_span_bytes(spans_col) < octet_length(text_col))
    )
    affected_text = text_bytes(when(~is_unchanged, col(text_col)))
    deduplicated = arrow_udf(_decode_retained_text, "string")(affected_text, spans_col)
    return retained.withColumn(
        text_col, when(is_unchanged, col(text_col)).otherwise(deduplicated)
    ).drop(spans_col)


def count_span_bytes(runs: Column | str) -> Column:
    """Return the total length in bytes of an array of (start, end) spans."""
    zero = lit(0).cast("bigint")
    return aggregate(runs, zero, lambda acc, span: acc + (span["end"] - span["start"]))


def _with_duplicate_spans(
    docs: DataFrame,
    name: str,
    id_col: str,
    text_col: str,
    min_bytes: int,
    cell_bytes: int,
) -> DataFrame:
    """Add column ``name`` with the merged byte spans to remove from each document."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    key = document_key(id_col, text_col)
    has_unique_ids = (
        docs.groupBy(key["id"].alias("id")).count().filter("count > 1").isEmpty()
    )
    if has_unique_ids:
        # Unique ids need no variant, and a constant compresses away in the shuffle.
        key = key.withField("variant", lit(0).cast("bigint"))
    key_fields = (key[name].alias(name) for name in _KEY_COLUMNS)
    texts = docs.select(*key_fields, text_bytes(text_col).alias("text"))
    if not has_unique_ids:
        texts = finish_phase(texts.dropDuplicates(_KEY_COLUMNS))

    spans = _find_duplicate_spans(texts, min_bytes, cell_bytes)
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "found")
    spans = spans.select(
        struct(*_KEY_COLUMNS).alias(key_col), spans.runs.alias(spans_col)
    )
    joined = docs.withColumn(key_col, key).join(spans, key_col, "left")
    return joined.withColumn(name, coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, cell_bytes: int
) -> DataFrame:
    """Return the duplicate spans (``runs``) of each (id, variant, text) row that has any."""
    windows_per_text = greatest(length("text") - min_bytes + 1, lit(0))
    n_windows = texts.agg(F.sum(windows_per_text)).first()[0] or 0
    layout = _ShardLayout.for_corpus(n_windows, min_bytes, cell_bytes)

    anchors = texts.mapInArrow(
        layout.send_anchors,
        shard_batch_schema(f"{_SPAN_SCHEMA}, anchor bigint, recurs boolean"),
    )
    candidates = _find_spans_by_shard(
        anchors, layout.shards, _find_repeated_anchor_spans
    )

    def extract_excerpt(span: Column) -> Column:
        text = substring("text", span["start"] + 1, span["end"] - span["start"])
        return struct(span["start"].alias("offset"), text.alias("text"))

    excerpts = texts.join(candidates, _KEY_COLUMNS).select(
        *_KEY_COLUMNS, inline(transform("runs", extract_excerpt))
    )
    excerpts = ensure_parallelism(finish_phase(excerpts))

    cell_sizes = excerpts.mapInArrow(layout.weigh_cells, "cell bigint, bytes bigint")
    cell_sizes = cell_sizes.groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    # Track skewed cells in a bounded number of buckets. A collision splits a cell unnecessarily,
    # which only costs time.
    skewed_buckets = (
        cell_sizes.filter(cell_sizes.bytes > 2 * cell_bytes)
        .select(cell_sizes.cell % layout.marks)
        .distinct()
    )
    layout = replace(
        layout, crowded=skewed_buckets.toArrow()[0].to_numpy().astype(np.int32)
    )

    segments = excerpts.mapInArrow(
        layout.send_segments, shard_batch_schema(f"{_SPAN_SCHEMA}, bytes binary")
    )
    return _find_spans_by_shard(segments, layout.shards, layout.search)


def _find_spans_by_shard(
    shard_batches: DataFrame,
    n_shards: int,
    find_spans: Callable[[pa.RecordBatch], pa.Table],
) -> DataFrame:
    """Apply ``find_spans`` to each shard's records and merge the resulting spans per document."""
    sharded = shard_batches.repartitionById(
        min(n_shards, get_parallelism(shard_batches.sparkSession)), "shard"
    )
    spans = sharded.groupBy("shard").applyInArrow(
        lambda shard: find_spans(unpack_shard_batches(shard)), _SPAN_SCHEMA
    )
    spans_by_doc = spans.groupBy(*_KEY_COLUMNS).agg(
        collect_list(struct("start", "size")).alias("spans")
    )
    merged = arrow_udf(_merge_spans, "array<struct<start: int, end: int>>")("spans")
    return finish_phase(spans_by_doc.select(*_KEY_COLUMNS, merged.alias("runs")))


@dataclass(frozen=True)
class _ShardLayout:
    """Segmentation and partitioning scheme: anchors hash to cells, which are grouped in shards."""

    window: int
    cells: int
    cell_bytes: int
    marks: int
    crowded: np.ndarray | tuple[int, ...] = ()

    @classmethod
    def for_corpus(cls, n_windows: int, window: int, cell_bytes: int) -> _ShardLayout:
        """Create a layout sized for ``cell_bytes`` per cell even if every segment is repeated."""
        windows_per_segment = (window - window // 2 + 2) / 2
        segment_bytes = n_windows * (1 + (window - 1) / windows_per_segment)
        n_cells = max(1, math.ceil(segment_bytes / cell_bytes))
        return cls(window, n_cells, cell_bytes, CROWDING_MARKS)

    @property
    def shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.cells / CELLS_PER_SHARD)

    def send_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each segment's span and anchor, without its bytes, to a shard.

        Only an anchor's first occurrence in a batch goes to that anchor's shard. The rest are known
        repeats and can go to any shard, which avoids skew from very common passages.
        """
        for docs in _split_batches(batches):
            rows, start, size, anchor = _segment_texts(
                *to_byte_buffers(docs["text"]), self.window
            )
            _, first_idx, counts = np.unique(
                anchor, return_index=True, return_counts=True
            )
            is_repeated, is_duplicate = np.ones((2, len(anchor)), bool)
            is_repeated[first_idx], is_duplicate[first_idx] = counts > 1, False
            records = _build_span_records(
                docs, rows, start, size, anchor=anchor, recurs=is_repeated
            )
            yield self._deal(records, anchor, is_duplicate)

    def weigh_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield samples whose bytes sum to each cell's estimated size, deduplicated per batch."""
        sample_interval = max(1, self.cell_bytes // (_SAMPLES_PER_CELL * self.window))
        for excerpts in _split_batches(batches):
            data, offsets = to_byte_buffers(excerpts["text"])
            for _, start, size, anchor in self._segment_lots(data, offsets):
                codes = _gather_bytes(data, start, size).dictionary_encode().indices
                _, first_idx = np.unique(codes, return_index=True)
                sampled = first_idx[
                    mix64(start[first_idx].astype(np.uint64) + 1) % sample_interval == 0
                ]
                estimates = {
                    "cell": anchor[sampled] % self.cells,
                    "bytes": size[sampled] * sample_interval,
                }
                yield pa.record_batch(estimates)

    def send_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route each excerpt's segments, including their bytes, to their shards.

        A segment that also occurs in an earlier document of the same batch is a known duplicate, so
        it is sent without its bytes and can go to any shard.
        """
        for excerpts in _split_batches(batches):
            data, offsets = to_byte_buffers(excerpts["text"])
            shift = excerpts["offset"].to_numpy() - offsets[:-1]
            for rows, start, size, anchor in self._segment_lots(data, offsets):
                ids = excerpts["id"].to_numpy()[rows]
                distinct, codes, min_ids = _deduplicate_segments(
                    _gather_bytes(data, start, size), ids
                )
                is_duplicate = ids > min_ids[codes]
                payload = distinct.take(pa.array(codes, mask=is_duplicate))
                records = _build_span_records(
                    excerpts, rows, start + shift[rows], size, bytes=payload
                )
                yield self._deal(records, anchor, is_duplicate)

    def search(self, records: pa.RecordBatch) -> pa.Table:
        """Return the spans in a shard whose windows also occur in an earlier document."""
        ids = records["id"].to_numpy()
        distinct, codes, min_ids = _deduplicate_segments(records["bytes"], ids)
        sizes = np.diff(to_byte_buffers(distinct)[1])
        is_duplicate = (ids > min_ids[codes]) | (sizes[codes] == 0)
        results = [records.select(_SPAN_COLUMNS).filter(is_duplicate)]

        earliest_rows = np.flatnonzero(~is_duplicate)
        earliest_rows = earliest_rows[np.argsort(codes[earliest_rows])]
        row_offsets = sizes_to_offsets(
            np.bincount(codes[earliest_rows], minlength=len(distinct))
        )
        for candidates in _iter_candidate_batches(
            distinct, self.window, self.cell_bytes
        ):
            match_idx, offset, size = _find_duplicate_windows(
                distinct.take(candidates), min_ids[candidates], self.window
            )
            counts = np.diff(row_offsets)[candidates[match_idx]]
            rows = earliest_rows[
                concat_ranges(row_offsets[candidates[match_idx]], counts)
            ]
            start = records["start"].to_numpy()[rows] + np.repeat(offset, counts)
            results.append(
                _build_span_records(records, rows, start, np.repeat(size, counts))
            )
        return pa.Table.from_batches(results)

    def _deal(
        self, records: pa.RecordBatch, anchor: np.ndarray, is_duplicate: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into shard batches by anchor, or by id and offset for known duplicates."""
        position_hash = mix64(records["id"].to_numpy().view(np.uint64)).view(np.int64)
        position_hash += records["start"].to_numpy()
        cells = np.where(is_duplicate, position_hash, anchor) % self.cells
        return pack_shard_batches(records, cells % self.shards)

    def _segment_lots(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield batches of (row, start in data, size, anchor), splitting segments in skewed cells.

        Each window of a split segment becomes its own segment, anchored by the full window's hash.
        This distributes the many contexts of a common phrase while co-locating identical windows.
        """
        rows, start, size, anchor = _segment_texts(data, offsets, self.window)
        start += offsets[rows]
        is_skewed = np.isin(anchor % self.cells % self.marks, self.crowded)
        n_parts = np.where(is_skewed, size - self.window + 1, 1)
        size = np.where(is_skewed, self.window, size)
        for batch in iter_batch_slices(sizes_to_offsets(n_parts * size), _BATCH_BYTES):
            source = np.repeat(np.arange(batch.start, batch.stop), n_parts[batch])
            starts = concat_ranges(start[batch], n_parts[batch])
            anchors = anchor[source]
            is_split = is_skewed[source]
            anchors[is_split] = _anchors_at(
                data, starts[is_split], self.window, self.window
            )
            yield rows[source], starts, size[source], anchors


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        rows[batch]
        for rows in batches
        for batch in iter_batch_slices(to_byte_buffers(rows["text"])[1], _BATCH_BYTES)
    )


def _build_span_records(
    docs: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    **extra_columns: object,
) -> pa.RecordBatch:
    """Build span records for the given ``rows`` of ``docs``, appending ``extra_columns``."""
    keys = {name: docs[name].take(rows) for name in ("id", "variant")}
    span = {"start": start.astype(np.int32), "size": size.astype(np.int32)}
    return pa.record_batch(keys | span | extra_columns)


def _gather_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract the given byte ranges from ``data``. Ranges may overlap."""
    offsets = sizes_to_offsets(sizes)
    parts = [
        data[concat_ranges(starts[batch], sizes[batch])]
        for batch in iter_batch_slices(offsets, _HASH_BLOCK)
    ]
    return from_byte_buffers(b"".join(parts), offsets)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes. ``size`` must be at least 8."""
    words = sliding_uint64(data)
    count = max(len(data) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, size - 8, 8), size - 8]:
        hashes ^= hashes >> 29
        hashes += words[offset : offset + count]
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _anchors_at(
    data: np.ndarray, starts: np.ndarray, window: int, size: int
) -> np.ndarray:
    """Compute the anchor of the window at each of ``starts`` from its ``size``-byte substrings."""
    min_hashes = np.empty(len(starts), np.uint64)
    for batch in iter_batch_slices(np.arange(len(starts) + 1) * window, _HASH_BLOCK):
        windows = sliding_window_view(data, window)[starts[batch]]
        hashes = sliding_window_view(
            _substring_hashes(windows.ravel(), size), window - size + 1
        )
        min_hashes[batch] = hashes[::window].min(axis=1)
    return _hashes_to_anchors(min_hashes)


def _hashes_to_anchors(hashes: np.ndarray) -> np.ndarray:
    return (mix64(hashes) >> 1).astype(np.int64)


def _segment_texts(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split concatenated texts into segments and return each one's row, start, size and anchor."""
    n_windows = max(len(data) - window + 1, 0)
    bounds = np.sort(np.concatenate([offsets, offsets - window + 1]))
    starts = [np.empty(0, np.int64)]
    segment_hashes = [np.empty(0, np.uint64)]
    for block in range(0, n_windows, _HASH_BLOCK):
        min_hashes = _substring_hashes(
            data[block : block + _HASH_BLOCK + window - 1], window // 2
        )
        covered = 1
        hashes_per_window = window - window // 2 + 1
        while covered < hashes_per_window:
            stride = min(covered, hashes_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-stride], min_hashes[stride:])
            covered = covered + stride
        is_start = np.concatenate([[True], min_hashes[1:] != min_hashes[:-1]])
        is_start[
            bounds[slice(*bounds.searchsorted([block, block + len(min_hashes)]))]
            - block
        ] = True
        starts.append(np.flatnonzero(is_start) + block)
        segment_hashes.append(min_hashes[starts[-1] - block])

    # Cap the segment size, since periodic text produces long runs with the same anchor.
    start = np.concatenate(starts)
    n_parts = -(-np.diff(start, append=n_windows) // _SEGMENT_WINDOWS)
    start = np.repeat(start, n_parts) + _SEGMENT_WINDOWS * concat_ranges(0, n_parts)
    size = np.diff(start, append=n_windows) + window - 1
    anchor = np.repeat(_hashes_to_anchors(np.concatenate(segment_hashes)), n_parts)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(start.searchsorted(offsets)))
    in_bounds = start + size <= offsets[rows + 1]
    return (
        rows[in_bounds],
        (start - offsets[rows])[in_bounds],
        size[in_bounds],
        anchor[in_bounds],
    )


def _find_repeated_anchor_spans(places: pa.RecordBatch) -> pa.Table:
    """Return the spans in a shard whose anchor occurs more than once in the corpus."""
    _, codes, counts = np.unique(
        places["anchor"], return_inverse=True, return_counts=True
    )
    is_repeated = (counts[codes] > 1) | np.asarray(places["recurs"])
    return pa.Table.from_batches([places.select(_SPAN_COLUMNS).filter(is_repeated)])


def _deduplicate_segments(
    segments: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, each input's dictionary code, and the minimum id per code."""
    encoded = segments.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), MAX_ID)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, codes, min_ids


def _iter_candidate_batches(
    segments: pa.Array, window: int, limit: int
) -> Iterator[np.ndarray]:
    """Yield indices of segments that share an anchor, in batches of about ``limit`` bytes.

    Segments with the same anchor are always in the same batch.
    """
    data, offsets = to_byte_buffers(segments)
    sizes = np.diff(offsets)
    anchor = np.zeros(len(segments), np.int64)
    non_empty = np.flatnonzero(sizes)
    anchor[non_empty] = _anchors_at(data, offsets[non_empty], window, window // 2)
    order = non_empty[np.argsort(anchor[non_empty])]
    group_sizes = np.diff(find_run_starts(anchor[order]), append=len(order))
    order = order[np.repeat(group_sizes > 1, group_sizes)]
    bounds = sizes_to_offsets(group_sizes[group_sizes > 1])
    for batch in iter_batch_slices(sizes_to_offsets(sizes[order])[bounds], limit):
        yield order[bounds[batch.start] : bounds[batch.stop]]


def _find_duplicate_windows(
    segments: pa.Array, ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return (segment, start, size) for runs of windows that occur in a segment with a smaller id.

    Identical windows are adjacent in the suffix array, with an LCP of at least ``window``.
    """
    data, offsets = to_byte_buffers(segments)
    suffixes = suffix_array(data)
    matches_previous = (permuted_lcp_array(data, suffixes) >= window)[suffixes]
    in_group = matches_previous | np.append(matches_previous[1:], False)
    positions = suffixes[in_group]
    group = np.cumsum(~matches_previous[in_group])

    segment_idx = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(offsets))
    in_bounds = positions + window <= offsets[segment_idx[positions] + 1]
    positions = positions[in_bounds]
    group = group[in_bounds]
    doc_ids = ids[segment_idx[positions]]
    min_ids = np.full(group.max(initial=0) + 1, MAX_ID)
    np.minimum.at(min_ids, group, doc_ids)

    duplicate_positions = np.sort(positions[doc_ids > min_ids[group]])
    run_starts = find_run_starts(
        duplicate_positions - np.arange(len(duplicate_positions))
    )
    start = duplicate_positions[run_starts]
    size = np.diff(run_starts, append=len(duplicate_positions)) + window - 1
    return segment_idx[start], start - offsets[segment_idx[start]], size


def _merge_spans(spans: pa.Array) -> pa.Array:
    """Merge each row's overlapping or adjacent (start, size) spans into sorted (start, end) spans."""
    row_prefix = spans.value_parent_indices().to_numpy() << 32
    start, size = (field.to_numpy() for field in spans.flatten().flatten())
    starts, ends = np.sort(row_prefix + start), np.sort(row_prefix + start + size)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = np.append(starts[:1], starts[gaps + 1]), np.append(
        ends[gaps], ends[-1:]
    )
    merged = [(endpoints & 0xFFFFFFFF).astype(np.int32) for endpoints in (starts, ends)]
    bounds = sizes_to_offsets(np.bincount(starts >> 32, minlength=len(spans))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(merged, ["start", "end"])
    )


def _iter_retained_parts(texts: pa.Array, runs: pa.Array) -> Iterator[list[bytes]]:
    for text, removed in zip(texts, runs):
        bounds = [
            0,
            *(offset for span in removed.as_py() for offset in span.values()),
            None,
        ]
        data = text.as_py()
        yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _join_retained_bytes(texts: pa.Array, runs: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_retained_parts(texts, runs)], pa.binary()
    )


def _decode_retained_text(texts: pa.Array, runs: pa.Array) -> pa.Array:
    decoded = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(texts, runs)
    ]
    return pa.array(decoded, pa.string())
