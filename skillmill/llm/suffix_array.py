"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted LCP array.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting", and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (both 2009).
"""

from __future__ import annotations

import numpy as np

from skillmill.llm.arrays import sliding_uint64, sizes_to_offsets, concat_ranges
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_NONE = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the bytes in ``data``, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.intp)
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, by position, the LCP length of each suffix and its predecessor in ``order``.

    If both suffixes are preceded by the same byte, the LCP is reducible: it is one less than at the
    previous position. Only irreducible positions are compared, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(size)
    prev = np.full(size, size)
    prev[order[1:]] = order[:-1]
    reducible = (
        (data[positions - 1] == data[prev - 1])
        & (positions > 0)
        & (prev % (size or 1) > 0)
    )

    words = sliding_uint64(data)
    lcp = np.zeros(size, np.intp)
    max_lcp = size - np.maximum(positions, prev)
    active, depth = np.flatnonzero(~reducible), 0
    while len(active):
        difference = words[active + depth] ^ words[prev[active] + depth]
        equal_bytes = (np.bitwise_count(~difference & (difference - 1)) >> 3).astype(
            np.intp
        )
        lcp[active] = depth + equal_bytes
        depth += 8
        active = active[equal_bytes == 8]
        active = active[max_lcp[active] > depth]
    return np.maximum.accumulate(positions + np.minimum(lcp, max_lcp)) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``text``, which must end in a unique 0 sentinel."""
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    induce = _InducedSorter(text, is_s_type)

    order = induce(lms_positions[np.argsort(text[lms_positions], kind="stable")])
    sorted_lms = order[is_lms[order]]
    ranks = _name_lms_substrings(text, lms_positions, np.cumsum(is_lms)[sorted_lms] - 1)
    if ranks.max() + 1 == len(ranks):
        return induce(sorted_lms)
    return induce(lms_positions[_sort_suffixes(ranks)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next); a run of one symbol takes the type of its end."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_lms_substrings(
    text: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings according to ``order``."""
    sizes = (np.diff(starts, append=starts[-1]) + 1)[order]
    starts = starts[order]
    differs = np.concatenate([[False], sizes[1:] != sizes[:-1]])
    active, depth = np.flatnonzero(~differs)[1:], 0
    while len(active):
        mismatch = text[starts[active] + depth] != text[starts[active - 1] + depth]
        differs[active[mismatch]] = True
        depth += 1
        active = active[~mismatch & (sizes[active] > depth)]
    ranks = np.empty(len(order), np.int16 if differs.sum() < 2**15 - 1 else np.int32)
    ranks[order] = np.cumsum(differs)
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        self._sizes = np.bincount(text)
        self._larger = np.bincount(text[~is_s_type], minlength=len(self._sizes))
        # Bucket of the suffix one position earlier. The S-type pass uses reversed bucket order.
        reversed_buckets = text.dtype.type(len(self._sizes) - 1) - text
        self._larger_before = np.insert(np.where(is_s_type, _NONE, text), 0, _NONE)
        self._smaller_before = np.insert(
            np.where(is_s_type, reversed_buckets, _NONE), 0, _NONE
        )

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        lms_counts = np.bincount(self._text[lms_suffixes], minlength=len(self._sizes))
        heads = sizes_to_offsets(self._larger + lms_counts)
        ascending = np.full(heads[-1], _NONE)
        ascending[concat_ranges(heads[:-1] + self._larger, lms_counts)] = lms_suffixes
        _induce_pass(ascending, heads.copy(), self._larger_before)
        l_type = ascending[concat_ranges(heads[:-1], self._larger)]

        heads = sizes_to_offsets(self._sizes[::-1])
        descending = np.full(heads[-1], _NONE)
        descending[
            concat_ranges(heads[1:] - self._larger[::-1], self._larger[::-1])
        ] = l_type[::-1]
        descending[-1] = len(self._text) - 1
        _induce_pass(descending, heads, self._smaller_before)
        return descending[::-1]


def _induce_pass(
    order: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``order`` and insert the predecessor of each suffix at the head of its bucket.

    All entries up to the next empty slot are final, so they are processed in one vectorized step.
    """
    offset = 0
    batch_size = 1
    indices = np.arange(len(order))
    while offset < len(order):
        batch = order[offset : offset + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _NONE:
            batch = batch[:min_index]
        offset += len(batch)
        batch_size = 2 * len(batch) + 1024

        buckets = prev_buckets[batch]
        induced = (buckets != _NONE).nonzero()[0]
        induced = induced[buckets[induced].argsort(kind="stable")]
        buckets = buckets[induced].astype(np.intp)
        bucket_starts = indices[: len(buckets)].copy()
        bucket_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = (
            heads[buckets]
            + indices[: len(buckets)]
            - np.maximum.accumulate(bucket_starts)
        )
        order[slots] = batch[induced] - 1
        heads[buckets] = slots + 1
