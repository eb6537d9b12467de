"""Byte-level BPE that applies the merges in one pass over all distinct words in a batch.

An inverted index maps each merge to the positions of its token pair. Merges are processed in rank
order: each is applied at all its positions at once, and only the neighbouring pairs are reindexed.
Words are tokenized independently of their context, so each task encodes its own partition and no
shuffle is needed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from skillmill.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    split_distinct_chunks,
    iter_batch_slices,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from skillmill.llm.frames import map_text_batches
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern of the 50k byte-level vocabularies. Merges never cross word boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

REPLAY_BYTES = 8 << 20

_NONE = -1
_BATCH_SIZE = 1 << 19


class ByteBpe:
    """A byte-level BPE tokenizer built from a token-to-rank mapping; ranks are the token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        sentinel = (np.iinfo(np.int64).max, _NONE)
        self._pairs, self._merged = np.array(sorted([*merges, sentinel])).T.copy()

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a full text as token ids, without special tokens; null or empty text yields none.

        Overlapping merges are resolved leftmost first. Invalid UTF-8 bytes are encoded like
        punctuation. A row's ids depend only on its own text, regardless of length.
        """
        return map_text_batches(
            text, partial(map, self.encode_batch), "array<int>", REPLAY_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes. Nulls produce no bytes, and an unknown id fails the job."""
        return arrow_udf(self.decode_batch, "binary")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow batch of binary ``texts`` in a single merge pass; see ``encode``."""
        chunks, chunk_indices, text_offsets = split_distinct_chunks(
            texts, _build_word_boundary_table()
        )
        words, chunk_offsets = _pretokenize(chunks)
        words = words.dictionary_encode()
        chunk_tokens = _concat_lists(
            self._replay(words.dictionary).take(words.indices), chunk_offsets
        )
        return _concat_lists(chunk_tokens.take(chunk_indices), text_offsets)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow batch of token id lists; see ``decode``."""
        parts = [
            self._decode_ids(id_lists[batch])
            for batch in iter_batch_slices(_list_offsets(id_lists), _BATCH_SIZE)
        ]
        return (
            pa.chunked_array(parts, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    def _decode_ids(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        tokens = self._tokens.take(ids)
        if tokens.null_count > ids.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, offsets = to_byte_buffers(tokens)
        return from_byte_buffers(data, offsets[_list_offsets(id_lists)])

    def _replay(self, words: pa.Array) -> pa.ListArray:
        """Apply the merges and return each word's token ids. Words must be non-empty."""
        data, offsets = to_byte_buffers(words)
        tokens = self._byte_ids[data]
        # A word in the vocabulary becomes a single token, even if no merge sequence produces it.
        word_ids = pc.index_in(words, self._tokens).fill_null(_NONE).to_numpy()
        in_vocab = np.flatnonzero(word_ids != _NONE)
        tokens[concat_ranges(offsets[in_vocab], np.diff(offsets)[in_vocab])] = _NONE
        tokens[offsets[in_vocab]] = word_ids[in_vocab]

        tokens = _PairIndex(tokens, offsets, self._pairs, self._merged).merge_all()
        starts = np.flatnonzero(tokens != _NONE)
        return pa.ListArray.from_arrays(
            starts.searchsorted(offsets).astype(np.int32), tokens[starts]
        )


class _PairIndex:
    """An inverted index from merge rank to positions, over words stored as linked lists of tokens.

    The position after the last is a sentinel that marks word boundaries and holds no token.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        pairs: np.ndarray,
        merged_ids: np.ndarray,
    ):
        self._pairs, self._merged = pairs, merged_ids
        sentinel = len(tokens)
        self._tokens = np.append(tokens, np.int32(_NONE))
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._next = np.minimum(positions + 1, sentinel)
        self._previous = positions - 1
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = sentinel
        self._due = np.full(sentinel + 1, _NONE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        for start in range(0, sentinel, _BATCH_SIZE):
            self._post(positions[start : start + _BATCH_SIZE])

    def merge_all(self) -> np.ndarray:
        """Apply every merge in rank order and return the token that starts at each position."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            candidates = np.concatenate(self._postings.pop(rank), dtype=np.intp)
            left = np.sort(candidates[self._due[candidates] == rank])
            if len(left):
                self._merge(left[find_run_starts(left)], rank)
        return self._tokens[:-1]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._next[left]
        overlaps = right[:-1] == left[1:]
        if overlaps.any():
            run_starts = np.flatnonzero(np.concatenate([[True], ~overlaps]))
            keep_mask = concat_ranges(0, np.diff(run_starts, append=len(left))) % 2 == 0
            left, right = left[keep_mask], right[keep_mask]
        self._tokens[left] = rank
        self._tokens[right] = self._due[right] = _NONE
        self._next[left] = successors = self._next[right]
        self._previous[successors] = left
        self._post(np.concatenate([self._previous[left], left]))

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs that start at ``positions``. Older postings for them become stale."""
        keys = (
            self._tokens[positions].astype(np.int64) << 32
            | self._tokens[self._next[positions]]
        )
        idx = self._pairs.searchsorted(keys)
        self._due[positions] = ranks = np.where(
            self._pairs[idx] == keys, self._merged[idx], _NONE
        )
        order = ranks.argsort()[np.count_nonzero(ranks == _NONE) :]
        positions = positions[order].astype(np.int32)
        ranks = ranks[order]
        starts = find_run_starts(ranks)
        for rank, bounds in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), None])
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._ranks, rank)
            self._postings[rank].append(positions[slice(*bounds)])


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of byte pairs that ``SPLIT_PATTERN`` splits regardless of context.

    A split precedes every space, unless the previous byte could end a whitespace character. All
    whitespace code points are below U+3001.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, ord(" ")] = True
    is_boundary[
        [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
    ] = False
    return is_boundary


def _pretokenize(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``chunks`` into words; return the words and the offsets that delimit each chunk."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    data, offsets = to_byte_buffers(chunks)
    sizes = [np.empty(0, np.int64)]
    for batch in iter_batch_slices(offsets, _BATCH_SIZE):
        texts = (
            chunk.decode("utf-8", "surrogateescape")
            for chunk in chunks[batch].to_pylist()
        )
        words = chain.from_iterable(map(find_words, texts))
        sizes.append([len(word.encode("utf-8", "surrogateescape")) for word in words])
    word_offsets = sizes_to_offsets(np.concatenate(sizes))
    return from_byte_buffers(data, word_offsets), word_offsets.searchsorted(offsets)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of ``lists`` delimited by ``group_offsets`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
