"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text, and the Viterbi recursion tracks
the token count alongside the best score, so no backtracking is needed. Texts are first split at
boundaries shared by every segmentation, so counts for repeated words can be reused.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from skillmill.llm.arrays import split_distinct_chunks, sizes_to_offsets
from skillmill.llm.frames import map_text_batches
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the minimum score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_BYTES = 32


def count_tokens(text: Column | str, model_path: str) -> Column:
    """Count the pieces in the highest-scoring segmentation of the full text.

    ``model_path`` points to a SentencePiece model. Its normalizer is applied, and its pieces and
    scores are used as a unigram vocabulary. Scores are summed in double precision. Ties between
    paths to a position go to the longest last piece. An out-of-vocabulary character counts as one
    token per UTF-8 byte if the model has byte fallback; otherwise a run of them counts as one token.
    Null and empty texts return 0, and a row's count depends only on its text.
    """
    model = Path(model_path).read_bytes()
    return map_text_batches(
        text, lambda batches: map(_TokenCounter(model).count_texts, batches), "bigint"
    )


def _build_token_boundary_table(
    pieces: Collection[str], byte_fallback: bool
) -> np.ndarray:
    """Return a mask of byte pairs that no piece, character or run of unknown characters spans."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    known = np.array(
        [byte_fallback or byte < 0x80 and chr(byte) in pieces for byte in range(256)]
    )
    return is_boundary & (known[:, None] | known)


class _TokenCounter:
    """Per-task token counter that holds the automaton and caches counts for short chunks."""

    def __init__(self, model: bytes):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        checks = (
            tokenizer.is_control,
            tokenizer.is_unknown,
            tokenizer.is_unused,
            tokenizer.is_byte,
        )
        scores = {
            tokenizer.id_to_piece(piece).replace(SPACE_MARK, " "): tokenizer.get_score(
                piece
            )
            for piece in range(len(tokenizer))
            if not any(is_special(piece) for is_special in checks)
        }
        self._normalize = tokenizer.normalize
        self._has_bytes = any(map(tokenizer.is_byte, range(len(tokenizer))))
        self._unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
        self._may_cut = _build_token_boundary_table(scores, self._has_bytes)
        self._remembered: dict[bytes, int] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()

    def count_texts(self, texts: pa.Array) -> pa.Array:
        normalized = (
            self._normalize(text.decode(errors="replace")) for text in texts.to_pylist()
        )
        texts = pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.large_binary()
        )
        chunks, chunk_indices, bounds = split_distinct_chunks(texts, self._may_cut)
        counts = self._count_chunks(chunks.to_pylist())
        return pa.array(np.diff(sizes_to_offsets(counts[chunk_indices])[bounds]))

    def _count_chunks(self, chunks: list[bytes]) -> np.ndarray:
        if len(self._remembered) + len(chunks) > _MAX_CACHED_CHUNKS:
            self._remembered.clear()
        counts = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, count in enumerate(counts) if count is None]
        self._add_unknown(set(b"".join([chunks[i] for i in cache_misses]).decode()))
        for i in cache_misses:
            counts[i] = self._viterbi(chunks[i].decode())
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                self._remembered[chunks[i]] = counts[i]
        return np.array(counts, np.int64)

    def _add_unknown(self, characters: set[str]) -> None:
        """Add unknown characters to the automaton; a token count of 0 merges adjacent unknowns."""
        unknown = [
            character for character in characters if character not in self._automaton
        ]
        for character in unknown:
            n_tokens = len(character.encode()) if self._has_bytes else 0
            self._automaton.add_word(character, (1, self._unknown_score, n_tokens))
        if unknown:
            self._automaton.make_automaton()

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, then longest first, and ties keep the first match.
        States are indexed by the last position they cover; index -1 is the empty prefix.
        """
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        last_n_tokens = [1] * len(best_scores)
        for end, (size, score, n_tokens) in self._automaton.iter(text) if text else ():
            score += best_scores[end - size]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - size] + (
                    n_tokens or last_n_tokens[end - size]
                )
                last_n_tokens[end] = n_tokens
        return counts[len(text) - 1]
