"""Weighted MinHash fingerprints using consistent weighted sampling.

Each sample of two fingerprints matches with probability sum(min(weights)) / sum(max(weights)), the
generalised Jaccard similarity (Ioffe, "Improved consistent sampling, weighted minhash and L1
sketching", 2010). A term's random numbers are seeded by its hash, so no shared vocabulary is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, length, lit, named_struct, sequence, size

from skillmill.functions.evaluation import bind
from skillmill.llm.arrays import (
    to_byte_buffers,
    from_byte_buffers,
    iter_batch_slices,
    mix64,
    find_run_starts,
)
from skillmill.llm.frames import map_text_batches
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_SAMPLES = 64
SAMPLE_BYTES = 2

_BATCH_BYTES = 8 << 20
_TERMS_PER_BATCH = 1 << 14


def weighted_fingerprint(text: Column | str, n_samples: int = NUM_SAMPLES) -> Column:
    """Compute a fingerprint of ``n_samples`` two-byte samples from all words in a text.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's weight is the total byte length
    of its occurrences, so similarity reflects a fraction of the text and short stop words matter
    little. Equal texts have equal fingerprints; null, empty and blank texts yield all zero bytes.
    """

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            offsets = np.arange(len(texts) + 1) * n_samples * SAMPLE_BYTES
            yield from_byte_buffers(
                _sample_texts(texts, n_samples).tobytes(), offsets
            ).cast(pa.binary())

    return map_text_batches(text, fingerprint_batches, "binary", _BATCH_BYTES)


def fingerprint_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def compute_similarity(pair: Column) -> Column:
        def samples_match(pos: Column) -> Column:
            return pair["a"].substr(pos, sample_bytes) == pair["b"].substr(
                pos, sample_bytes
            )

        starts = sequence(lit(1), length(pair["a"]), sample_bytes)
        n_matches = aggregate(
            starts, lit(0), lambda acc, pos: acc + samples_match(pos).cast("int")
        )
        return n_matches / size(starts)

    sample_bytes = lit(SAMPLE_BYTES)
    return bind(named_struct(lit("a"), a, lit("b"), b), compute_similarity)


def _sample_texts(texts: pa.Array, n_samples: int) -> np.ndarray:
    """Return one signature row per text. Texts share the draws for each (term, weight) pair."""
    text_indices, entry_indices, hashes, weights = _weighted_terms(texts)
    run_starts = find_run_starts(text_indices)
    log_weights = np.log(weights).astype(np.float32)
    signatures = np.zeros((len(texts), n_samples), f">u{SAMPLE_BYTES}")
    draws = np.empty(len(hashes), np.uint64)
    batches = list(iter_batch_slices(np.arange(len(hashes) + 1), _TERMS_PER_BATCH))
    for sample_idx, seed in enumerate(
        mix64(np.arange(1, n_samples + 1, dtype=np.uint64))
    ):
        for batch in batches:
            draws[batch] = _draw_weighted_samples(
                hashes[batch] ^ seed, log_weights[batch]
            )
        signatures[text_indices[run_starts], sample_idx] = np.minimum.reduceat(
            draws[entry_indices], run_starts
        )
    return signatures


def _weighted_terms(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Dictionary-encode the (term, weight) pairs of the texts.

    Return parallel arrays of text and entry indices, ordered by text, followed by the term hash and
    weight of each dictionary entry.
    """
    lowercased = pc.ascii_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
    word_lists = pc.ascii_split_whitespace(lowercased)
    words = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
    term_lengths = np.diff(to_byte_buffers(words.dictionary)[1])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    term_ids = words.indices.to_numpy()
    text_term_keys = (word_lists.value_parent_indices().to_numpy() << 32 | term_ids)[
        term_lengths[term_ids] > 0
    ]
    text_term_keys, counts = np.unique(text_term_keys, return_counts=True)
    entries = pa.array(counts << 32 | text_term_keys & 0xFFFFFFFF).dictionary_encode()
    counts, term_ids = np.divmod(entries.dictionary.to_numpy(), 1 << 32)
    entry_indices = entries.indices.to_numpy().astype(np.intp)
    return (
        text_term_keys >> 32,
        entry_indices,
        hashes[term_ids],
        counts * term_lengths[term_ids],
    )


def _draw_weighted_samples(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Pack each term's sort key (high 32 bits) and sample (low 32); the minimum key is selected."""
    hash1 = mix64(seeds)
    hash2 = mix64(hash1)
    hash3 = mix64(hash2)
    stride = _gamma_variates(hash1)
    scale = _gamma_variates(hash2)
    offset = _uniform_variates(hash3)[::2]
    level = np.floor(log_weights / stride + offset)
    sort_key = scale * np.exp(stride * (offset - level - 1))
    sample = (hash3 + level.astype(np.int64).view(np.uint64)) * 0x9E3779B97F4A7C15 >> 48
    return sort_key.view(np.uint32).astype(np.uint64) << 32 | sample


def _uniform_variates(bits: np.ndarray) -> np.ndarray:
    """Derive two uniform variates in the open interval (0, 1) from each random 64-bit value."""
    return (bits.view(np.uint32) >> 8 | 1).view(np.int32).astype(
        np.float32
    ) * np.float32(2**-24)


def _gamma_variates(bits: np.ndarray) -> np.ndarray:
    """Derive Gamma(2, 1) variates, each the sum of two exponential variates."""
    uniforms = _uniform_variates(bits)
    return -np.log(uniforms[::2] * uniforms[1::2])
