"""Score text quality by comparing its compressed size under two zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    xxhash64,
)

from skillmill.llm.frames import bounded_sample, map_text_batches, text_bytes
from skillmill.runtime import register_pickle_by_value, stash

register_pickle_by_value(__name__)

SAMPLE_ROWS = 8000
DICTIONARY_BYTES = 16 << 10
THRESHOLD = 0.7

# A dictionary helps only near the start of a frame, so texts are compressed in short blocks.
_BLOCK_BYTES = 1024
_LINES_PER_DICTIONARY = 4000
# Additive smoothing: ratios assume this many extra class-neutral bytes that compress by half.
_SMOOTHING_BYTES = 64
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class CompressionClassifier:
    """Compression dictionaries for good and bad text, calibrated by logistic regression.

    The model uses two features, both relative to the text size: the bytes saved by the good
    dictionary over the bad one, and the larger of the two compressed sizes. The second separates
    repetitive text, which both compress to almost nothing, from text too short to show a difference.
    """

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    @property
    def is_blank(self) -> bool:
        """Whether both dictionaries are empty because there were no training examples."""
        return not (self.good or self.bad)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good, or 0 if it is null or empty.

        The score depends only on the text, so identical texts get identical scores.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sizes in map(self._sizes, batches):
                logits = (_compression_features(sizes) * self.weights).sum(axis=1)
                yield pa.array(np.where(sizes[:, 0] > 0, _sigmoid(logits), 0.0))

        return map_text_batches(text, score_batches, "double")

    def sizes(self, text: Column | str) -> Column:
        """Return a text's byte sizes: raw, with the good dictionary and with the bad dictionary."""
        list_type = pa.list_(pa.int64())
        return map_text_batches(
            text,
            lambda batches: (
                pa.array(self._sizes(texts).tolist(), list_type) for texts in batches
            ),
            "array<bigint>",
        )

    def _sizes(self, texts: pa.Array) -> np.ndarray:
        codecs = [
            _create_compressor(dictionary).compress
            for dictionary in (self.good, self.bad)
        ]
        sizes = np.empty((len(texts), 3), np.int64)
        for row, text in enumerate(texts.to_pylist()):
            blocks = [
                text[i : i + _BLOCK_BYTES] for i in range(0, len(text), _BLOCK_BYTES)
            ]
            sizes[row] = len(text), *(
                sum(map(len, map(codec, blocks))) for codec in codecs
            )
        return sizes


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> CompressionClassifier:
    """Train on at most ``sample_rows`` of the ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    Half of each class trains its dictionary, using up to 4,000 distinct lines sampled from anywhere
    in the texts. The other half calibrates the score on full texts. Null ids, other labels and null
    or empty texts are skipped. Examples are deduplicated by (text, label). With no examples (e.g.
    an empty table), every non-empty text scores 0.5. Other columns are ignored.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    labeled = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    labeled = labeled.filter("label IN (0, 1)").distinct()
    labeled = stash(labeled.join(texts.select("id").distinct(), "id"))
    sampled = broadcast(bounded_sample(labeled, "id", labeled.count(), sample_rows))

    examples = texts.join(sampled, "id").filter(length(text_bytes("text")) > 0)
    hash_order = [xxhash64("text"), "label"]
    examples = (
        examples.select("text", "label")
        .distinct()
        .orderBy(*hash_order)
        .limit(sample_rows)
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(*hash_order))
    examples = stash(examples.withColumn("calibrates", row_number % 2 == 0))

    train_df = examples.filter("NOT calibrates")
    bad, good = (
        _build_dictionary(train_df.filter(f"label = {n}"), dictionary_bytes)
        for n in (0, 1)
    )
    model = CompressionClassifier(good, bad)
    calibration_rows = (
        examples.filter("calibrates").select(model.sizes("text"), "label").collect()
    )
    data = np.array(
        sorted([*sizes, label] for sizes, label in calibration_rows)
    ).reshape(-1, 4)
    return replace(
        model, weights=_calibrate(_compression_features(data[:, :3]), data[:, 3] == 1)
    )


def _build_dictionary(examples: DataFrame, size: int) -> bytes:
    """Build a dictionary from deduplicated lines, so boilerplate in both classes cannot fill it."""
    pattern = lit(rf"[^\n]{{1,{_BLOCK_BYTES}}}\n?")
    lines = examples.select(
        explode(regexp_extract_all("text", pattern, 0)).alias("line")
    )
    sampled_lines = (
        lines.distinct().orderBy(xxhash64("line")).limit(_LINES_PER_DICTIONARY)
    )
    samples = [row.line.encode() for row in sampled_lines.collect()]
    if sum(map(len, samples)) <= 4 * size or len(samples) < 16:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        3, dict_data, write_content_size=False, write_dict_id=False
    )


def _compression_features(sizes: np.ndarray) -> np.ndarray:
    raw, good, bad = sizes.T
    total = raw + _SMOOTHING_BYTES
    max_size = np.maximum(good, bad) + _SMOOTHING_BYTES / 2
    return np.column_stack(
        [np.ones(len(sizes)), (bad - good) / total, max_size / total - 0.5]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression on Platt's smoothed labels to avoid overconfidence on small samples.

    Newton steps use an upper bound on the Hessian of the loss, so they never overshoot.
    """
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    target = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = np.zeros(features.shape[1])
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + _L2_PENALTY * np.eye(len(weights))
    )
    step = np.ones_like(weights)
    while np.abs(step).max() > 1e-6:
        step = inv_hessian @ (
            features.T @ (target - _sigmoid(features @ weights)) - _L2_PENALTY * weights
        )
        weights += step
    return tuple(weights.tolist())
