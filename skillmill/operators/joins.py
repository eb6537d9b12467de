"""Skew-aware joins between a large DataFrame and a table with few rows per key."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skillmill.runtime import (
    Materializer,
    materialize,
    materialize_with_metrics,
    get_parallelism,
)

SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 1_000
_BUCKETS_PER_SLICE = 64
_FIELD_BYTES = 24
_FILTER_WORD_BYTES = 32
_FILTER_BITS_PER_KEY = 3


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes (negative if broadcasting is disabled)."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size of ``field`` for each row, erring on the high side."""
    size = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return size + zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return size + 3 * zeroifnull(octet_length(to_json(field.name))).cast("bigint")
    return size


class HotKeys:
    """Detect keys in ``rows``, including null, that are too frequent for one task. Falsy if none.

    Keys are counted in a fixed number of hash buckets, so detection costs little more than a scan.
    A bucket is hot if it holds more than ``1 / (SLICES_PER_TASK * tasks)`` of the rows. This bounds
    the number of hot buckets regardless of input size, which makes them safe to broadcast.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        num_slices = SLICES_PER_TASK * get_parallelism(rows.sparkSession)
        typed_keys = (col(key).cast(rows.schema[key].dataType) for key in keys)
        self._bucket = pmod(xxhash64(*typed_keys), _BUCKETS_PER_SLICE * num_slices)
        counts = rows.groupBy(self._bucket.alias("_bucket")).count()
        counts, metrics = materialize_with_metrics(
            counts, rows=F.sum("count"), most=F.max("count")
        )
        rows_per_slice = max((metrics["rows"] or 0) / num_slices, MIN_SLICE_ROWS)
        self._any = (metrics["most"] or 0) > rows_per_slice
        self._hot = counts.filter(col("count") > rows_per_slice).select(
            "_bucket", ceil(col("count") / rows_per_slice).alias("_slices")
        )

    def __bool__(self) -> bool:
        return self._any

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slices``, the number of tasks to spread a hot key across (null for other keys)."""
        bucketed = rows.withColumn("_bucket", self._bucket)
        return bucketed.join(broadcast(self._hot), "_bucket", "left").drop("_bucket")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (rows with hot keys, remaining rows)."""
        flagged = self.with_slices(rows)
        is_hot = col("_slices").isNotNull()
        return flagged.filter(is_hot).drop("_slices"), flagged.filter(~is_hot).drop(
            "_slices"
        )


def salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``rows`` to spread them across tasks.

    Only ``table`` rows with hot keys are replicated. The salt is a hash of the whole row, so it is
    deterministic across task retries. ``rows`` should include an ID to distinguish duplicates.
    """
    hot_keys = HotKeys(rows, on)
    if not hot_keys:
        return rows.join(table, list(on), how)
    num_slices = col("_slices")
    salt = when(num_slices.isNull(), 0).otherwise(
        pmod(xxhash64(*rows.columns), num_slices)
    )
    all_salts = explode(sequence(lit(0), coalesce(num_slices - 1, lit(0))))
    left = hot_keys.with_slices(rows).withColumn("_salt", salt).drop("_slices")
    right = hot_keys.with_slices(table).withColumn("_salt", all_salts).drop("_slices")
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def apply_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter of the join keys in ``table`` (no false negatives).

    The filter is a table of 64-bit words, sized to the broadcast threshold regardless of key count.
    ``rows`` is returned unchanged if broadcasting is disabled or the key types differ.
    """
    num_words = get_broadcast_threshold(rows.sparkSession) // _FILTER_WORD_BYTES
    if num_words < 1 or rows.select(*on).dtypes != table.select(*on).dtypes:
        return rows
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6 * _FILTER_BITS_PER_KEY), num_words).alias(
        "_word"
    )
    one = lit(1).cast("bigint")
    bit_offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_FILTER_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = table.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return probed.filter(col("_bits").bitwiseAND(mask) == mask).drop("_word", "_bits")


class LookupTable:
    """A materialized lookup table that chooses its join strategy from its measured size.

    The table is broadcast only if it fits within the session's broadcast threshold. Otherwise it
    uses a shuffle join, with the other side Bloom-filtered and its hot keys salted.
    """

    def __init__(
        self,
        table: DataFrame,
        on: str | Sequence[str],
        materializer: Materializer = materialize,
    ):
        self.on = [on] if isinstance(on, str) else list(on)
        size_metrics = {
            field.name: F.sum(estimate_field_bytes(field)) for field in table.schema
        }
        self.table, self._column_bytes = materialize_with_metrics(
            table, materializer, **size_metrics
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._column_bytes[self.on[0]] is None

    @property
    def is_small(self) -> bool:
        """Whether the table's measured size is within the broadcast threshold."""
        size = sum(self._column_bytes[name] or 0 for name in self.table.columns)
        return size <= get_broadcast_threshold(self.table.sparkSession)

    def narrowed(self, *columns: str) -> LookupTable:
        """Project to the join keys and ``columns``, which may make a large table broadcastable."""
        projected = copy(self)
        projected.table = self.table.select(*self.on, *columns)
        return projected

    def join(
        self, rows: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join ``rows`` to the table; ``how`` is inner, left, left_semi or left_anti.

        The shuffle join reads ``rows`` twice, first to detect hot keys. Set ``costly`` to
        materialize ``rows`` on that path if it is expensive to recompute.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.on, how)
        if how in ("inner", "left_semi"):
            rows = apply_bloom_filter(rows, self.table, self.on)
        return salted_join(
            materialize(rows) if costly else rows, self.table, self.on, how
        )


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` through a single-use ``LookupTable``."""
    return LookupTable(table, on).join(rows, how)


def semi_join(rows: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``members``, without duplicating them. Nulls never match."""
    return lookup_join(rows, members.select(key).distinct(), key, "left_semi")


def add_membership_flag(
    rows: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, set to 1 if the row's ``key`` is in ``members`` and 0 otherwise."""
    flags = members.select(key).distinct().withColumn(flag_col, lit(1))
    return lookup_join(rows, flags, key, "left").withColumn(
        flag_col, coalesce(flag_col, lit(0))
    )


def compute_per_distinct_value(
    rows: DataFrame, column: str, name: str, costly: Callable[[str], Column]
) -> DataFrame:
    """Add ``costly(column)`` as ``name``, evaluated once per distinct value. Nulls map to null."""
    values = rows.select(column).distinct().withColumn(name, costly(column))
    return lookup_join(rows, values, column, "left").select(*rows.columns, name)
