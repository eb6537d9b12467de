"""Summary reports for auditing an operator's output without reading it in full."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, sha2, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from skillmill.llm.bpe import REPLAY_BYTES, ByteBpe
from skillmill.llm.chat import PAGE_TURNS, format_conversations
from skillmill.llm.chat_template import parse_messages, unescape
from skillmill.llm.fingerprints import fingerprint_similarity, weighted_fingerprint
from skillmill.llm.frames import (
    document_key,
    finish_phase,
    map_text_batches,
    text_bytes,
)
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ROUND_TRIP_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)
_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


def round_trip_digests(bpe: ByteBpe, text: Column | str) -> Column:
    """Encode and decode a text, returning a struct (n_tokens, ids_sha256, decoded_sha256).

    Token ids are hashed as little-endian unsigned 32-bit integers and never leave the task.
    """

    def digest_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in map(bpe.encode_batch, batches):
            token_ids = (
                ids.astype("<u4") for ids in encoded.to_numpy(zero_copy_only=False)
            )
            pairs = zip(token_ids, bpe.decode_batch(encoded).to_pylist())
            rows = [
                (len(ids), _sha256(ids), _sha256(decoded)) for ids, decoded in pairs
            ]
            yield pa.array(rows, _ROUND_TRIP_TYPE)

    return map_text_batches(
        text, digest_batches, from_arrow_type(_ROUND_TRIP_TYPE), REPLAY_BYTES
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss spans parsed back from the output.

    Conversations shorter than a page are hashed in the task that renders them. Hashing is
    sequential, so the pages of a longer conversation are shuffled to one task and streamed in order.
    """
    pages = format_conversations(turns).drop("turns")
    is_short = (col("page") == 0) & (col("n_turns") < PAGE_TURNS)
    ordered = (
        pages.where(~is_short)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "page")
    )
    schema = from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    short_digests = pages.where(is_short).mapInArrow(_digest_pages, schema)
    return short_digests.union(ordered.mapInArrow(_digest_pages, schema))


def compute_edit_similarity(docs: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited_text``, and compute two similarity scores per document.

    ``near_edited`` is the similarity to the edited text. ``near_next`` is the similarity to the
    document whose ``document_key`` equals ``next_key``.
    """
    fingerprints = finish_phase(
        docs.select(
            "doc_id",
            document_key("doc_id", "text").alias("key"),
            "next_key",
            zeroifnull(length("text")).cast("bigint").alias("n_chars"),
            sha2(text_bytes("edited_text"), 256).alias("edited_sha256"),
            weighted_fingerprint("text").alias("own"),
            weighted_fingerprint("edited_text").alias("edited"),
        )
    )
    next_docs = fingerprints.select(
        col("key").alias("next_key"), col("own").alias("next")
    ).distinct()
    return fingerprints.join(next_docs, "next_key", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        lower(F.hex("own")).alias("fingerprint"),
        lower(F.hex("edited")).alias("edited_fingerprint"),
        fingerprint_similarity("own", "edited").alias("near_edited"),
        fingerprint_similarity("own", "next").alias("near_next"),
    )


def _sha256(data: bytes | np.ndarray) -> str:
    return hashlib.sha256(data).hexdigest()


def _digest_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(pages, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.record_batch(list(map(list, zip(*rows))), _CONVERSATION_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, pages: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = 0
    rewrites_history = False
    for page in pages:
        for role, text in parse_messages(page["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in page["loss_mask"]:
            loss_text = unescape(page["formatted"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(page["formatted"])
        rewrites_history |= page["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        n_chars,
        rewrites_history,
    )
