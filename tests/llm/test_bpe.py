"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from skillmill.llm.bpe import SPLIT_PATTERN, ByteBpe
from skillmill.llm.jobs import BPE_RANKS, encoding_report
from skillmill.llm.tables import get_tokenizer_path
from tests.llm.support import (
    evaluate_column,
    documents,
    edge_case_texts,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def read_ranks(name):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("name", [BPE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *" " * 20,
        *"aaeest'.-=0179жé語🙂\u0301\u200b²",
        "'ll",
        " the",
        "ing",
    ]
    texts = edge_case_texts() + [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ]
    bpe = ByteBpe.from_rank_file(get_tokenizer_path(name))
    reference_encode = make_reference_encoder(read_ranks(name))
    assert evaluate_column(spark, bpe.encode("text"), texts) == list(
        map(reference_encode, texts)
    )
    decoded = evaluate_column(spark, bpe.decode(bpe.encode("text")), texts)
    assert decoded == [(text or "").encode() for text in texts]


def test_merges_apply_by_rank_then_left_to_right(spark):
    bpe = ByteBpe(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259, b"xyz": 260}
    )
    assert evaluate_column(
        spark, bpe.encode("text"), ["abc", "aaa", "aaaaaab", "xyz", "xyzz"]
    ) == [
        [97, 256],
        [258, 97],
        [259, 97, 257],
        [260],
        list(b"xyzz"),
    ]


def test_invalid_utf8_round_trips(spark):
    # Synthetic input that is deliberately not valid UTF-8.
    invalid_utf8 = b"ab\xff \xc3"
    bpe = ByteBpe(BYTE_RANKS)
    decoded = bpe.decode(bpe.encode(lit(invalid_utf8).cast("string")))
    assert evaluate_column(spark, decoded, ["x"]) == [invalid_utf8]


def test_decode_skips_nulls_and_rejects_unknown_ids(spark):
    bpe = ByteBpe(BYTE_RANKS | {b"ab": 300})
    ids = spark.createDataFrame([([300, None, 99],), (None,), ([],)], "ids array<int>")
    assert_rows_equal(ids.select(bpe.decode("ids")), [(b"abc",), (b"",), (b"",)])
    with pytest.raises(PythonException, match="not in the vocabulary"):
        ids.select(bpe.decode(lit([299]))).collect()


def test_handles_empty_input_and_clashing_columns(spark):
    ids = ByteBpe(BYTE_RANKS).encode("text")
    assert evaluate_column(spark, ids, []) == []
    assert_rows_equal(
        with_clashing_columns(documents(spark, [(None, "a")])).select(ids), [([97],)]
    )


def test_encoding_report_matches_tiktoken(spark, table_sets):
    tables = table_sets("sf0.001")
    reference_encode = make_reference_encoder(read_ranks(BPE_RANKS))

    def build_expected_row(row):
        ids = reference_encode(row["text"])
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )

    assert_rows_equal(
        encoding_report(spark, tables.dir),
        map(build_expected_row, tables.rows("documents")),
    )
