"""Test unigram token counts against the tokenizers and sentencepiece libraries."""

import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from skillmill.llm.jobs import PIECE_MODEL, document_token_counts, token_counts
from skillmill.llm.tables import get_tokenizer_path
from skillmill.llm.token_counts import count_tokens
from tests.llm.support import (
    evaluate_column,
    documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support.tables import assert_rows_equal


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    vocabulary = [
        (processor.id_to_piece(i), processor.get_score(i))
        for i in range(len(processor))
    ]
    vocabulary[1:3] = []
    unigram = Unigram(vocabulary, 0, True)
    return lambda text: len(unigram.tokenize(processor.normalize(text or "")))


def write_model(path, scores):
    """Write a synthetic unigram SentencePiece model that preserves whitespace."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, piece_type=2),
        *(encode_piece(*entry) for entry in scores.items()),
    ]
    Path(path).write_bytes(b"".join(pieces) + encode_field(3, b"\x18\x00\x20\x00"))
    return str(path)


def test_breaks_ties_by_longest_last_piece(spark, tmp_path):
    scores = {"a": -1, "b": -1, "c": -9, "d": -2, "abc": -2, "cd": -2}
    model_path = write_model(tmp_path / "model", scores)
    assert SentencePieceProcessor(model_file=model_path).encode(
        "abcd", out_type=str
    ) == ["a", "b", "cd"]
    assert evaluate_column(
        spark, count_tokens("text", model_path), ["abcd", "a??a?"]
    ) == [3, 4]


@pytest.mark.parametrize("across_words", [False, True])
def test_matches_sentencepiece_with_many_tied_scores(spark, tmp_path, across_words):
    rng = random.Random(1)
    pieces = ["".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(60)]
    pieces += [
        "▁",
        "▁▁",
        "▁a",
        "▁ab",
        "▁▁b",
        "aж",
        *(["a▁b", "b▁"] if across_words else []),
    ]
    model_path = write_model(
        tmp_path / "model", {p: -rng.randint(1, 2 * len(p)) for p in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbbé  ж", k=rng.randint(0, 60))) for _ in range(800)
    ]
    expected = list(
        map(len, SentencePieceProcessor(model_file=model_path).encode(texts))
    )
    assert evaluate_column(spark, count_tokens("text", model_path), texts) == expected


def test_edge_case_rows(spark, library_count):
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(
        token_counts(with_clashing_columns(documents(spark, edge_case_rows()))),
        expected,
    )


def test_empty_table(spark):
    assert_rows_equal(token_counts(documents(spark, [])), [])


def test_document_token_counts_match_reference(spark, table_sets, library_count):
    tables = table_sets("sf0.001")
    expected = [
        (row["doc_id"], library_count(row["text"])) for row in tables.rows("documents")
    ]
    assert_rows_equal(
        document_token_counts(spark, tables.dir).drop("n_bytes"), expected
    )
