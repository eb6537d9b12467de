"""Match text against a large vocabulary of phrases."""

from __future__ import annotations

from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    get,
    lit,
    min_by,
    regexp_extract_all,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skillmill.functions.skills import SKILL_SUFFIXES
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Blocking keys use tokens whose characters are alphanumeric in every Unicode version, so no match
# is missed whichever version the JVM uses. Only ``_has_word_boundaries`` decides where a word ends.
_TOKEN_CHARACTERS = "0-9A-Za-zА-яЁё"
_WORD = f"[{_TOKEN_CHARACTERS}]++"
_GAP = f"[^{_TOKEN_CHARACTERS}]"


class PhraseFinder:
    """Find exact, whole-word matches for the phrases in a single-column DataFrame.

    A match cannot be preceded by a letter or digit, or followed by a letter, digit, '+' or '#'.
    A vocabulary within the broadcast threshold is broadcast as an Aho-Corasick automaton, which
    avoids shuffling the texts. A larger vocabulary is joined to the tokenized texts.
    """

    def __init__(self, phrases: DataFrame):
        self._vocabulary = LookupTable(
            phrases.toDF("phrase").filter("phrase != ''"), "phrase"
        )

    def find(
        self, rows: DataFrame, id_col: str, text_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the distinct phrases in ``text_col``, in no particular order."""
        if self._vocabulary.is_small:
            return rows.withColumn(output_col, self._scan(text_col))

        blocking_keys = materialize(
            rows.select(id_col, self._clues(text_col).alias("clues"))
        )
        hits = self._index.join(
            blocking_keys.select(id_col, explode("clues").alias("clue"))
        )
        candidates = hits.groupBy(id_col).agg(collect_list("phrase").alias(output_col))
        with_candidates = rows.join(candidates, id_col, "left")
        text_to_verify = when(col(output_col).isNotNull(), col(text_col))
        verify_udf = arrow_udf(_verify_candidates, "array<string>")
        return with_candidates.withColumn(
            output_col, verify_udf(text_to_verify, output_col)
        )

    def _scan(self, text_col: str) -> Column:
        broadcast_automaton = self._automaton

        @arrow_udf("array<string>")
        def match_phrases(texts: pa.Array) -> pa.Array:
            matches = [
                _find_phrases(text, broadcast_automaton.value)
                for text in texts.to_pylist()
            ]
            return pa.array(matches, pa.list_(pa.string()))

        return match_phrases(text_col)

    @cached_property
    def _automaton(self) -> Broadcast:
        small_vocabulary = self._vocabulary.table
        automaton = ahocorasick.Automaton()
        for phrase in small_vocabulary.toArrow()["phrase"].to_pylist():
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()
        return small_vocabulary.sparkSession.sparkContext.broadcast(automaton)

    @cached_property
    def _index(self) -> LookupTable:
        """Index each phrase by its rarest blocking key (``clue``), which any matching text shares.

        The key is one of the phrase's bigrams, falling back to its only token, then to its first
        character.
        """
        bigrams = _extract_bigrams("phrase")
        fallback_key = coalesce(get(_tokenize("phrase"), 0), substring("phrase", 1, 1))
        blocking_keys = when(size(bigrams) > 0, bigrams).otherwise(array(fallback_key))
        phrase_keys = self._vocabulary.table.select(
            "phrase", explode(blocking_keys).alias("clue")
        )
        with_counts = lookup_join(
            phrase_keys, phrase_keys.groupBy("clue").count(), "clue"
        )
        rarest_key = min_by("clue", struct("count", "clue"))
        return LookupTable(
            with_counts.groupBy("phrase").agg(xxhash64(rarest_key).alias("clue")),
            "clue",
        )

    def _clues(self, text_col: str) -> Column:
        """Return a text's distinct hashed blocking keys: its tokens, bigrams and symbols.

        A symbol is included only if it starts a phrase that has no tokens.
        """
        tokenless_phrases = self._vocabulary.table.filter(~col("phrase").rlike(_WORD))
        symbols = tokenless_phrases.agg(collect_set(substring("phrase", 1, 1))).first()[
            0
        ]
        matched_symbols = F.filter(
            lit(symbols).cast("array<string>"), lambda s: contains(text_col, s)
        )
        blocking_keys = concat(
            _tokenize(text_col), _extract_bigrams(text_col), matched_symbols
        )
        return array_distinct(transform(blocking_keys, lambda key: xxhash64(key)))


def _find_phrases(text: str | None, automaton: ahocorasick.Automaton) -> list[str]:
    matches = automaton.iter(text) if text and automaton else ()
    return list(
        {
            p
            for end, p in matches
            if _has_word_boundaries(text, end + 1 - len(p), end + 1)
        }
    )


def _verify_candidates(texts: pa.Array, suspects: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), suspects.to_pylist())
    matches = [
        [phrase for phrase in phrases or () if _contains_phrase(text, phrase)]
        for text, phrases in rows
    ]
    return pa.array(matches, pa.list_(pa.string()))


def _contains_phrase(text: str, phrase: str) -> bool:
    start = text.find(phrase)
    while start >= 0 and not _has_word_boundaries(text, start, start + len(phrase)):
        start = text.find(phrase, start + 1)
    return start >= 0


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    before = text[start - 1 : start]
    after = text[end : end + 1]
    return not (
        _is_word_character(before)
        or _is_word_character(after)
        or after in SKILL_SUFFIXES
    )


def _is_word_character(character: str) -> bool:
    return character.isalpha() or character.isdecimal()


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_WORD), 0)


def _extract_bigrams(text_col: str) -> Column:
    """Extract each pair of adjacent tokens, including the separator between them."""
    spans = regexp_extract_all(
        text_col, lit(f"(?=({_WORD}{_GAP}++{_WORD})|){_WORD}"), 1
    )
    return array_remove(spans, "")
