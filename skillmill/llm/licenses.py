"""Detect licence notices in text using a positional inverted index of their rarest words.

Only the words with the highest inverse document frequency (IDF) across the notices are indexed.
Each occurrence in a text votes for a start position of its key phrase, and a position backed by all
of the phrase's indexed words is a candidate. Candidates are then verified: every key phrase must
appear verbatim near its expected offset from the first, and enough other words must match in order.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from skillmill.llm.frames import map_text_batches, with_struct_fields
from skillmill.llm.license_notices import NOTICES, Notice
from skillmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SCORE = 0.6

_INDEXED_WORDS_PER_PHRASE = 2
_SLACK_WORDS = 3
_MATCH_SCHEMA = (
    "notice: int, label: string, first_word: bigint, last_word: bigint, score: double"
)
# Keeps letters, digits and non-ASCII bytes, lowercases A-Z and maps everything else to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def scan_licenses(
    docs_df: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of every notice match in the full text.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. Each match
    has a ``notice`` index, a ``label``, zero-based ``first_word`` and ``last_word`` positions and a
    ``score``: the IDF-weighted fraction of the notice's words that matched. Matches are sorted by
    first word, then by notice, and may overlap. Null and empty texts have no words or matches.

    Every row, including duplicates, is scanned independently and returned once, so empty input
    yields empty output. Existing columns with these two names are replaced; others are preserved.
    """
    index = _InvertedIndex(notices, min_score)
    match_type = pa.struct(
        zip(
            _Match._fields,
            [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.float64()],
        )
    )
    result_type = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(match_type)})

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                (len(words), index.find(words))
                for words in map(_tokenize, texts.to_pylist())
            ]
            yield pa.array(results, result_type)

    result_ddl = f"struct<n_words: bigint, licenses: array<struct<{_MATCH_SCHEMA}>>>"
    return with_struct_fields(
        docs_df, map_text_batches(text_col, scan_batches, result_ddl)
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class _Match(NamedTuple):
    notice: int
    label: str
    first_word: int
    last_word: int
    score: float


class _Template(NamedTuple):
    """A tokenized notice with the word ranges of its key phrases."""

    label: str
    words: list[bytes]
    phrases: list[range]

    @classmethod
    def of(cls, notice: Notice) -> _Template:
        words, phrases = [], []
        for i, part in enumerate(re.split(r"\{\{|\}\}", notice.wording)):
            start = len(words)
            words += _tokenize(part.encode())
            if i % 2 and len(words) > start:
                phrases.append(range(start, len(words)))
        if not phrases:
            raise ValueError(f"a notice for {notice.label} has no key phrase")
        return cls(notice.label, words, phrases)


class _InvertedIndex:
    """An index from each key phrase's rarest words to (template id, phrase, offset) postings."""

    def __init__(self, notices: Sequence[Notice], min_score: float):
        self._min_score = min_score
        self._templates = [_Template.of(notice) for notice in notices]
        doc_freq = Counter(
            word for template in self._templates for word in set(template.words)
        )
        self._idf = {
            word: math.log(1 + len(notices) / n) for word, n in doc_freq.items()
        }
        self._postings = defaultdict(list)
        for template_id, template in enumerate(self._templates):
            for phrase in template.phrases:
                rarest_first = sorted((doc_freq[template.words[i]], i) for i in phrase)
                for _, i in rarest_first[:_INDEXED_WORDS_PER_PHRASE]:
                    self._postings[template.words[i]].append(
                        (template_id, phrase, i - phrase.start)
                    )
        self._indexed = frozenset(self._postings)

    def find(self, words: list[bytes]) -> list[_Match]:
        """Return all notice matches in a tokenized text."""
        if self._indexed.isdisjoint(words):
            return []
        phrase_hits = self._key_phrases(words)
        matches = (
            self._align(words, template_id, start - phrase.start, phrase_hits)
            for template_id, phrase, start in phrase_hits
            if phrase == self._templates[template_id].phrases[0]
        )
        return sorted(
            set(filter(None, matches)), key=lambda match: (match.first_word, match)
        )

    def _key_phrases(self, words: list[bytes]) -> set[tuple[int, range, int]]:
        """Return (template id, phrase, start) for each exact key phrase match in ``words``."""
        votes = Counter(
            (template_id, phrase, position - offset)
            for position, word in enumerate(words)
            if word in self._indexed
            for template_id, phrase, offset in self._postings[word]
        )
        return {
            (template_id, phrase, start)
            for (template_id, phrase, start), n_votes in votes.items()
            if start >= 0
            and n_votes == min(len(phrase), _INDEXED_WORDS_PER_PHRASE)
            and words[start : start + len(phrase)]
            == self._templates[template_id].words[phrase.start : phrase.stop]
        }

    def _align(
        self,
        words: list[bytes],
        template_id: int,
        offset: int,
        phrase_hits: set[tuple[int, range, int]],
    ) -> _Match | None:
        """Align a template with ``words`` and return the match, or None if there is none.

        ``offset`` is where the template would start assuming no insertions or deletions.
        """
        template = self._templates[template_id]
        alignment: dict[int, int] = {}
        template_pos, text_pos = 0, max(offset - _SLACK_WORDS, 0)
        for phrase in template.phrases:
            expected_start, slack = (
                offset + phrase.start,
                _SLACK_WORDS + (phrase.start - template_pos) // 2,
            )
            search_window = range(
                max(expected_start - slack, text_pos), expected_start + slack + 1
            )
            starts = [
                start
                for start in search_window
                if (template_id, phrase, start) in phrase_hits
            ]
            if not starts:
                return None
            start = min(starts, key=lambda start: abs(start - expected_start))
            alignment |= _align_words(
                template.words, template_pos, phrase.start, words, text_pos, start
            )
            alignment |= zip(phrase, range(start, start + len(phrase)))
            template_pos, text_pos, offset = (
                phrase.stop,
                start + len(phrase),
                start - phrase.start,
            )
        length = len(template.words)
        alignment |= _align_words(
            template.words,
            template_pos,
            length,
            words,
            text_pos,
            offset + length + _SLACK_WORDS,
        )

        weights = [self._idf[word] for word in template.words]
        score = math.fsum(
            weights[template_pos] for template_pos in alignment
        ) / math.fsum(weights)
        if score < self._min_score:
            return None
        return _Match(
            template_id,
            template.label,
            min(alignment.values()),
            max(alignment.values()),
            score,
        )


def _align_words(
    pattern: list[bytes],
    pattern_start: int,
    pattern_stop: int,
    words: list[bytes],
    start: int,
    stop: int,
) -> dict[int, int]:
    """Map positions in ``pattern[pattern_start:pattern_stop]`` to in-order matches in ``words[start:stop]``."""
    blocks = SequenceMatcher(
        None, pattern[pattern_start:pattern_stop], words[start:stop], False
    ).get_matching_blocks()
    return {
        pattern_start + a + i: start + b + i
        for a, b, size in blocks
        for i in range(size)
    }
