"""Normalize company names from vacancies and the registry for matching."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    translate,
)

from skillmill.functions.text import (
    WORD_CHARACTERS,
    substring_before,
    normalize_unicode,
    words,
)

# Legal forms removed from a vacancy's company name for exact matching.
STRIPPED_FORMS = ("ООО ", "АО ", "ПАО ")

# Legal forms removed as whole words for normalized matching.
LEGAL_FORM_WORDS = ("ооо", "ао", "пао", "оао", "зао")

# Informal Russian-to-Latin transliteration, split into single- and multi-character mappings.
_SINGLE_CHAR_TRANSLITERATION = (
    "абвгдезийклмнопрстуфхцыэъь",
    "abvgdeziyklmnoprstufhcye",
)
_MULTI_CHAR_TRANSLITERATION = {
    "ж": "zh",
    "ч": "ch",
    "ш": "sh",
    "щ": "sch",
    "ю": "yu",
    "я": "ya",
}
# Alternative Latin spellings, mapped to the canonical forms above.
_LATIN_VARIANTS = {"shch": "sch", "kh": "h", "ts": "c", "x": "ks", "j": "y", "w": "v"}


def strip_tokens(
    text: Column | str, tokens: Sequence[str], anchored: bool = False
) -> Column:
    """Remove all occurrences of ``tokens``, case-insensitively, in one left-to-right pass.

    With ``anchored``, a token must start a word, so 'ЗАО Икс' does not become 'ЗИкс'.
    """
    word_boundary = f"(?<![{WORD_CHARACTERS}])" if anchored else ""
    return regexp_replace(
        text, f"(?iu){word_boundary}(?:{'|'.join(map(re.escape, tokens))})", ""
    )


def employer_name(
    company_name: Column | str = "company_name", anchored: bool = False
) -> Column:
    """Strip legal forms from a vacancy's company name and truncate it at the first comma."""
    return substring_before(strip_tokens(company_name, STRIPPED_FORMS, anchored), ",")


def short_name(name: Column | str = "name") -> Column:
    """Extract a registry name from its first double quote to the next or the end; null if unquoted."""
    return get(split(name, '"', 3), 1)


def tokenize_name(name: Column | str) -> Column:
    """Tokenize a name after normalizing Unicode, lowercasing and mapping 'ё' to 'е'."""
    return words(replace(normalize_unicode(name), lit("ё"), lit("е")))


def name_key(name: Column | str) -> Column:
    """Build a normalized join key without legal forms, so that variants of a name match."""
    return array_join(
        F.filter(tokenize_name(name), lambda w: ~w.isin(*LEGAL_FORM_WORDS)), " "
    )


def extract_legal_form(name: Column | str) -> Column:
    """Return the first legal form token in a name, lowercased, or null if there is none."""
    return get(F.filter(tokenize_name(name), lambda w: w.isin(*LEGAL_FORM_WORDS)), 0)


def romanized(text: Column | str) -> Column:
    """Convert lowercase Cyrillic or Latin text to a canonical Latin spelling."""
    transliterated = translate(text, *_SINGLE_CHAR_TRANSLITERATION)
    for source, replacement in (_MULTI_CHAR_TRANSLITERATION | _LATIN_VARIANTS).items():
        transliterated = replace(transliterated, lit(source), lit(replacement))
    return transliterated


def comparable_name(name: Column | str) -> Column:
    """Build a transliterated name key, so that Cyrillic and Latin spellings match."""
    return romanized(name_key(name))
