"""Column expressions for strings and URLs."""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_except,
    coalesce,
    concat,
    from_json,
    left,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    replace,
    sequence,
    size,
    substring_index,
    transform,
    when,
)

WORD_CHARACTERS = r"\p{L}\p{Nd}"

_JSON_ESCAPES = [(c, json.dumps(c)[1:-1]) for c in ["\\", '"', *map(chr, range(0x20))]]


def substring_before(text: Column | str, separator: str) -> Column:
    """Return the untrimmed text before the first ``separator``, or all of it if there is none."""
    return substring_index(text, separator, 1)


def strip_query(url: Column | str) -> Column:
    """Remove the query string from a URL."""
    return substring_before(url, "?")


def last_path_segment(url: Column | str) -> Column:
    """Return the part of a URL after the last slash, ignoring the query string."""
    return substring_index(strip_query(url), "/", -1)


def plain_spaces(text: Column | str) -> Column:
    """Replace non-breaking spaces with regular spaces."""
    return replace(text, lit("\N{NO-BREAK SPACE}"), lit(" "))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null or empty. Whitespace does not count as blank."""
    return coalesce(text, lit("")) == ""


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of Unicode letters and decimal digits, in order."""
    return regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)


def contains_all_words(text: Column, query: str) -> Column:
    """Return whether ``text`` has every ``query`` term as a whole word, ignoring order and case.

    A substring prefilter avoids tokenizing texts that cannot match.
    """
    terms = re.findall(r"[^\W_]+", query.lower())
    is_candidate = reduce(
        and_, (text.rlike(f"(?iu){term}") for term in terms), lit(True)
    )
    missing_terms = array_except(
        lit(terms).cast("array<string>"), transform(words(text), lower)
    )
    return is_candidate & (size(missing_terms) == 0)


def text_prefixes(text: Column | str) -> Column:
    """Return all non-empty prefixes of ``text``, so a prefix join can run as an equi-join."""
    lengths = sequence(lit(1), length(text))
    return when(length(text) > 0, transform(lengths, lambda n: left(text, n)))


def normalize_unicode(text: Column | str) -> Column:
    """Normalize to Unicode NFKC, then lowercase.

    Spark has no built-in normalizer, so this uses a UDF. Apply it to distinct values to limit cost.
    """

    @pandas_udf("string")
    def nfkc_lower(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFKC").str.lower()

    return nfkc_lower(text)


def json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string with minimal escapes, lowercase hex and raw non-ASCII."""
    escapes = from_json(lit(json.dumps(_JSON_ESCAPES)), "array<array<string>>")
    escaped = aggregate(escapes, text, lambda acc, pair: replace(acc, pair[0], pair[1]))
    body = when(text.rlike(r'[\x00-\x1f"\\]'), escaped).otherwise(text)
    return concat(lit('"'), body, lit('"'))
