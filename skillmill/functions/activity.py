"""Extract activity codes from the free-form JSON of a registry record."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from skillmill.functions.evaluation import bind
from skillmill.functions.json_objects import parse_object

TELECOM_PREFIX = "61"
CLASS_LENGTH = 2

# Registry JSON keys for a company's activities, main activity, additional activities and code.
ACTIVITIES = "СвОКВЭД"
MAIN_ACTIVITY = "СвОКВЭДОсн"
ADDITIONAL_ACTIVITIES = "СвОКВЭДДоп"
CODE = "КодОКВЭД"

MAIN_CODE_KEYS = (ACTIVITIES, MAIN_ACTIVITY, CODE)
MAIN_CODE_TYPE = (
    f"struct<`{ACTIVITIES}`: struct<`{MAIN_ACTIVITY}`: struct<`{CODE}`: string>>>"
)


def get_main_code(parsed: Column) -> Column:
    """Return the main activity code from a ``MAIN_CODE_TYPE`` struct."""
    return parsed[ACTIVITIES][MAIN_ACTIVITY][CODE]


def main_code(data: Column | str) -> Column:
    """Extract the untrimmed main activity code, or null for invalid JSON or a missing key."""
    return get_main_code(parse_object(data, MAIN_CODE_TYPE))


def extract_additional_codes(data: Column | str) -> Column:
    """Extract the additional activity codes from either a single JSON object or an array."""
    schema = f"`{ACTIVITIES}` struct<`{ADDITIONAL_ACTIVITIES}`: string>"
    raw_json = parse_object(data, schema)[ACTIVITIES][ADDITIONAL_ACTIVITIES]
    array_json = bind(
        raw_json,
        lambda x: when(x.startswith("["), x).otherwise(concat(lit("["), x, lit("]"))),
    )
    wrapped_json = concat(lit('{"entries":'), array_json, lit("}"))
    return parse_object(wrapped_json, f"entries array<struct<`{CODE}`: string>>")[
        "entries"
    ][CODE]


def may_contain_code(json_text: Column, prefix: str) -> Column:
    """Prefilter ``json_text`` for codes starting with ``prefix`` to skip most JSON parsing.

    Has no false negatives: it matches if any raw value starts with the prefix, or if the text may
    contain Unicode-escaped ASCII characters.
    """
    literal_prefix = re.match(r"[\w. ]*", prefix, re.ASCII).group()
    has_prefix_match = json_text.contains(literal_prefix) & json_text.rlike(
        rf'[":\s]{re.escape(literal_prefix)}'
    )
    return has_prefix_match | json_text.contains("\\u00")


def activity_class(code: Column | str) -> Column:
    """Return a code's class: its first two characters, or the whole code if shorter."""
    return substring(code, 1, CLASS_LENGTH)
