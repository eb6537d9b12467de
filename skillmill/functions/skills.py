"""Column expressions for vacancy skill lists, which are stored as delimited strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    coalesce,
    lit,
    regexp_replace,
    split,
)

from skillmill.functions.text import WORD_CHARACTERS, normalize_unicode

SEPARATOR = ", "

# '+' and '#' distinguish skills such as C, C++ and C#.
SKILL_SUFFIXES = ("+", "#")
SKILL_CHARACTERS = WORD_CHARACTERS + "".join(SKILL_SUFFIXES)


def skills_to_text(skills: Column | str = "key_skills") -> Column:
    """Join a skill array into a delimited string. An empty array yields an empty string."""
    return array_join(skills, SEPARATOR)


def mentions(key_skills: Column | str = "key_skills") -> Column:
    """Split a skill string into its raw entries, keeping empty entries and duplicates."""
    return split(key_skills, SEPARATOR)


def skill_set(key_skills: Column | str = "key_skills") -> Column:
    """Return the distinct non-empty entries of a skill string, or an empty array for null."""
    return array_except(mentions(coalesce(key_skills, lit(""))), array(lit("")))


def skills_with_total_marker(key_skills: Column | str = "key_skills") -> Column:
    """Append null to the skill set, so counting by skill gives the row total under the null key."""
    return array_append(skill_set(key_skills), lit(None).cast("string"))


def skill_key(skill: Column | str) -> Column:
    """Build a skill key that ignores case, whitespace and punctuation other than '+' and '#'."""
    return regexp_replace(normalize_unicode(skill), f"[^{SKILL_CHARACTERS}]+", "")
