"""Count and rank the skills mentioned in vacancies."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, posexplode, posexplode_outer

from skillmill.functions.skills import mentions
from skillmill.operators.ordering import number_rows, top_per_group

TieBreaker = Literal["first_seen", "skill"]

# Upper bound on the number of mentions a single text can contain.
_MAX_MENTIONS_PER_VACANCY = 10**9


def count_mentions(
    vacancies: DataFrame,
    group_cols: Sequence[str] = (),
    order: str = "row_id",
    outer: bool = False,
) -> DataFrame:
    """Return the ``mentions`` count and ``first_seen`` position for each group and skill.

    ``order`` names an integer column of up to 29 digits. It is packed with the mention's position
    in the text into one number, because ``min`` over a struct would force a sort-based aggregation.

    With ``outer``, vacancies without mentions are counted under a null skill, so no group is lost.
    """
    explode = posexplode_outer if outer else posexplode
    first_seen = F.min(col("_start") + col("_piece"))
    return (
        vacancies.withColumn(
            "_start", col(order).cast("decimal(29)") * _MAX_MENTIONS_PER_VACANCY
        )
        .select(*group_cols, "_start", explode(mentions()).alias("_piece", "skill"))
        .groupBy(*group_cols, "skill")
        .agg(count("*").alias("mentions"), first_seen.alias("first_seen"))
    )


def merge_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum mention counts per group and skill, keeping the earliest ``first_seen``."""
    return counts.groupBy(*group_cols, "skill").agg(
        F.sum("mentions").alias("mentions"), F.min("first_seen").alias("first_seen")
    )


def ranking_order(ties: TieBreaker = "first_seen") -> list[Column]:
    """Return the sort order: mentions descending, with ties broken by first occurrence or name."""
    return [desc("mentions"), asc(ties)]


def rank_skills(counts: DataFrame, ties: TieBreaker = "first_seen") -> DataFrame:
    """Return each skill with its ``mentions`` and a unique, consecutive ``rank`` starting at 1."""
    return number_rows(counts, ranking_order(ties)).select("skill", "mentions", "rank")


def top_skills(
    counts: DataFrame,
    k: int,
    group_cols: Sequence[str] = (),
    ties: TieBreaker = "first_seen",
) -> DataFrame:
    """Return the ``k`` most mentioned skills, overall or per group, without a full sort."""
    top_k = top_per_group(counts, group_cols, ranking_order(ties), k)
    return top_k.select(*group_cols, "rank", "skill", "mentions")
