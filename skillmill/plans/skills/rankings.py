"""Rank skills by how often they are mentioned in an industry's vacancies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    format_string,
    length,
    lit,
    lower,
    md5,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from skillmill.functions.activity import CLASS_LENGTH, TELECOM_PREFIX, activity_class
from skillmill.functions.evaluation import bind
from skillmill.functions.names import short_name
from skillmill.functions.text import text_prefixes, words
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.operators.mentions import (
    TieBreaker,
    count_mentions,
    merge_counts,
    rank_skills,
    top_skills,
)
from skillmill.plans.dictionary.tree import read_dictionary
from skillmill.plans.employers.matching import (
    read_vacancies,
    trade_companies,
    read_industry_vacancies,
    with_employer,
)
from skillmill.plans.registry.records import filter_records_with_code
from skillmill.sinks.files import new_edition, write_files
from skillmill.sinks.ranking_json import (
    RANKING_FILE,
    ranking_document,
    format_ranking_entry,
    write_ranking_json,
)
from skillmill.sinks.warehouse import Warehouse
from skillmill.sources.captures import COUNTRYWIDE_AREA_ID
from skillmill.sources.tables import read_table

SEARCH_RANKINGS_FOLDER = "rankings_by_search"
SENIORITY_LEVELS = ("junior", "middle", "senior", "lead")


def rank_stored_skills(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
    ties: TieBreaker = "first_seen",
) -> DataFrame:
    """Rank all skills in the industry's stored vacancies and write the ranking to a JSON file."""
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = count_mentions(
        read_industry_vacancies(spark, data_dir, prefix, "key_skills")
    )
    ranking = rank_skills(counts, ties)
    write_ranking_json(ranking, warehouse.path(RANKING_FILE), order=())
    return ranking


def top_ten_telecom_skills(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX, top: int = 10
) -> DataFrame:
    """Return the most frequently mentioned skills in the industry's vacancies."""
    return top_skills(
        count_mentions(read_industry_vacancies(spark, data_dir, prefix, "key_skills")),
        top,
    )


def top_skills_by_group(
    vacancies: DataFrame, memberships: DataFrame, group_column: str, k: int
) -> DataFrame:
    """Return the top ``k`` skills per group; ``memberships`` maps employers to groups many-to-many.

    Mentions are pre-aggregated per combination of groups, and only the counts are exploded to each
    group. This avoids join fan-out on vacancies when an employer name appears in many groups.
    """
    employer_groups = memberships.groupBy("employer").agg(
        sort_array(collect_set(group_column)).alias("groups")
    )
    joined = lookup_join(
        with_employer(vacancies).drop("company_name"), employer_groups, "employer"
    )
    counts = count_mentions(joined, ["groups"]).withColumn(
        group_column, explode("groups")
    )
    return top_skills(merge_counts(counts, [group_column]), k, [group_column])


def top_skills_by_activity_class(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top skills for each activity class."""
    records = filter_records_with_code(read_table(spark, data_dir, "registry_records"))
    memberships = records.filter(length("okved") >= CLASS_LENGTH).select(
        short_name().alias("employer"), activity_class("okved").alias("activity_class")
    )
    vacancies = read_vacancies(spark, data_dir, "key_skills")
    return top_skills_by_group(vacancies, memberships, "activity_class", top)


def top_skills_by_telecom_subcode(
    spark: SparkSession, data_dir: str, prefix: str = TELECOM_PREFIX, top: int = 10
) -> DataFrame:
    """Return the top skills for each dictionary code in the industry, at every hierarchy level."""
    dictionary = read_dictionary(spark, data_dir).filter(col("code").startswith(prefix))
    codes = LookupTable(
        dictionary.select("code", col("name").alias("activity_name")), "code"
    )
    employer_prefixes = trade_companies(spark, data_dir, prefix).select(
        "record_id",
        short_name().alias("employer"),
        explode(text_prefixes("okved")).alias("code"),
    )
    vacancies = read_vacancies(spark, data_dir, "key_skills")
    ranking = top_skills_by_group(
        vacancies, codes.join(employer_prefixes, "left_semi"), "code", top
    )
    enriched = ranking.join(codes.table, "code")
    return enriched.select("code", "rank", "activity_name", "skill", "mentions")


def top_skills_by_seniority(
    spark: SparkSession,
    data_dir: str,
    prefix: str = TELECOM_PREFIX,
    levels: Sequence[str] = SENIORITY_LEVELS,
    top: int = 10,
) -> DataFrame:
    """Return the industry's top skills for each seniority level found in job titles.

    A vacancy counts under every level that appears as a word in its title, or 'unstated' if none.
    """
    level_array = lit([level.lower() for level in levels]).cast("array<string>")
    matched_levels = array_intersect(words(lower("position")), level_array)
    vacancies = read_industry_vacancies(
        spark, data_dir, prefix, "position", "key_skills"
    )
    vacancy_levels = vacancies.withColumn(
        "level", explode_outer(matched_levels)
    ).fillna({"level": "unstated"})
    return top_skills(count_mentions(vacancy_levels, ["level"]), top, ["level"])


def ranking_json_by_search(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    prefix: str = TELECOM_PREFIX,
) -> DataFrame:
    """Write one JSON ranking of the industry's skills for each search text and area.

    File names combine the area with a slug and a hash of the search text. Each run publishes a new
    directory, referenced by the CURRENT pointer file, so it never contains stale rankings.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    search_keys = ["search_text", "area"]
    vacancies = read_industry_vacancies(
        spark, data_dir, prefix, *search_keys, "key_skills"
    )
    vacancies = vacancies.fillna({"area": COUNTRYWIDE_AREA_ID})
    sortable_entry = struct(
        -col("mentions"), "first_seen", format_ranking_entry().alias("entry")
    )
    sorted_entries = sort_array(
        collect_list(when(col("skill").isNotNull(), sortable_entry))
    )
    documents = (
        count_mentions(vacancies, search_keys, outer=True)
        .groupBy(*search_keys)
        .agg(
            count("skill").alias("skills"),
            bind(sorted_entries["entry"], ranking_document).alias("document"),
        )
    )
    slug = regexp_replace("search_text", "[^A-Za-z0-9]+", "-")
    file_name = format_string("area-%d-%.40s-%s.json", "area", slug, md5("search_text"))
    with new_edition(warehouse.path(SEARCH_RANKINGS_FOLDER)) as output_dir:
        written = write_files(
            documents, output_dir, file_name, col("document"), keep=documents.columns
        )
    return written.select(*documents.columns)
