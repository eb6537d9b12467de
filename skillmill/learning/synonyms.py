"""Learn skill synonyms from name similarity and co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    bround,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from skillmill.functions.names import romanized
from skillmill.functions.skills import SKILL_CHARACTERS
from skillmill.functions.text import normalize_unicode
from skillmill.operators.components import connected_components
from skillmill.operators.joins import (
    LookupTable,
    semi_join,
    lookup_join,
    add_membership_flag,
)
from skillmill.operators.ordering import latest_per_key, rank_counts
from skillmill.plans.skills.network import to_bidirectional_edges, count_cooccurrences
from skillmill.plans.skills.wording import count_skill_spellings, merge_spellings
from skillmill.runtime import materialize, get_parallelism
from skillmill.sources.tables import read_table

MIN_SCORE = 0.5
MIN_SHARED_TRIGRAMS = 0.6
TILE_KEYS = 256

# Minimum share of mentions a long form needs to be matched to an ambiguous abbreviation.
_MIN_DOMINANT_SHARE = 0.9
# A word that extends this many known skills (e.g. "Toolkit" or "Apache") is treated as filler.
_FILLER_WORD_THRESHOLD = 3
# Weight of the score penalty on the share of vacancies that list both skills of a pair.
_COOCCURRENCE_PENALTY = 2


def find_abbreviation_pairs(skills: DataFrame) -> DataFrame:
    """Find (variant, base) skill key pairs where the base is a known abbreviation of the variant.

    The rules are: drop the first or last word, take the initials (JS), form a numeronym (K8s), or
    romanize. If one rule maps several variants to a base and none dominates, as with MS SQL and
    Oracle SQL for SQL, the base is treated as a generic term and paired with none of them.
    Words keep their '+' and '#', so C, C++ and C# are never paired with each other. ``is_padded``
    indicates that the dropped word is a filler word.
    """

    def tokenize(text: Column | str) -> Column:
        cleaned = regexp_replace(
            normalize_unicode(text), rf"[^{SKILL_CHARACTERS}\s]", ""
        )
        return split(trim(cleaned), r"\s+")

    tokenized = skills.select(
        col("skill_key").alias("variant"),
        "mentions",
        tokenize("skill").alias("words"),
        tokenize(regexp_replace("skill", r"(?<=\p{Ll})(?=\p{Lu})", " ")).alias("parts"),
    )
    num_words = size("words")
    length = F.length("variant")
    initials = array_join(transform("parts", lambda part: substring(part, 1, 1)), "")
    numeronym = concat(
        substring("variant", 1, 1), length - 2, substring("variant", -1, 1)
    )
    bases = array(
        array_join(F.slice("words", 1, num_words - 1), ""),
        array_join(F.slice("words", 2, num_words - 1), ""),
        when(size("parts") > 1, initials),
        when(length > 4, numeronym),
        romanized("variant"),
    )
    candidates = tokenized.select("*", posexplode(bases).alias("rule", "base"))
    dropped_word = get(array(get("words", num_words - 1), get("words", 0)), "rule")
    known_keys = skills.select(col("skill_key").alias("base"))
    dominant_pairs = materialize(
        semi_join(candidates.filter("variant != base"), known_keys, "base")
        .groupBy("rule", "base")
        .agg(
            F.max(struct("mentions", "variant", dropped_word.alias("word"))).alias(
                "leader"
            ),
            F.sum("mentions").alias("total"),
        )
        .filter(col("leader.mentions") >= _MIN_DOMINANT_SHARE * col("total"))
        .select("leader.variant", "base", "leader.word")
    )
    fillers = (
        dominant_pairs.groupBy("word")
        .count()
        .filter(col("count") >= _FILLER_WORD_THRESHOLD)
    )
    flagged = add_membership_flag(dominant_pairs, fillers, "word", "is_padded")
    return flagged.select("variant", "base", "is_padded")


def find_similar_spellings(skills: DataFrame) -> DataFrame:
    """Find all (variant, base) skill key pairs with high trigram Jaccard similarity.

    Both keys must have the same digits, symbols and word count. The base is the key with more
    mentions. Keys are bucketed by their rarest trigrams. To handle skew without losing pairs, each
    bucket is salted into parts of about ``TILE_KEYS`` keys and every pair of parts is joined.
    """
    bucketed = materialize(_bucket_by_rarest_trigrams(skills))
    buckets = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    buckets = buckets.select("bucket", ceil(col("count") / TILE_KEYS).alias("parts"))
    candidates = lookup_join(bucketed, buckets, "bucket")
    join_keys = ["bucket", "row", "column"]

    def build_join_side(alias: str, salt_column: str, replica_column: str) -> DataFrame:
        record = struct(
            "mentions", "skill_key", "rest", _trigrams("skill_key").alias("grams")
        )
        return (
            candidates.withColumn(salt_column, pmod(xxhash64("skill_key"), "parts"))
            .withColumn(replica_column, explode(sequence(lit(0), col("parts") - 1)))
            .repartition(get_parallelism(skills.sparkSession), *join_keys)
            .select(*join_keys, record.alias(alias))
        )

    def meets_threshold(overlap: Column) -> Column:
        return overlap >= MIN_SHARED_TRIGRAMS * (
            size("a.grams") + size("b.grams") - overlap
        )

    return (
        build_join_side("a", "row", "column")
        .join(build_join_side("b", "column", "row"), join_keys)
        .filter(
            struct("a.mentions", "a.skill_key") < struct("b.mentions", "b.skill_key")
        )
        .filter(meets_threshold(least("a.rest", "b.rest")))
        .filter(meets_threshold(size(array_intersect("a.grams", "b.grams"))))
        .selectExpr("a.skill_key AS variant", "b.skill_key AS base", "0 AS is_padded")
        .distinct()
    )


def _trigrams(key: str) -> Column:
    starts = sequence(lit(1), F.length(key) - 2)
    return array_distinct(transform(starts, lambda start: substring(key, start, 3)))


def _bucket_by_rarest_trigrams(skills: DataFrame) -> DataFrame:
    """Apply prefix filtering: emit a ``bucket`` per trigram that could be a key's rarest match.

    With a key's trigrams sorted rarest first, ``rest`` counts those from the current one onward.
    The overlap of two keys is at most ``rest`` at their first common trigram, so trigrams with too
    small a ``rest`` are pruned.
    """
    num_words = size(split(trim("skill"), r"\s+"))
    blocking_key = concat_ws(" ", num_words, regexp_replace("skill_key", r"\p{L}+", ""))
    trigrams = (
        skills.filter(F.length("skill_key") > 3)
        .withColumn("signs", blocking_key)
        .withColumn("gram", explode(_trigrams("skill_key")))
        .select("skill_key", "mentions", xxhash64("signs", "gram").alias("bucket"))
    )
    key_window = Window.partitionBy("skill_key")
    remaining = row_number().over(key_window.orderBy(desc("count"), "bucket"))
    return (
        lookup_join(trigrams, trigrams.groupBy("bucket").count(), "bucket")
        .withColumns({"rest": remaining, "size": count("*").over(key_window)})
        .filter(col("rest") >= MIN_SHARED_TRIGRAMS * col("size"))
        .select("skill_key", "mentions", "bucket", "rest")
    )


def add_cooccurrence_features(
    pairs: DataFrame, spellings: DataFrame, graph: DataFrame
) -> DataFrame:
    """Add the context similarity and co-occurrence count to each skill pair.

    ``similarity`` is the Bhattacharyya coefficient of the two neighbour distributions, from 0
    to 1. ``together`` is the number of vacancies that list both skills.
    """
    pair_keys = pairs.select(explode(array("variant", "base")).alias("skill_key"))
    key_lookup = semi_join(spellings, pair_keys, "skill_key").select(
        "skill", "skill_key"
    )
    key_lookup = LookupTable(key_lookup.toDF("node", "skill_key"), "node")
    contexts = materialize(
        key_lookup.join(graph, costly=True)
        .groupBy("skill_key", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    totals = contexts.groupBy("skill_key").agg(F.sum("weight").alias("total"))
    distributions = lookup_join(contexts, totals, "skill_key").select(
        "skill_key", "neighbour", col("weight") / col("total")
    )
    cooccurrences = (
        key_lookup.join(contexts.toDF("variant", "node", "weight"))
        .groupBy("variant", col("skill_key").alias("base"))
        .agg(F.sum("weight").alias("together"))
    )
    return (
        lookup_join(distributions.toDF("variant", "neighbour", "p"), pairs, "variant")
        .join(distributions.toDF("base", "neighbour", "q"), ["base", "neighbour"])
        .groupBy(*pairs.columns)
        .agg(F.sum(sqrt(col("p") * col("q"))).alias("similarity"))
        .join(cooccurrences, ["variant", "base"], "left")
        .fillna({"together": 0})
    )


def learn_skill_synonyms(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Merge synonymous skills, such as a tool's short and full names, and rank the result.

    Candidates are generated from skill names and validated by usage: both skills must have similar
    neighbours and, unless they differ only by a filler word, rarely co-occur. Every skill is
    considered, but a low mention count reduces the score. Returns one row per skill, with spellings
    merged, along with its ``canonical_skill`` and that group's mentions and rank.
    """
    stored = read_table(spark, data_dir, "stored_vacancies")
    spellings = count_skill_spellings(stored)
    skills = materialize(merge_spellings(spellings))
    candidates = materialize(
        find_abbreviation_pairs(skills)
        .union(find_similar_spellings(skills))
        .groupBy("variant", "base")
        .agg(F.max("is_padded").alias("is_padded"))
    )
    features = add_cooccurrence_features(
        candidates, spellings, to_bidirectional_edges(count_cooccurrences(stored))
    )
    for side in ("variant", "base"):
        counts = skills.select("skill_key", "mentions").toDF(side, f"{side}_mentions")
        features = features.join(counts, side)
    min_mentions = least("variant_mentions", "base_mentions")
    net_mentions = min_mentions - _COOCCURRENCE_PENALTY * col("together") * (
        1 - col("is_padded")
    )
    scored = features.withColumn(
        "score", bround(col("similarity") * net_mentions / (min_mentions + 1), 9)
    )
    matches = scored.filter(col("score") >= min_score)
    edges = materialize(latest_per_key(matches, ["variant"], ["score", "base"]))

    components = connected_components(edges.select("variant", "base").toDF("a", "b"))
    grouped = materialize(
        skills.join(
            components.withColumnRenamed("node", "skill_key"), "skill_key", "left"
        )
        .join(edges.withColumnRenamed("variant", "skill_key"), "skill_key", "left")
        .withColumn("component", coalesce("component", "skill_key"))
    )
    merged = grouped.groupBy("component").agg(
        min_by("skill", struct(-col("mentions"), "skill")).alias("canonical_skill"),
        F.sum("mentions").alias("merged_mentions"),
    )
    ranked = LookupTable(rank_counts(merged, "merged_mentions"), "component").join(
        grouped
    )
    return ranked.select(
        "skill",
        "canonical_skill",
        bround("similarity", 6).alias("context_similarity"),
        "mentions",
        "merged_mentions",
        "rank",
    )
