"""Suggest skills from a vacancy's title and description."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from skillmill.functions.dates import utc_day
from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.skills import (
    SKILL_CHARACTERS,
    skill_set,
    skills_with_total_marker,
)
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.operators.ordering import top_per_group
from skillmill.plans.skills.wording import build_skill_finder, count_vacancies_by_skill
from skillmill.runtime import materialize, ensure_parallelism, get_parallelism
from skillmill.sources.tables import read_table

TRAINING_ENDS = date(2023, 10, 1)

PRIOR_VACANCIES = 3
MIN_GAIN = 0.1


class SkillSuggester:
    """A noisy-OR model that combines cue-to-skill association rules as independent evidence.

    Cues are text features: all title words, all description words, and the skills mentioned in the
    description. A rule's gain is the increase in the skill's probability given the cue, divided by
    one minus its base rate. Ubiquitous words therefore carry no signal, while rare ones can.
    """

    def __init__(self, training: DataFrame, num_suggestions: int = 5):
        self._suggestions = num_suggestions
        skill_counts = materialize(count_vacancies_by_skill(training))
        top_skills = skill_counts.orderBy(desc("vacancies"), "skill").take(
            num_suggestions
        )
        self._fallback = [row.skill for row in top_skills]
        self._finder = build_skill_finder(skill_counts, min_vacancies=1)
        self._rules = LookupTable(self._learn_rules(training, skill_counts), "cue")

    def suggest(self, vacancies: DataFrame) -> DataFrame:
        """Return (row_id, listed, suggested), padding with the most frequent skills if needed.

        Rows are repartitioned before cues are exploded, to avoid shuffling the many rule matches.
        """
        features = self._cues(vacancies, size(skill_set()).alias("listed"))
        cues = features.repartition(
            get_parallelism(features.sparkSession), "row_id"
        ).select("row_id", "listed", explode_outer("cues").alias("cue"))
        matches = self._rules.join(cues, "left", costly=True)
        scores = matches.groupBy("row_id", "listed", "skill").agg(
            F.sum("evidence").alias("score")
        )
        ranked = array_compact(
            sort_array(collect_list(struct("rank", "skill")))["skill"]
        )
        padded = array_union(ranked, lit(self._fallback).cast("array<string>"))
        return (
            top_per_group(
                scores, ["row_id"], [desc("score"), "skill"], self._suggestions
            )
            .groupBy("row_id", "listed")
            .agg(F.slice(padded, 1, self._suggestions).alias("suggested"))
        )

    def _cues(self, vacancies: DataFrame, extra_column: Column) -> DataFrame:
        def hash_words(column: str) -> Column:
            text = lower(coalesce(column, lit("")))
            words = array_distinct(
                regexp_extract_all(text, lit(f"[{SKILL_CHARACTERS}]+"), 0)
            )
            return transform(words, lambda word: xxhash64(lit(column), word))

        skill_hashes = transform("named", lambda skill: xxhash64(skill))
        cues = concat(
            hash_words("position"), hash_words("job_description"), skill_hashes
        )
        annotated = self._finder.find(vacancies, "row_id", "job_description", "named")
        return annotated.withColumn("cues", evaluate_once(cues)).select(
            "row_id", "cues", extra_column
        )

    def _learn_rules(self, training: DataFrame, skill_counts: DataFrame) -> DataFrame:
        """Learn rules, storing evidence as integer thousandths so sums are order-independent."""
        cooccurrences = materialize(
            self._cues(
                training, evaluate_once(skills_with_total_marker()).alias("skills")
            )
            .select(explode("cues").alias("cue"), "skills")
            .select("cue", explode("skills").alias("skill"))
            .groupBy("cue", "skill")
            .count()
        )
        totals = cooccurrences.filter("skill IS NULL").select(
            "cue", col("count").alias("total")
        )
        base_rates = skill_counts.select(
            "skill", (skill_counts.vacancies / max(training.count(), 1)).alias("usual")
        )
        excess_count = col("count") - col("total") * col("usual")
        gain = try_divide(
            excess_count, (col("total") + PRIOR_VACANCIES) * (1 - col("usual"))
        )
        pair_counts = lookup_join(
            cooccurrences.filter("skill IS NOT NULL"), totals, "cue"
        )
        return (
            lookup_join(
                pair_counts.filter(col("count") >= MIN_GAIN * col("total")),
                base_rates,
                "skill",
            )
            .filter(gain >= MIN_GAIN)
            .select("cue", "skill", ceil(-1000 * log1p(-gain)).alias("evidence"))
        )


def predict_missing_skills(
    spark: SparkSession, data_dir: str, training_ends: date = TRAINING_ENDS
) -> DataFrame:
    """Train on vacancies with skills before the cutoff; suggest five skills for each of the rest."""
    vacancies = read_table(spark, data_dir, "stored_vacancies")
    texts = vacancies.select(
        "row_id", "fetched_at", "position", "job_description", "key_skills"
    )
    is_training = (utc_day("fetched_at") < training_ends) & (size(skill_set()) > 0)
    texts = ensure_parallelism(texts)
    return SkillSuggester(texts.filter(is_training)).suggest(texts.filter(~is_training))
