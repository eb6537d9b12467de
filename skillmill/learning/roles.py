"""Cluster vacancies into roles by the skills they list."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from skillmill.functions.evaluation import evaluate_once
from skillmill.functions.skills import (
    SEPARATOR,
    skill_set,
    skills_with_total_marker,
    skills_to_text,
)
from skillmill.operators.joins import LookupTable, lookup_join
from skillmill.runtime import (
    materialize,
    materialize_with_metrics,
    register_pickle_by_value,
    stash,
)
from skillmill.sources.tables import read_table

register_pickle_by_value(__name__)

INIT_SAMPLE_SIZE = 1_024
TOLERANCE = 1e-3
BLOCK_BYTES = 16 << 20

_BLOCK_SCHEMA = (
    "block bigint, skills array<string>, sets array<array<int>>, weights array<bigint>"
)


def cluster_vacancy_roles(
    spark: SparkSession, data_dir: str, roles: int = 16, seed: int = 1
) -> DataFrame:
    """Assign every vacancy with skills to one of at most ``roles`` clusters using k-means.

    Each vacancy is a binary vector over all skills, including rare ones. Centroids are stored as a
    table with one row per skill. Distinct skill sets are packed into blocks, and each iteration
    sends a block one row per distinct skill, regardless of how many of its sets contain it.
    Iteration stops when the cost converges. Only centroid initialization uses a sample.
    """
    stored = read_table(spark, data_dir, "stored_vacancies")
    skill_lists = stored.select(
        "row_id", evaluate_once(sort_array(skill_set())).alias("listed")
    )
    vacancies = skill_lists.filter(F.size("listed") > 0).select(
        "row_id",
        F.size("listed").alias("skills"),
        skills_to_text("listed").alias("key_skills"),
    )
    sets = vacancies.groupBy("key_skills").agg(count("*").alias("weight"))
    sets, metrics = materialize_with_metrics(
        sets, stash, size=F.sum(octet_length("key_skills"))
    )
    blocks = materialize(_encode_blocks(sets, metrics["size"] or 0))

    initial_members = _initialize_clusters(sets, roles, seed).withColumn(
        "skill", explode(skills_with_total_marker())
    )
    centroids = _Centroids(initial_members, roles)
    min_explained = 0.0
    while (
        centroids := _Centroids(centroids.members(blocks), roles)
    ).explained > min_explained:
        min_explained = centroids.explained * (1 + TOLERANCE)
    clustered = lookup_join(vacancies, centroids.nearest(blocks), "key_skills")
    return clustered.select("row_id", "skills", "cluster")


class _Centroids:
    """Centroids stored as vacancy counts per skill and cluster, so sums are order-independent."""

    def __init__(self, members: DataFrame, roles: int):
        count_columns = [f"in_{role}" for role in range(roles)]
        counts = (
            expr(f"sum(if(cluster = {n}, weight, 0)) AS in_{n}") for n in range(roles)
        )
        self._counts = LookupTable(
            members.groupBy("skill").agg(*counts), "skill", stash
        )
        totals = self._counts.table.selectExpr(
            *(f"sum(if(skill IS NULL, {name}, 0))" for name in count_columns),
            *(f"sum(if(skill IS NULL, 0, pow({name}, 2)))" for name in count_columns),
        ).first()
        self._clusters = {
            role: (size, sum_squares / size**2)
            for role, (size, sum_squares) in enumerate(
                zip(totals[:roles], totals[roles:])
            )
            if size
        }

    @property
    def explained(self) -> float:
        """The explained sum of squares: total skill occurrences minus the k-means cost."""
        return sum(
            size * squared_norm for size, squared_norm in self._clusters.values()
        )

    def nearest(self, blocks: DataFrame) -> DataFrame:
        """Assign each skill set to its nearest ``cluster``, breaking ties by lowest cluster id."""
        return self._assign(
            blocks, _build_assignment_table, "key_skills string, cluster int"
        )

    def members(self, blocks: DataFrame) -> DataFrame:
        """Sum ``weight`` by skill and ``nearest`` cluster; null-skill rows hold cluster totals."""
        return self._assign(
            blocks, _sum_skill_weights, "skill string, cluster int, weight bigint"
        )

    def _assign(
        self, blocks: DataFrame, build_output: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        clusters = self._clusters

        def assign_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            sets = block["sets"][0].values
            weights = block["weights"][0].values
            counts = counts.sort_by("code")
            return build_output(
                sets, weights, counts["skill"], _assign_clusters(sets, counts, clusters)
            )

        # Force a sort-merge join: Spark underestimates the exploded size and would broadcast it.
        skills = blocks.select(
            "block", posexplode("skills").alias("code", "skill")
        ).hint("merge")
        counts = self._counts.join(skills, "left").withColumnRenamed(
            "block", "for_block"
        )
        cogrouped = (
            blocks.drop("skills").groupBy("block").cogroup(counts.groupBy("for_block"))
        )
        return cogrouped.applyInArrow(assign_block, schema)


def _encode_blocks(sets: DataFrame, size: int) -> DataFrame:
    """Dictionary-encode ``sets`` into blocks, one row per roughly ``BLOCK_BYTES`` of input.

    A skill's code is its index in the block's distinct ``skills``.
    """

    def encode_block(rows: pa.Table) -> pa.Table:
        skill_lists = pc.split_pattern(rows["key_skills"].combine_chunks(), SEPARATOR)
        encoded = skill_lists.flatten().dictionary_encode()
        arrays = {
            "skills": encoded.dictionary,
            "sets": pa.ListArray.from_arrays(skill_lists.offsets, encoded.indices),
            "weights": rows["weight"].combine_chunks(),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
        return pa.table({"block": rows["block"][:1], **row})

    num_blocks = max(
        sets.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BLOCK_BYTES)
    )
    bucketed = sets.withColumn("block", pmod(xxhash64("key_skills"), num_blocks))
    return bucketed.groupBy("block").applyInArrow(encode_block, _BLOCK_SCHEMA)


def _assign_clusters(
    sets: pa.ListArray, counts: pa.Table, clusters: dict[int, tuple[int, float]]
) -> pa.Array:
    """Return each set's nearest cluster. ``counts`` must have one row per code, sorted by code."""
    codes = sets.flatten().to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    nearest = np.zeros(len(sets), np.int32)
    min_distances = np.full(len(sets), np.inf)
    for role, (size, squared_norm) in clusters.items():
        dot_products = np.bincount(
            set_indices, counts[f"in_{role}"].fill_null(0).to_numpy()[codes]
        )
        distances = squared_norm - 2 * dot_products / size
        nearest[distances < min_distances] = role
        min_distances = np.minimum(min_distances, distances)
    return pa.array(nearest)


def _build_assignment_table(
    sets: pa.ListArray, weights: pa.Array, skills: pa.ChunkedArray, clusters: pa.Array
) -> pa.Table:
    skill_lists = pa.ListArray.from_arrays(
        sets.offsets, skills.combine_chunks().take(sets.values)
    )
    key_skills = pc.binary_join(skill_lists, pa.scalar(SEPARATOR, skills.type))
    return pa.table({"key_skills": key_skills, "cluster": clusters})


def _sum_skill_weights(
    sets: pa.ListArray, weights: pa.Array, skills: pa.ChunkedArray, clusters: pa.Array
) -> pa.Table:
    totals = pa.table({"cluster": clusters, "weight": weights})
    exploded = totals.take(pc.list_parent_indices(sets)).append_column(
        "code", sets.flatten()
    )
    members = pa.concat_tables([exploded, totals], promote_options="default")
    sums = members.group_by(["code", "cluster"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    columns = [skills.take(sums["code"]), sums["cluster"], sums["weight_sum"]]
    return pa.table(columns, ["skill", "cluster", "weight"])


def _initialize_clusters(sets: DataFrame, roles: int, seed: int) -> DataFrame:
    """Draw a weighted sample of ``sets`` and cluster it on the driver."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key_skills"), 11) + 1) / 2.0**53
    sample = sets.orderBy(-log(uniform) / col("weight"), "key_skills").take(
        INIT_SAMPLE_SIZE
    )
    indices_by_skill = defaultdict(list)
    for index, row in enumerate(sample):
        for skill in row.key_skills.split(SEPARATOR):
            indices_by_skill[skill].append(index)
    gram_matrix = np.zeros((len(sample), len(sample)))
    for indices in indices_by_skill.values():
        gram_matrix[np.ix_(indices, indices)] += 1
    weights = np.array([row.weight for row in sample], float)
    clusters = (
        _cluster_sample(gram_matrix, weights, roles, seed).tolist() if sample else []
    )
    rows = [(*row, cluster) for row, cluster in zip(sample, clusters)]
    return sets.sparkSession.createDataFrame(
        rows, "key_skills string, weight bigint, cluster int"
    )


def _cluster_sample(
    gram_matrix: np.ndarray, weights: np.ndarray, roles: int, seed: int
) -> np.ndarray:
    """Run k-means with greedy k-means++ initialization, given pairwise shared-skill counts."""
    rng = np.random.default_rng(seed)
    sizes = np.diag(gram_matrix)
    distances = sizes[:, None] + sizes - 2 * gram_matrix
    seeds = [np.argmin(distances @ weights)]
    while len(seeds) < roles and (min_dists := distances[seeds].min(axis=0)).any():
        candidates = rng.choice(
            len(weights), 16, p=min_dists * weights / (min_dists @ weights)
        )
        seeds.append(
            candidates[
                np.argmin(np.minimum(distances[candidates], min_dists) @ weights)
            ]
        )

    clusters = distances[seeds].argmin(axis=0)
    cost = np.inf
    while True:
        member_weights = (np.unique(clusters)[:, None] == clusters) * weights
        member_weights /= member_weights.sum(axis=1, keepdims=True)
        products = member_weights @ gram_matrix
        centroid_dists = (products * member_weights).sum(
            axis=1, keepdims=True
        ) - 2 * products
        previous_cost = cost
        cost = centroid_dists.min(axis=0) @ weights
        if cost >= previous_cost:
            return clusters
        clusters = centroid_dists.argmin(axis=0)
