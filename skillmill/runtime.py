"""Spark session setup, shared scratch storage, fault-tolerant materialization and concurrency."""

from __future__ import annotations

import atexit
import re
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from skillmill.errors import ConfigurationError

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each job runs many short queries in its own session; these reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("skillmill")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder shared by the cluster"
            )
        temp_dir = tempfile.mkdtemp(prefix="skillmill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        folder = temp_dir
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as temporary Parquet files, for state in iterative algorithms.

    A checkpoint inherits its plan's size estimate, which grows with each iterative self-join until
    query planning stalls. Parquet gets a fresh estimate from its file sizes and supports column
    pruning. The folder created here is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stash")
    rows.write.parquet(folder)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def held_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disks for the duration of a ``with`` block.

    Unlike a checkpoint or ``stash``, this preserves partitioning, so grouping or joining on the
    same keys needs no extra shuffle. Partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def materialize_with_metrics(
    rows: DataFrame, materializer: Materializer = materialize, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materializer(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(
    rows: DataFrame, materializer: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(
        rows, materializer, rows=count("*")
    )
    return materialized, metrics["rows"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so straggler tasks do not leave executors idle.

    Returns results in input order. If any fail, the first error is raised after all have finished.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the size of the files scanned by ``df`` from plan statistics, without reading them."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores ahead of expensive per-row work.

    Streams and inputs with enough partitions, such as large tables, are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
