"""Tests for warehouse tables, merge tables, ranking files and shared storage."""

import json
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from skillmill.errors import ConfigurationError
from skillmill.filesystem import resolve_filesystem, publishing
from skillmill.runtime import materialize, get_shared_folder, run_concurrently, stash
from skillmill.sinks.merge_table import MergeTable
from skillmill.sinks.ranking_json import write_ranking_json
from skillmill.sinks.warehouse import Warehouse
from tests.support.tables import assert_rows_equal


def test_table_lifecycle(spark, warehouse):
    assert warehouse.row_count("t") is None
    for _ in range(2):
        warehouse.create("t", "note string, id bigint")
        assert warehouse.append("t", spark.range(1)) == 1
    assert_rows_equal(warehouse.read("t"), [(None, 0)] * 2)
    with pytest.raises(ValueError, match="other"):
        warehouse.append("t", spark.range(1).toDF("other"))
    assert warehouse.replace("t", spark.range(0)) == warehouse.row_count("t") == 0
    warehouse.drop("t", "absent")
    assert not warehouse.exists("t")


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_tables_are_recovered_without_catalog_metadata(spark, warehouse, partition_by):
    def open_warehouse(session_id):
        return Warehouse(spark, warehouse.folder, f"{warehouse.database}_{session_id}")

    df = spark.range(2).withColumn("part", lit("01"))
    warehouse.append("t", df, partition_by)
    open_warehouse(1).append("t", df, partition_by)
    assert_rows_equal(open_warehouse(2).read("t"), [(0, "01"), (1, "01")] * 2)

    files = set(Path(resolve_filesystem(warehouse.folder)[1]).rglob("*.parquet"))
    open_warehouse(3).drop("t")
    assert not open_warehouse(4).exists("t")
    open_warehouse(5).append("t", df, partition_by)
    assert open_warehouse(6).row_count("t") == 2
    assert all(file.exists() for file in files)


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize("catalog", ["", "_forgotten"])
def test_table_replace_is_atomic(spark, warehouse, partition_by, catalog):
    df = spark.range(2).withColumn("part", lit("01"))
    failing_df = df.withColumn("id", raise_error("disk full").cast("bigint"))
    warehouse.replace("t", df, partition_by)
    reopened = Warehouse(spark, warehouse.folder, warehouse.database + catalog)
    for name in ("t", "new"):
        with pytest.raises(Exception, match="disk full"):
            reopened.replace(name, failing_df, partition_by)
    assert reopened.row_count("t") == 2 and not reopened.exists("new")
    reopened.replace("t", reopened.read("t").filter("id = 1"), partition_by)
    for reader in (
        reopened,
        Warehouse(spark, warehouse.folder, f"{warehouse.database}_next"),
    ):
        assert_rows_equal(reader.read("t"), [(1, "01")])


def test_warehouses_in_different_folders_are_isolated(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one")).append("t", spark.range(1))
    assert not Warehouse(spark, str(tmp_path / "other")).exists("t")
    assert Warehouse(spark, str(tmp_path / "one")).row_count("t") == 1


def create_totals_table(warehouse):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergeTable(
        warehouse, "totals", "id bigint, n bigint", sum_by_id, max_pending=1
    )


def test_merges_are_aggregated_persisted_and_idempotent(spark, warehouse):
    table = create_totals_table(warehouse)
    assert_rows_equal(table.read(), [])
    for batch_id in [*range(6), 0, 5]:
        table.merge(spark.range(2).withColumn("n", lit(1)), batch_id)
    assert_rows_equal(create_totals_table(warehouse).read(), [(0, 6), (1, 6)])


def test_small_merges_do_not_rewrite_large_table(spark, warehouse):
    table = create_totals_table(warehouse)
    for size in (50_000, 1, 1, 1):
        table.merge(spark.range(size).withColumn("n", lit(1)))
    assert table.superseded() == []
    table.compact()
    assert len(table.superseded()) == 4
    assert_rows_equal(table.read().filter("n > 1"), [(0, 4)])


def test_failed_merge_leaves_table_unchanged(spark, warehouse):
    table = create_totals_table(warehouse)
    table.merge(spark.range(1).withColumn("n", lit(1)))
    with pytest.raises(Exception, match="power cut"):
        table.merge(
            spark.range(1).withColumn("n", raise_error("power cut").cast("int")), "next"
        )
    assert_rows_equal(table.read(), [(0, 1)])
    assert table.merge(spark.range(1).withColumn("n", lit(1)), "next")


def test_multi_partition_ranking_is_written_as_single_json_file(
    spark, tmp_path, cluster_like
):
    expected = {f"навык {n}": 500 - n for n in range(500)}
    rows = [
        (skill, mentions, rank)
        for rank, (skill, mentions) in enumerate(expected.items())
    ]
    ranking_df = spark.createDataFrame(
        rows[::-1], "skill string, mentions bigint, rank int"
    )
    write_ranking_json(ranking_df, str(tmp_path / "ranking.json"))
    ranking_json = (tmp_path / "ranking.json").read_bytes()
    assert ranking_json == json.dumps(expected, indent=4, ensure_ascii=False).encode()


def test_failed_write_preserves_existing_file(tmp_path):
    (tmp_path / "file").write_text("earlier")
    with pytest.raises(KeyError), publishing(f"file:{tmp_path}/file") as stream:
        stream.write(b"half")
        raise KeyError
    assert {file.name: file.read_text() for file in tmp_path.iterdir()} == {
        "file": "earlier"
    }


def test_scratch_warehouse_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse.scratch(spark).folder


@pytest.mark.parametrize("store", [materialize, stash])
def test_materialized_rows_survive_source_drop_and_cache_eviction(
    spark, warehouse, store
):
    warehouse.append("t", spark.range(100))
    counts_df = store(warehouse.read("t").groupBy((col("id") % 2).alias("key")).count())
    warehouse.drop("t")
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(counts_df, [(0, 50), (1, 50)])


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_steps_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_job_group():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, get_job_group, get_job_group) == [
            "nightly",
            "nightly",
        ]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_failed_step_does_not_cancel_other_steps(spark, warehouse):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: warehouse.append("t", spark.range(3))
        )
    assert warehouse.row_count("t") == 3
