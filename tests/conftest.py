"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from skillmill.operators import joins
from skillmill.runtime import build_session
from skillmill.sinks.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import Tables, write_tables

# Simulate a large cluster, where no input is small enough to broadcast or fit in a single task.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="sets of tables to test on: folders in TEST_DATA_DIR, 'awkward' or 'awkward-<seed>'",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark, monkeypatch):
    """Force the large-scale code paths on small data, in a non-UTC time zone."""
    original_conf = {key: spark.conf.get(key) for key in CLUSTER_LIKE_SETTINGS}
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 5)
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def table_sets(tmp_path_factory):
    cache = {}

    def load_dataset(name):
        if name not in cache and name.startswith("awkward"):
            rows = generate_edge_case_tables(seed=int(name.partition("-")[2] or 0))
            cache[name] = write_tables(tmp_path_factory.mktemp("awkward"), **rows)
        elif name not in cache:
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False
                )
            cache[name] = Tables(Path(os.environ["TEST_DATA_DIR"]) / name)
        return cache[name]

    return load_dataset


@pytest.fixture
def tables(request, table_sets):
    """Provide each selected dataset; edge-case ("awkward") datasets use cluster-like settings."""
    if request.param.startswith("awkward"):
        request.getfixturevalue("cluster_like")
    return table_sets(request.param)


@pytest.fixture
def large_tables(table_sets):
    """Provide a dataset large enough to measure accuracy."""
    return table_sets("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{os.urandom(6).hex()}")
