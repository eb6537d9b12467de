"""Write and read sets of input tables without Spark, and compare results."""

import os
from collections import Counter
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from skillmill.sources.tables import SCHEMAS
from skillmill.sql import load_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Tables:
    """A directory of Parquet input tables."""

    def __init__(self, data_dir):
        self.dir = str(data_dir)

    def rows(self, table_name):
        return pq.read_table(f"{self.dir}/{table_name}.parquet").to_pylist()

    def stated(self, statement_name):
        """Run the library's named SQL statement in DuckDB and return its rows."""
        return (
            self._database.sql(load_statement(statement_name))
            .to_arrow_table()
            .to_pylist()
        )

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        for table_name in SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{self.dir}/{table_name}.parquet")
            )
        return connection


def write_tables(data_dir, **rows_by_table):
    """Append a file to every input table. Omitted tables get no rows; omitted columns are null."""
    for table_name, schema_ddl in SCHEMAS.items():
        columns = (field.split() for field in schema_ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table_dir = Path(data_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows_by_table.get(table_name, []), schema)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return Tables(data_dir)


def make_unreadable(tables, *table_names):
    """Zero-fill the tables' existing files so that reads fail, preserving size and timestamps."""
    for table_name in table_names:
        for file in Path(f"{tables.dir}/{table_name}.parquet").iterdir():
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has the expected rows, ignoring order but counting duplicates.

    Expected rows are tuples or dicts in the DataFrame's column order.
    """
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
    actual_counts = Counter(map(_round_if_float, collect_rows(df)))
    expected_counts = Counter(map(_round_if_float, expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert not unexpected and not missing, f"surplus {unexpected}, missing {missing}"


def _round_if_float(value):
    if isinstance(value, dict):
        return _round_if_float(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_round_if_float, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float(f"{value:.12g}") if isinstance(value, float) else value
