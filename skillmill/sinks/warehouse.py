"""Manage the tables and files that jobs produce."""

from __future__ import annotations

import json
import logging
import uuid
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillmill import filesystem
from skillmill.errors import SchemaMismatchError
from skillmill.runtime import new_scratch_path

log = logging.getLogger(__name__)

_LAYOUT_FILE = "_LAYOUT.json"
_DROPPED_MARKER = "_DROPPED"


class Warehouse:
    """A catalog database of Parquet tables, stored in ``folder`` alongside other job output.

    New tables are managed, so only the catalog deletes their files when they are dropped. Without
    a metastore, catalog entries are lost when the session ends. The next session registers the
    existing folders as external tables; dropping one marks its folder as dropped but keeps the
    files.

    By default, the ``database`` name is derived from the folder, so it is unique per warehouse.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.database = (
            database or f"skillmill_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}"
        )
        location = _quote_literal(self.path("tables"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {location}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared folder, for jobs with none configured."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse folder."""
        return "/".join([self.folder, *parts])

    def exists(self, name: str) -> bool:
        """Check whether the table exists, registering it if it is stored but not in the catalog."""
        if self.spark.catalog.tableExists(self._table(name)):
            return True
        location = self._home(name)
        if not filesystem.exists(f"{location}/{_LAYOUT_FILE}"):
            return False
        with filesystem.open_file(f"{location}/{_LAYOUT_FILE}") as file:
            layout = json.load(file)
        self._declare(
            name,
            StructType.fromJson(layout["schema"]),
            layout["partition_by"],
            location,
        )
        if layout["partition_by"]:
            self.spark.catalog.recoverPartitions(self._table(name))
        return True

    def create(
        self, name: str, fields: str | StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table with the schema ``fields`` if it does not already exist."""
        if self.exists(name):
            return
        schema = StructType.fromDDL(fields) if isinstance(fields, str) else fields
        location = self._home(name)
        self._declare(
            name,
            schema,
            partition_by,
            None if location.endswith(f"/{name}") else location,
        )
        with filesystem.publishing(f"{location}/{_LAYOUT_FILE}") as file:
            layout = {"schema": schema.jsonValue(), "partition_by": partition_by}
            file.write(json.dumps(layout).encode())

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table, so recent streaming writes are included."""
        self.exists(name)
        self.spark.catalog.refreshTable(self._table(name))
        return self.spark.table(self._table(name))

    def row_count(self, name: str) -> int | None:
        """Return the row count, or None if the table does not exist."""
        return self.read(name).count() if self.exists(name) else None

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Append ``df`` in one commit, creating the table if needed, and return its row count.

        Columns are matched by name, and those missing from ``df`` are filled with nulls.
        """
        rows_written = self._insert(name, df, partition_by)
        log.info("wrote %d rows to table %s", rows_written, name)
        return rows_written

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the table with ``df``.

        Rows are written to a staging table, which replaces the target only once it is complete. A
        failed write neither modifies nor creates the target.
        """
        staging_table = f"{name}_draft_{uuid.uuid4().hex}"
        try:
            rows_written = self._insert(staging_table, df, partition_by)
        except BaseException:
            self.drop(staging_table)
            raise
        self.drop(name)
        if (location := self._home(name)) == self.path("tables", name):
            self.spark.sql(
                f"ALTER TABLE {self._table(staging_table)} RENAME TO {self._table(name)}"
            )
            if partition_by:
                self.spark.sql(f"REPAIR TABLE {self._table(name)} SYNC PARTITIONS")
        else:
            fs, target_path = filesystem.resolve_filesystem(location)
            fs.move(
                filesystem.resolve_filesystem(self._home(staging_table))[1], target_path
            )
            self.drop(staging_table)
        log.info("wrote %d rows to table %s", rows_written, name)
        return rows_written

    def mark(self, name: str, event: str) -> None:
        """Write a marker file for ``event``; it applies until the table is dropped."""
        with filesystem.publishing(f"{self._home(name)}/_{event.upper()}"):
            log.info("table %s: %s", name, event)

    def is_marked(self, name: str, event: str) -> bool:
        """Check whether the table has a marker file for ``event``."""
        return filesystem.exists(f"{self._home(name)}/_{event.upper()}")

    def create_for_batches(self, name: str, schema: StructType) -> None:
        """Create a table partitioned by ``batch_id`` for ``put_batch``, unless it exists."""
        self.create(name, StructType([*schema]).add("batch_id", "long"), "batch_id")

    def put_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch by overwriting its own partition, so replays are idempotent."""
        self.create_for_batches(name, df.schema)
        target = f"{self._table(name)} PARTITION (batch_id = {int(batch_id)})"
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )

    def drop(self, *names: str) -> None:
        """Drop the named tables, ignoring any that do not exist."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(name)}")
            location = self._home(name)
            if filesystem.exists(location):
                with filesystem.publishing(f"{location}/{_DROPPED_MARKER}"):
                    log.warning(
                        "dropped external table %s; its files stay in %s",
                        name,
                        location,
                    )

    def _insert(self, name: str, df: DataFrame, partition_by: str | None) -> int:
        self.create(name, df.schema, partition_by)
        table_schema = self.spark.table(self._table(name)).schema
        if unknown_columns := set(df.columns) - set(table_schema.names):
            raise SchemaMismatchError(
                f"table {name} has no columns {sorted(unknown_columns)}"
            )
        observation = Observation()
        observed = df.to(table_schema).observe(observation, F.count("*").alias("rows"))
        observed.write.insertInto(self._table(name))
        return observation.get["rows"]

    def _declare(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None,
        location: str | None,
    ) -> None:
        columns_ddl = ", ".join(
            f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        statement = f"CREATE TABLE IF NOT EXISTS {self._table(name)} ({columns_ddl}) USING parquet"
        if partition_by:
            statement += f" PARTITIONED BY ({_quote_identifier(partition_by)})"
        if location:
            statement += f" LOCATION {_quote_literal(location)}"
        self.spark.sql(statement)

    def _table(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _home(self, name: str) -> str:
        """Return the table's location: the first candidate folder not marked as dropped."""
        candidates = (
            self.path("tables", f"{name}.{n}" if n else name) for n in count()
        )
        return next(
            path
            for path in candidates
            if not filesystem.exists(f"{path}/{_DROPPED_MARKER}")
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
