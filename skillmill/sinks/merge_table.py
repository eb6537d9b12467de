"""A keyed, merge-on-read Parquet table with batch upserts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from skillmill import filesystem
from skillmill.sinks.warehouse import Warehouse

MAX_PENDING = 16


class _Commit(NamedTuple):
    """Commit metadata encoded in a marker's file name."""

    number: str
    kind: str
    folder: str
    label: str


class MergeTable:
    """Upserts for plain Parquet, with cost proportional to batch size rather than table size.

    ``combine`` reduces rows to one per key (the latest, a sum, ...) and must give the same result
    however they are pre-aggregated. A merge writes the combined batch to a new folder, and a read
    combines the pending batches with the latest full snapshot. Compaction runs only once
    ``max_pending`` batches are pending and their total size reaches the snapshot's, so all
    snapshots ever written take at most twice the space of the batches. A folder is visible only
    once its commit marker exists, so an interrupted merge leaves the table unchanged. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = MAX_PENDING,
    ):
        self._spark = warehouse.spark
        self._folder = warehouse.path("merged", name)
        self._fields = schema
        self._combine = combine
        self._max_pending = max_pending
        self._written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Return one row per key, or an empty DataFrame before the first merge."""
        df = self.versions()
        return self._combine(df) if len(self._live()) > 1 else df

    def versions(self) -> DataFrame:
        """Return the stored row versions before combining; filter these for point lookups."""
        folders = [f"{self._folder}/{commit.folder}" for commit in self._live()]
        if not folders:
            return self._spark.createDataFrame([], self._fields).limit(0)
        return self._spark.read.schema(self._fields).parquet(*folders)

    def labels(self) -> set[str]:
        """Return the labels of all merged batches."""
        return {commit.label for commit in self._commits() if commit.label}

    def merge(
        self, changes: DataFrame, label: str | int | None = None, combined: bool = False
    ) -> bool:
        """Upsert a batch. If its ``label`` was already merged, skip it and return False.

        A batch that is already ``combined`` to one row per key is written as is.
        """
        if label is not None and str(label) in self.labels():
            return False
        if self._is_worth_compacting():
            self.compact()
        batch = changes if combined else self._combine(changes)
        self._commit(batch, "batch", "" if label is None else str(label))
        return True

    def compact(self) -> None:
        """Compact the pending batches into a new full snapshot, so a read is a plain scan.

        The replaced folders are retained for in-flight readers. Folders written by this instance
        that were already superseded are deleted.
        """
        live_folders = {commit.folder for commit in self._live()}
        if len(live_folders) < 2:
            return
        self._commit(self.read(), "full", "")
        for folder in self._written_here - live_folders - {self._live()[0].folder}:
            fs, path = filesystem.resolve_filesystem(f"{self._folder}/{folder}")
            fs.delete_dir(path)
            self._written_here.remove(folder)

    def superseded(self) -> list[str]:
        """List the superseded folders that are eligible for retention cleanup."""
        folders = [
            f"{self._folder}/{c.folder}" for c in self._commits()[: -len(self._live())]
        ]
        return list(filter(filesystem.exists, folders))

    def _is_worth_compacting(self) -> bool:
        live_commits = self._live()
        if len(live_commits) <= self._max_pending:
            return False
        listings = (
            filesystem.list_directory(f"{self._folder}/{commit.folder}")
            for commit in live_commits
        )
        base_size, *pending_sizes = (
            sum(file.size for file in listing) for listing in listings
        )
        return sum(pending_sizes) >= base_size

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        commit = _Commit(f"{len(self._commits()):012d}", kind, uuid.uuid4().hex, label)
        df.to(self.versions().schema).write.parquet(f"{self._folder}/{commit.folder}")
        with filesystem.publishing(f"{self._folder}/commits/{'.'.join(commit)}"):
            self._written_here.add(commit.folder)

    def _commits(self) -> list[_Commit]:
        names = (
            entry.base_name
            for entry in filesystem.list_directory(f"{self._folder}/commits")
        )
        return [
            _Commit(*name.split(".", 3)) for name in names if not name.startswith(".")
        ]

    def _live(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "full"
        ]
        return commits[max(snapshot_indices, default=0) :]
