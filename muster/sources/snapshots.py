"""Versioned snapshots of a group of tables. A snapshot is visible only after all its tables are written."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from muster.sources.storage import ManagedFolder, create_marker, exists, list_names
from muster.sources.tables import has_table, table_file_name, table_path

SNAPSHOTS_TO_RETAIN = 3

_COMMIT_MARKER = "_COMMITTED"
_FOLDER_NAME_PATTERN = re.compile(r"at(-?[0-9]+)-[0-9a-f]{32}")


class Snapshot(NamedTuple):
    number: int
    folder: str


class SnapshotStore:
    """Manages the snapshots under a root folder. Supports only one writer at a time.

    Each attempt writes to a unique folder and finishes by creating a commit marker. Output from failed attempts has
    no marker and is never read. Nothing is renamed or overwritten, so commits are also atomic on object stores.

    ``replaced`` lists the tables for which only the latest version is needed. A writer retains the last
    ``copies_kept`` versions it wrote. It never deletes versions from earlier runs, but lists them in ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        replaced: Iterable[str] = (),
        copies_kept: int = SNAPSHOTS_TO_RETAIN,
    ) -> None:
        self._spark = spark
        self._root = root
        self._copies_kept = copies_kept
        self._own_copies = {table: [] for table in replaced}

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[str]:
        """Yield the folder for a new snapshot and commit it on success. ``number`` defaults to the next number."""
        folder = ManagedFolder(
            self._spark,
            self._root,
            f"at{self.next_number() if number is None else number}",
        )
        yield folder.path
        create_marker(self._spark, f"{folder.path}/{_COMMIT_MARKER}")
        for table, retained_folders in self._own_copies.items():
            if has_table(self._spark, folder.path, table):
                retained_folders.append(folder)
            if len(retained_folders) > self._copies_kept:
                retained_folders.pop(0).remove(table_file_name(table))

    def latest(self, table: str | None = None) -> Snapshot | None:
        """Return the latest committed snapshot, or the latest one containing ``table`` if given."""
        return next(self._newest_first(table), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def superseded(self) -> list[str]:
        """Return the paths of ``replaced`` table versions past retention. They are never read and can be deleted."""
        return [
            table_path(snapshot.folder, table)
            for table in self._own_copies
            for snapshot in islice(self._newest_first(table), self._copies_kept, None)
        ]

    def covers(self, number: int) -> bool:
        """Return whether a snapshot with this number or a higher one has been committed."""
        latest = self.latest()
        return latest is not None and latest.number >= number

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest version of a full-refresh table. The result is empty before the first commit."""
        return self._read(islice(self._newest_first(table), 1), table, schema)

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read an append-only table across all committed snapshots."""
        return self._read(self._newest_first(table), table, schema)

    def count_since(self, table: str) -> int:
        """Count the snapshots committed after the latest one containing ``table``."""
        return sum(1 for _ in self._after(self.latest(table), None))

    def read_since(self, base_table: str, changes_table: str, schema: str) -> DataFrame:
        """Union the latest version of ``base_table`` with the ``changes_table`` rows from later snapshots."""
        base = self.latest(base_table)
        changes_df = self._read(self._after(base, changes_table), changes_table, schema)
        return (
            self._read([base], base_table, schema).union(changes_df)
            if base
            else changes_df
        )

    def _after(self, base: Snapshot | None, table: str | None) -> Iterator[Snapshot]:
        return takewhile(
            lambda snapshot: not base or snapshot > base, self._newest_first(table)
        )

    def _read(
        self, snapshots: Iterable[Snapshot], table: str, schema: str
    ) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(table_path(folder, table) for _, folder in snapshots)
        )

    def _newest_first(self, table: str | None) -> Iterator[Snapshot]:
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, list_names(self._spark, self._root)),
        )
        for snapshot in sorted(
            (Snapshot(int(m[1]), f"{self._root}/{m[0]}") for m in matches), reverse=True
        ):
            is_committed = exists(self._spark, f"{snapshot.folder}/{_COMMIT_MARKER}")
            if is_committed and (
                table is None or has_table(self._spark, snapshot.folder, table)
            ):
                yield snapshot
