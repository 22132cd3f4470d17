"""Tables that ingest numbered batches with exactly-once semantics.

Each batch is committed to its own folder, and a committed batch is never rewritten. Writes are
therefore idempotent: a job interrupted at any point can safely retry its last batch.
Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowgraft.errors import InputError
from rowgraft.io.formats import PARQUET, FileFormat
from rowgraft.io.location import Location, OwnedFolder, PathLike
from rowgraft.io.tables import is_committed, read_folders, write_once

PART_NAME = re.compile(r"([0-9]{10})-(rows|snapshot|changes)")
# CSV files do not store column types. Spark's readers skip files with a leading underscore.
SCHEMA_FILE = "_schema.json"

# After this many change batches, the next upsert compacts them into a new snapshot.
CHANGES_PER_SNAPSHOT = 31


class _BatchPart(NamedTuple):
    number: int
    kind: str
    folder: Location


class _BatchTable:
    def __init__(self, spark: SparkSession, path: PathLike):
        self.location = Location(spark, path)

    def last_batch(self) -> int | None:
        """Return the latest committed batch number, or None if there is none."""
        committed_batches = (
            part.number for part in self._newest_first() if is_committed(part.folder)
        )
        return next(committed_batches, None)

    def _folder(self, batch: int, kind: str) -> Location:
        return self.location / f"{batch:010d}-{kind}"

    def _newest_first(self) -> list[_BatchPart]:
        matches = filter(
            None, map(PART_NAME.fullmatch, reversed(self.location.children()))
        )
        return [
            _BatchPart(int(match[1]), match[2], self.location / match[0])
            for match in matches
        ]

    def _folders_of(self, parts: list[_BatchPart]) -> list[Location]:
        if not parts:
            raise InputError(f"No batch has been written to {self.location}")
        return [part.folder for part in parts]


class AppendTable(_BatchTable):
    """An append-only table."""

    def __init__(
        self, spark: SparkSession, path: PathLike, file_format: FileFormat = PARQUET
    ):
        super().__init__(spark, path)
        self.file_format = file_format
        self._has_schema_file = False

    def holds(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return is_committed(self._folder(batch, "rows"))

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch unless it is already committed, and return it as read back from storage."""
        if not self._has_schema_file and self.last_batch() is None:
            (self.location / SCHEMA_FILE).write_text(df.schema.json())
        self._has_schema_file = True
        folder = self._folder(batch, "rows")
        if not is_committed(folder):
            write_once(df, folder, self.file_format)
        return read_folders([folder], df.schema, self.file_format)

    def withdraw(self, batch: int) -> None:
        """Move aside a batch whose other outputs were never committed, so it can be rewritten."""
        self._folder(batch, "rows").set_aside()

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        folders = self._folders_of(
            [part for part in self._newest_first() if is_committed(part.folder)]
        )
        schema = StructType.fromJson(
            json.loads((self.location / SCHEMA_FILE).read_text())
        )
        return read_folders(folders, schema, self.file_format)


class UpsertTable(_BatchTable):
    """A merge-on-read table with one row per key, updated by batches of changes.

    ``merge`` reduces any union of stored rows and changes to one row per key, keeping the columns.
    Regardless of size, the table is stored as a snapshot plus later change batches, which
    :meth:`read` merges. Upsert cost therefore scales with batch size rather than table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        merge: Callable[[DataFrame], DataFrame],
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._changes_per_snapshot = changes_per_snapshot
        self._schema: StructType | None = None
        self._written_here: dict[int, OwnedFolder] = {}

    def upsert(self, changes_df: DataFrame, batch: int) -> None:
        """Upsert a batch of changes, unless this or a later batch is already committed."""
        live_parts = self._live_parts()
        if live_parts and batch <= live_parts[0].number:
            return
        kind = (
            "changes"
            if 0 < len(live_parts) <= self._changes_per_snapshot
            else "snapshot"
        )
        if live_parts and kind == "snapshot":
            changes_df = changes_df.unionByName(
                read_folders(self._folders_of(live_parts), self._schema)
            )
        merged_df = self._merge(changes_df)
        self._written_here[batch] = write_once(merged_df, self._folder(batch, kind))
        self._schema = merged_df.schema
        if live_parts:
            self._remove_own_parts_before(live_parts[-1].number)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        live_parts = self._live_parts()
        df = read_folders(self._folders_of(live_parts), self._schema)
        return df if len(live_parts) == 1 else self._merge(df)

    def _live_parts(self) -> list[_BatchPart]:
        """Return the change batches since the latest snapshot, newest first, then that snapshot."""
        live_parts = []
        for part in self._newest_first():
            if is_committed(part.folder):
                live_parts.append(part)
                if part.kind == "snapshot":
                    break
        return live_parts

    def _remove_own_parts_before(self, batch: int) -> None:
        """Delete superseded parts written by this run, keeping the previous state for readers."""
        for number in [number for number in self._written_here if number < batch]:
            self._written_here.pop(number).remove()
