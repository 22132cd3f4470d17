"""A versioned store that can be republished while running jobs continue to read it.

Each edition's new or replaced tables are written to an immutable, numbered folder. The edition
becomes visible when its metadata file, which maps every table to its folder, is committed.
Readers therefore see a consistent snapshot, and unchanged tables are not copied.
Concurrent publishers are not supported.
"""

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rowgraft.errors import InputError, OutputError
from rowgraft.io.location import Location, PathLike
from rowgraft.io.store import Store, filter_by_namespace, table_folder

EDITION_METADATA_FILE = "_edition.json"


class Edition(Store):
    """A published edition, exposed as a read-only store."""

    def __init__(self, root: Location, number: int):
        super().__init__(root.spark, _edition_folder(root, number))
        self.number, self._all_editions = number, root
        self._written_in = json.loads(
            (self.root / EDITION_METADATA_FILE).require().read_text()
        )

    def expect(self, names: Iterable[str]) -> None:
        raise OutputError(
            f"Edition {self.number} of {self._all_editions} has been published"
        )

    def expected(self, namespace: str | None = None) -> list[str]:
        return sorted(filter_by_namespace(self._written_in, namespace))

    def _folder(self, name: str) -> Location:
        number = self._written_in.get(name, self.number)
        return table_folder(_edition_folder(self._all_editions, number), name)


class Editions:
    """The editions under a folder, numbered from 1. Old ones are retained for runs that need them."""

    def __init__(self, spark: SparkSession, root: PathLike):
        self.root = Location(spark, root)

    def newest(self) -> int | None:
        """Return the number of the latest committed edition, or ``None`` if there is none."""
        names = (
            name
            for name in reversed(self.root.children())
            if re.fullmatch("[0-9]{10}", name)
        )
        return next(
            (
                int(name)
                for name in names
                if (self.root / name / EDITION_METADATA_FILE).exists()
            ),
            None,
        )

    def open(self, number: int | None = None) -> Edition:
        """Open an edition, defaulting to the latest."""
        if number is None and (number := self.newest()) is None:
            raise InputError(f"No edition has been published in {self.root}")
        return Edition(self.root, number)

    @contextmanager
    def publishing(self) -> Iterator[Store]:
        """Yield an empty store for new or replaced tables. All other tables are inherited.

        The edition is committed when the block exits, unless it raised or left a table incomplete.
        The next attempt moves the output of a failed one to a hidden folder.
        """
        previous_number = self.newest()
        number = (previous_number or 0) + 1
        folder = _edition_folder(self.root, number)
        folder.set_aside()
        staging_store = Store(self.root.spark, folder)
        yield staging_store
        staging_store.require(staging_store.expected())
        inherited_tables = (
            self.open(previous_number)._written_in if previous_number else {}
        )
        edition_by_table = inherited_tables | dict.fromkeys(
            staging_store.expected(), number
        )
        (folder / EDITION_METADATA_FILE).commit_text(
            json.dumps(edition_by_table, indent=1)
        )


def _edition_folder(root: Location, number: int) -> Location:
    return root / f"{number:010d}"
