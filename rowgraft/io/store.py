"""A folder of Parquet tables in namespaces: ``compiled.income`` is ``<root>/compiled/income``.

A store knows what it should hold. Each table is entered in ``<root>/_manifest`` before it is
written, so one that a stopped load never reached, or that has gone since, is missed by name. Tables
with keys are :mod:`rowgraft.io.keyed_tables`, which record these and whether they are unique.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgraft.errors import InputError, OutputError
from rowgraft.functions.names import Names, quoted
from rowgraft.io.keyed_tables import KeyedTable, TableLayout
from rowgraft.io.location import Location, PathLike
from rowgraft.io.tables import (
    is_committed,
    create_literal_table,
    read_folders,
    write_once,
)
from rowgraft.operators.combine import union_by_name
from rowgraft.session import run_concurrently

MANIFEST = "_manifest"


class TableSpec(NamedTuple):
    """A table definition: ``make`` builds the DataFrame; ``keys`` and ``buckets`` set bucketing."""

    make: Callable[[], DataFrame]
    keys: Names = ()
    buckets: int | None = None


class CatalogEntry(NamedTuple):
    """The status of an expected table. ``layout`` is set only for keyed tables."""

    finished: bool
    layout: TableLayout | None


class Store:
    """A store of write-once tables that are read by name.

    Overwriting a committed table is an error. With ``resume``, :meth:`build` skips committed
    tables and builds only the rest, so an interrupted load can be restarted.
    """

    def __init__(self, spark: SparkSession, root: PathLike, *, resume: bool = False):
        self.spark = spark
        self.root = Location(spark, root)
        self.resume = resume
        self._schemas: dict[str, StructType] = {}

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist."""
        (self.root / namespace).make_folder()

    def expect(self, names: Iterable[str]) -> None:
        """Add tables to the manifest. Each gets its own file, so loads can run concurrently."""
        manifest = self.root / MANIFEST
        new_names = set(names).difference(manifest.children())
        run_concurrently(
            self.spark,
            [partial((manifest / name).write_text, "") for name in new_names],
        )

    def expected(self, namespace: str | None = None) -> list[str]:
        """Return the sorted qualified names of tables that are in the manifest or have a folder."""
        namespaces = self.root.children() if namespace is None else [namespace]
        on_disk = {
            f"{ns}.{table}" for ns in namespaces for table in (self.root / ns).folders()
        }
        return sorted(
            on_disk.union(
                filter_by_namespace((self.root / MANIFEST).children(), namespace)
            )
        )

    def manifest(self) -> dict[str, CatalogEntry]:
        """Return the catalog entry for every expected table."""

        def get_entry(name: str) -> CatalogEntry:
            table = (
                KeyedTable.open(self._folder(name))
                if (committed := self.holds(name))
                else None
            )
            return CatalogEntry(committed, table and table.layout)

        return {name: get_entry(name) for name in self.expected()}

    def require(self, names: Iterable[str]) -> None:
        """Raise an ``InputError`` listing all given tables that are missing or uncommitted."""
        if missing := [name for name in names if not self.holds(name)]:
            raise InputError(
                f"The store {self.root} has no finished table {', '.join(missing)}"
            )

    def holds(self, name: str) -> bool:
        """Return whether the table has been committed."""
        return is_committed(self._folder(name))

    def tables(self, namespace: str) -> list[str]:
        """Return the sorted names of the committed tables in a namespace."""
        return [
            name.split(".", 1)[1]
            for name in self.expected(namespace)
            if self.holds(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a committed table as a DataFrame."""
        table = self.open(name)
        return table.files if isinstance(table, KeyedTable) else table

    def open(self, name: str) -> KeyedTable | DataFrame:
        """Open a committed table for use as a source, a crosswalk or events.

        A keyed table is returned with its layout, and is rejected if files have been added or
        removed since it was saved.
        """
        self.require([name])
        if (table := KeyedTable.open(folder := self._folder(name))) is None:
            return read_folders([folder], self._schemas.get(name))
        table.require_intact()
        return table

    def save(
        self, name: str, df: DataFrame, keys: Names = (), buckets: int | None = None
    ) -> DataFrame:
        """Write a new table, bucketed by ``keys`` if given, and read it back."""
        self.expect([name])
        self._write(name, TableSpec(lambda: df, keys, buckets))
        return self.read(name)

    def build(
        self, specs: Mapping[str, TableSpec], *, independent: bool = False
    ) -> None:
        """Build several tables, after checking for conflicts with committed ones.

        Tables are built in order, so a spec can read earlier tables, or concurrently if they are
        ``independent``. If the first spec rejects its input, the store is left unchanged.
        """
        committed = [name for name in specs if self.holds(name)]
        if committed and not self.resume:
            raise OutputError(f"These tables already exist in {self.root}: {committed}")
        pending = {name: spec for name, spec in specs.items() if name not in committed}
        if first_name := next(iter(pending), None):
            df = pending[first_name].make()
            pending[first_name] = pending[first_name]._replace(make=lambda: df)
        self.expect(specs)
        writes = [partial(self._write, name, spec) for name, spec in pending.items()]
        if independent:
            run_concurrently(self.spark, writes)
        else:
            for write in writes:
                write()

    def row_counts(self, namespaces: Iterable[str]) -> DataFrame:
        """Read each committed table and return ``namespace``, ``table_name`` and ``row_count``."""
        names = [(ns, table) for ns in namespaces for table in self.tables(ns)]
        zero_counts_df = create_literal_table(
            self.spark,
            [(ns, table, 0) for ns, table in names],
            "namespace string, table_name string, row_count bigint",
        )
        per_row_dfs = [
            read_folders([self._folder(f"{ns}.{table}")], StructType())
            .select(F.lit(ns), F.lit(table), F.lit(1))
            .toDF(*zero_counts_df.columns)
            for ns, table in names
        ]
        grouped = union_by_name([zero_counts_df, *per_row_dfs]).groupBy(
            "namespace", "table_name"
        )
        return grouped.agg(F.sum("row_count").alias("row_count"))

    def register(self) -> None:
        """Register committed tables missing from the session catalog, for use in SQL sources."""
        for name in filter(self.holds, self.expected()):
            namespace, table = map(quoted, name.split(".", 1))
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
            if not self.spark.catalog.tableExists(
                qualified_name := f"{namespace}.{table}"
            ):
                path = self._folder(name).uri
                schema = self.read(name).schema
                self.spark.catalog.createTable(qualified_name, path, "parquet", schema)

    def _write(self, name: str, spec: TableSpec) -> None:
        df = spec.make()
        if spec.keys:
            KeyedTable.write(df, self._folder(name), spec.keys, spec.buckets)
        else:
            write_once(df, self._folder(name))
        self._schemas[name] = df.schema

    def _folder(self, name: str) -> Location:
        return table_folder(self.root, name)


def table_folder(root: Location, name: str) -> Location:
    """Return the folder of a table under the store root."""
    namespace, table = name.split(".", 1)
    return root / namespace / table


def filter_by_namespace(names: Iterable[str], namespace: str | None) -> list[str]:
    """Return the qualified names in ``namespace``, or all names if it is ``None``."""
    return [name for name in names if namespace in (None, name.split(".", 1)[0])]
