"""Built-in sources of area-level variables, and the hierarchy used to derive their join keys."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rowgraft.errors import ConfigurationError, InputError
from rowgraft.functions.names import quote_identifiers
from rowgraft.io.keyed_tables import KeyedView, KeyedTable
from rowgraft.io.store import Store
from rowgraft.loaders.area_lookup import AREA_LEVELS, LOOKUP_TABLE
from rowgraft.loaders.census import CENSUS_NAMESPACE
from rowgraft.loaders.deprivation import DEPRIVATION_TABLE, MAIN_SCORE
from rowgraft.loaders.income import INCOME_FILES, INCOME_TABLE, measure_columns
from rowgraft.loaders.police import OUTCOMES, STREET, PoliceFileType
from rowgraft.operators.combine import union_by_name
from rowgraft.session import run_concurrently
from rowgraft.sources.crosswalk import Crosswalk
from rowgraft.sources.keyed import TableSource

CENSUS_PREFIX = "Census11_"
# Up to this many stored tables keep their own columns instead of being unioned as arrays.
UNION_TABLE_THRESHOLD = 4

TableLike = DataFrame | KeyedTable


def get_deprivation_columns(
    mode: str, main_score: str = MAIN_SCORE
) -> dict[str, str] | None:
    """Return the column mapping for ``mode``.

    ``everything`` selects all columns (``None``); ``only_scores`` selects the overall score,
    aliased as ``imd``.
    """
    columns_by_mode = {"everything": None, "only_scores": {"imd": main_score}}
    if mode not in columns_by_mode:
        raise ConfigurationError(
            f"Unknown mode {mode!r}; use one of {[*columns_by_mode]}"
        )
    return columns_by_mode[mode]


class AreaSources(ABC):
    """Base factory for area sources, independent of where their tables are stored."""

    main_score = MAIN_SCORE

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def hierarchy(self, on_conflict: str = "fail") -> Crosswalk:
        """Return the crosswalk from ``pc`` through ``oa``, ``lsoa`` and ``msoa`` to ``lad``."""
        return Crosswalk(
            "area_lookup", self._lookup(), AREA_LEVELS, on_conflict=on_conflict
        )

    def income(self, measures: Sequence[str] = tuple(INCOME_FILES)) -> TableSource:
        """Return a source of income estimates and their confidence limits, keyed by ``msoa``."""
        if unknown := [measure for measure in measures if measure not in INCOME_FILES]:
            raise ConfigurationError(
                f"Unknown measures {unknown}; use any of {[*INCOME_FILES]}"
            )
        columns = [name for measure in measures for name in measure_columns(measure)]
        return TableSource("Income", "msoa", self._income(measures), columns)

    def deprivation(self, mode: str = "everything") -> TableSource:
        """Return the deprivation source, keyed by ``lsoa``.

        See :func:`get_deprivation_columns` for the supported modes.
        """
        columns = get_deprivation_columns(mode, self.main_score)
        return TableSource(
            "IndexMultipleDeprivation", "lsoa", self._deprivation(), columns
        )

    def crime_outcomes(self) -> TableSource:
        """Return a source of yearly counts per crime outcome, keyed by ``lsoa``."""
        return TableSource(
            "CrimesOutcome", "lsoa", self._yearly_counts(OUTCOMES), unique=True
        )

    def crime_street(self) -> TableSource:
        """Return a source of yearly counts per street crime type, keyed by ``lsoa``."""
        return TableSource(
            "CrimesStreet", "lsoa", self._yearly_counts(STREET), unique=True
        )

    def crime(self) -> list[TableSource]:
        """Return both crime sources, outcomes first."""
        return run_concurrently(self.spark, [self.crime_outcomes, self.crime_street])

    @abstractmethod
    def census(self, tables: Sequence[str] | None = None) -> list[TableSource]:
        """Return census sources keyed by ``oa``: the given ``tables``, or all sorted by name."""

    @abstractmethod
    def _lookup(self) -> TableLike: ...

    @abstractmethod
    def _income(self, measures: Sequence[str]) -> TableLike: ...

    @abstractmethod
    def _deprivation(self) -> TableLike: ...

    @abstractmethod
    def _yearly_counts(self, family: PoliceFileType) -> TableLike: ...


class StoredAreas(AreaSources):
    """Area sources backed by a store that the load jobs have populated.

    Any missing or incomplete table, including a census table, raises an error.
    """

    def __init__(self, store: Store):
        super().__init__(store.spark)
        self.store = store

    def census(self, tables: Sequence[str] | None = None) -> list[TableSource]:
        expected_tables = (
            name.split(".", 1)[1] for name in self.store.expected(CENSUS_NAMESPACE)
        )
        tables = tables or sorted(expected_tables, key=lambda table: f"{table}.csv")
        if not tables:
            raise InputError(f"The store {self.store.root} has no census tables")
        qualified_names = [f"{CENSUS_NAMESPACE}.{table}" for table in tables]
        self.store.require(qualified_names)
        stored_tables = run_concurrently(
            self.spark, [partial(self.store.open, name) for name in qualified_names]
        )
        tables_by_source = {
            CENSUS_PREFIX + name: table
            for name, table in zip(tables, stored_tables, strict=True)
        }
        if len(tables_by_source) > UNION_TABLE_THRESHOLD and all(
            map(_has_only_measure_columns, stored_tables)
        ):
            return _build_sources_from_union(tables_by_source)
        return [
            TableSource(name, "oa", table) for name, table in tables_by_source.items()
        ]

    def _lookup(self) -> TableLike:
        return self.store.open(LOOKUP_TABLE)

    def _income(self, measures: Sequence[str]) -> TableLike:
        return self.store.open(INCOME_TABLE)

    def _deprivation(self) -> TableLike:
        return self.store.open(DEPRIVATION_TABLE)

    def _yearly_counts(self, family: PoliceFileType) -> TableLike:
        return self.store.open(family.yearly_table)


def _has_only_measure_columns(table: TableLike) -> bool:
    data_types = {field.dataType for field in table.schema if field.name != "oa"}
    return (
        isinstance(table, KeyedTable)
        and table.keys == ("oa",)
        and data_types == {DoubleType()}
    )


def _build_sources_from_union(tables: Mapping[str, KeyedTable]) -> list[TableSource]:
    """Union the tables with measures packed into an array, and return a filtered source for each.

    A union on the original columns would widen every row to hold the measures of all tables.
    """
    measures_by_table = {
        name: [col_name for col_name in tables[name].schema.names if col_name != "oa"]
        for name in tables
    }

    def union_tables(read: Callable[[KeyedTable], DataFrame]) -> DataFrame:
        dfs = []
        for table_no, (name, table) in enumerate(tables.items()):
            array_expr = f"array({', '.join(quote_identifiers(measures_by_table[name]))}) AS cells"
            dfs.append(
                read(table).selectExpr("oa", f"{table_no} AS table_no", array_expr)
            )
        return union_by_name(dfs)

    union_view = KeyedView(tables.values(), union_tables)
    return [
        TableSource(
            name,
            "oa",
            union_view,
            {
                measure: ("cells", index)
                for index, measure in enumerate(measures_by_table[name])
            },
            where=F.col("table_no") == table_no,
            unique=table.layout.unique,
        )
        for table_no, (name, table) in enumerate(tables.items())
    ]
