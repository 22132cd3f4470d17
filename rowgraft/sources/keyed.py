"""Key-based lookup sources, backed by a table or by a user function that returns one."""

import operator
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField

from rowgraft.errors import InputError
from rowgraft.functions.keys import has_key, require_matching_types
from rowgraft.functions.names import (
    Names,
    quote_identifiers,
    normalize_names,
    quoted,
    require_columns,
)
from rowgraft.io.keyed_tables import KeyedView, KeyedTable
from rowgraft.io.scratch import materialize, materialize_for_session
from rowgraft.io.tables import create_literal_table
from rowgraft.operators.checks import (
    find_duplicate_keys,
    require_lookup_size,
    require_unique_keys,
)
from rowgraft.operators.combine import union_by_name
from rowgraft.operators.joins import (
    Lookup,
    distinct_keys,
    read_requested_rows,
    requested_rows,
)
from rowgraft.operators.sizes import is_broadcastable
from rowgraft.sources.base import LOOKUP_RESULT, Source

# A reference to a value: a column name, or an array column name and a 0-based index.
ColumnRef = str | tuple[str, int]

# Arrays and maps are unbounded, so width estimates count each as this many scalar columns.
COLLECTION_WIDTH = 64


@dataclass(eq=False)
class TableSource(Source):
    """A lookup table with at most one row per requested key.

    ``columns`` lists the columns to add, or maps output names to column references. It defaults
    to all non-key columns. ``where`` filters the table to the source's rows; sources that filter
    the same DataFrame share one scan.

    A requested key with duplicate rows fails the run. With ``check_size``, it first fails if the
    source returns more rows than were requested. ``unique`` indicates whether all keys are unique.
    Unless the caller sets it, it is computed on first use and cached for later batches.
    With ``reuse``, a materialized copy of the source's rows and columns is cached too.

    A stored table whose layout uses the same keys needs neither the uniqueness scan nor the copy.
    """

    keys: Names
    table: DataFrame | KeyedView
    columns: Sequence[str] | Mapping[str, ColumnRef] | None = None
    _: KW_ONLY
    where: Column | None = None
    check_size: bool = False
    unique: bool | None = None
    reuse: bool = False
    stored: KeyedView | None = field(default=None, repr=False)

    def __post_init__(self):
        self.keys = normalize_names(self.keys)
        if isinstance(self.table, KeyedView):
            self.stored, self.table = self.table, self.table.rows
        if self.stored and (
            self.stored.keys != self.keys or self.stored.rows is not self.table
        ):
            self.stored = None
        if self.unique is None and isinstance(self.stored, KeyedTable):
            self.unique = self.stored.layout.unique
        if not isinstance(self.columns, Mapping):
            names = (
                self.table.columns
                if self.columns is None
                else normalize_names(self.columns)
            )
            self.columns = {name: name for name in names if name not in self.keys}
        require_columns(
            self.table, [*self.keys, *self._held_in], f"The source {self.name!r}"
        )

    @property
    def family(self) -> Hashable:
        return (
            TableSource,
            self.keys,
            tuple(self.table.schema[key].dataType for key in self.keys),
        )

    @property
    def width(self) -> int:
        """The estimated number of scalar values the source adds to each record."""
        fields = (
            self.table.schema[ref]
            for ref in self.columns.values()
            if isinstance(ref, str)
        )
        num_collections = sum(
            isinstance(f.dataType, ArrayType | MapType) for f in fields
        )
        return len(self.columns) + num_collections * (COLLECTION_WIDTH - 1)

    def select(self, *names: str, **aliases: str) -> Self:
        """Return a copy with only the given columns; ``new="old"`` also renames a column."""
        selected = {**{name: name for name in names}, **aliases}
        if missing := [name for name in selected.values() if name not in self.columns]:
            raise InputError(f"The source {self.name!r} lacks the columns {missing}")
        return replace(
            self, columns={new: self.columns[old] for new, old in selected.items()}
        )

    def rows(self) -> DataFrame:
        """Return the full source as a DataFrame of its key and output columns."""
        return self._unpacked(
            self.table.filter(self.owns_row()).withColumn(LOOKUP_RESULT, self.answer())
        )

    def lookup(self, requests: DataFrame | Iterable) -> DataFrame:
        """Return the rows for the requested keys: a DataFrame, or an iterable of values or tuples."""
        if not isinstance(requests, DataFrame):
            keys = [key if isinstance(key, tuple) else (key,) for key in requests]
            schema = self.table.select(quote_identifiers(self.keys)).schema.toNullable()
            requests = create_literal_table(self.table.sparkSession, keys, schema)
        if self.stored and not is_broadcastable(self.table):
            return replace(
                self, table=read_requested_rows(self.stored, requests)
            ).lookup(requests)
        return requested_rows(self.rows(), requests, self.keys)

    def for_batches(self) -> Self:
        return replace(self, reuse=True)

    def owns_row(self) -> Column:
        """Return the predicate that selects this source's rows from the table."""
        return F.lit(True) if self.where is None else self.where

    def answer(self) -> Column:
        """Return a struct of the table columns that hold the source's values."""
        return F.expr(
            f"struct({', '.join(quote_identifiers(self._held_in or self.keys))})"
        )

    def values(self, result_field: StructField) -> dict[str, str]:
        def to_sql(ref: ColumnRef) -> str:
            if isinstance(ref, str):
                return f"{quoted(result_field.name)}.{quoted(ref)}"
            return f"get({to_sql(ref[0])}, {ref[1]})"

        return {name: to_sql(ref) for name, ref in self.columns.items()}

    @classmethod
    def attach(
        cls, dataset: DataFrame, requests: DataFrame, sources: Mapping[str, Self]
    ) -> DataFrame:
        family = TableFamily(sources)
        family.check(requests)
        return family.side_by_side.attach(dataset, requests)

    @property
    def _held_in(self) -> list[str]:
        refs = self.columns.values()
        return list(
            dict.fromkeys(ref if isinstance(ref, str) else ref[0] for ref in refs)
        )


_SourceReader = Callable[[TableSource], DataFrame]


class TableFamily:
    """Table sources with the same join keys, validated together and joined as one table.

    On construction, any source whose uniqueness is still unknown is scanned for duplicate keys.
    ``side_by_side`` is the combined lookup, with one row per key and one struct column per source.
    """

    def __init__(self, sources: Mapping[str, TableSource]):
        self._sources = sources
        self.keys = next(iter(sources.values())).keys
        self._key_names = quote_identifiers(self.keys)
        self.width = sum(source.width for source in sources.values())
        self._is_reused = any(source.reuse for source in sources.values())
        self._find_repeats()
        self._repeats = {
            slot: materialize_for_session(find_duplicate_keys(source.rows(), self.keys))
            for slot, source in sources.items()
            if not source.unique
        }
        self.side_by_side = self._as_lookup()

    def check(self, requests: DataFrame) -> None:
        """Fail if a duplicate key is requested. Requests are scanned only if duplicates exist."""
        require_matching_types(self.side_by_side.table, requests, self.keys)
        for slot, duplicate_keys in self._repeats.items():
            source = self._sources[slot]
            if not requested_rows(duplicate_keys, requests, self.keys).isEmpty():
                if source.check_size:
                    require_lookup_size(source.name, source.rows(), requests, self.keys)
                require_unique_keys(source.name, source.rows(), requests, self.keys)

    def _find_repeats(self) -> None:
        unchecked = [
            slot for slot, source in self._sources.items() if source.unique is None
        ]
        if not unchecked:
            return
        flagged_dfs = [
            df.select(
                *self._key_names,
                *(F.when(cond, 1).alias(slot) for slot, cond in filters),
            )
            for df, filters in self._scans(unchecked)
        ]
        grouped = union_by_name(flagged_dfs).groupBy(self._key_names)
        counts = grouped.agg(*(F.count(slot).alias(slot) for slot in unchecked))
        for slot, max_count in zip(
            unchecked, counts.agg(*map(F.max, unchecked)).first(), strict=True
        ):
            self._sources[slot].unique = (max_count or 0) <= 1

    def _as_lookup(self) -> Lookup:
        def build_table(read: Callable[[KeyedTable], DataFrame]) -> DataFrame:
            return self._one_table(lambda source: source.stored.make(read))

        sources, view = self._sources.values(), None
        if all(source.stored for source in sources):
            view = KeyedView(
                [table for source in sources for table in source.stored.tables],
                build_table,
            )
        table = view.rows if view else self._one_table()
        if self._is_reused and (view is None or is_broadcastable(table)):
            table, view = materialize_for_session(table), None
        return Lookup(table, self.keys, self._is_reused, view)

    def _one_table(self, read_stored: _SourceReader | None = None) -> DataFrame:
        """Combine the sources by key. Stored tables are shuffled only if their bucketing differs."""
        scan_dfs = []
        for df, filters in self._scans(self._sources, read_stored):
            result_cols = {
                slot: F.when(cond, self._sources[slot].answer())
                for slot, cond in filters
            }
            scan_dfs.append(self._gathered(df, result_cols))
        table = union_by_name(scan_dfs)
        if len(scan_dfs) > 1:
            # Keys are unique within each scan, so partial aggregation before the shuffle won't help.
            partitioned_df = (
                table if read_stored else table.repartition(*self._key_names)
            )
            table = self._gathered(
                partitioned_df, {slot: F.col(slot) for slot in self._sources}
            )
        return table

    def _gathered(self, df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
        """Merge the lookup results into one row per key.

        An arbitrary row is chosen for a duplicate key, which is safe because requesting it fails.
        """
        if len(result_cols) == 1 and all(
            self._sources[slot].unique for slot in result_cols
        ):
            return df.withColumns(result_cols).select(*self._key_names, *result_cols)

        def pick_non_null(slot: str) -> Column:
            if self._sources[slot].unique:
                # The list has at most one element; any_value would copy it again for each later row.
                return F.get(F.collect_list(result_cols[slot]), 0)
            return F.any_value(result_cols[slot], True)

        return df.groupBy(self._key_names).agg(
            *(pick_non_null(slot).alias(slot) for slot in result_cols)
        )

    def _scans(
        self, slots: Iterable[str], read_stored: _SourceReader | None = None
    ) -> Iterator[tuple[DataFrame, list[tuple[str, Column]]]]:
        """Yield each underlying table's filtered rows, with a (slot, predicate) pair per source."""
        slots_by_table = defaultdict(list)
        for slot in slots:
            slots_by_table[id(self._sources[slot].table)].append(slot)
        for table_slots in slots_by_table.values():
            first_source = self._sources[table_slots[0]]
            table = read_stored(first_source) if read_stored else first_source.table
            filters = [(slot, self._sources[slot].owns_row()) for slot in table_slots]
            matches_any_source = reduce(operator.or_, (cond for _, cond in filters))
            yield table.filter(has_key(table, self.keys) & matches_any_source), filters


@dataclass(eq=False)
class FunctionSource(Source):
    """A source whose function maps a DataFrame of distinct, complete keys to keyed rows.

    The result is materialized once, so the function may be expensive or call an external service.
    """

    keys: Names
    function: Callable[[DataFrame], DataFrame]
    _: KW_ONLY
    check_size: bool = False

    def __post_init__(self):
        self.keys = normalize_names(self.keys)

    @classmethod
    def attach(
        cls, dataset: DataFrame, requests: DataFrame, sources: Mapping[str, Self]
    ) -> DataFrame:
        table_sources = {
            slot: source._answered(requests) for slot, source in sources.items()
        }
        return TableSource.attach(dataset, requests, table_sources)

    def _answered(self, requests: DataFrame) -> TableSource:
        result_df = materialize(self.function(distinct_keys(requests, self.keys)))
        return TableSource(self.name, self.keys, result_df, check_size=self.check_size)
