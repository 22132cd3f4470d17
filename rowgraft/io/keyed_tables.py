"""Parquet tables bucketed by key, for shuffle-free joins and cheap point lookups.

Rows are hashed by key into Spark's native buckets, and each file is sorted by key and written in
small pages. Tables with the same bucket count can therefore be joined without a shuffle. A lookup
of a few keys reads only the files of their buckets, and Parquet's page index narrows each key to
one page. The amount of data read then depends on the number of keys, not on the table size.

The files work with any Parquet reader. Tables with multiple buckets have an extra column,
``_bucket``, so that a filter can restrict the search for each key to its own bucket's files.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rowgraft.errors import InputError
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import (
    Names,
    quote_identifiers,
    normalize_names,
    column,
    quoted,
    require_columns,
    text_literal,
)
from rowgraft.io.location import Location, escape_glob
from rowgraft.io.scratch import create_session_folder, materialize
from rowgraft.io.tables import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTION,
    prepare_output_folder,
    read_folders,
)
from rowgraft.operators.combine import union_by_name
from rowgraft.operators.sizes import (
    get_broadcast_threshold,
    is_broadcastable,
    estimate_input_bytes,
)
from rowgraft.session import get_shuffle_partitions

# The leading underscore makes Spark's readers ignore this file.
LAYOUT_FILE = "_layout.json"

BUCKET_BYTES = 64 * 1024 * 1024
# A table too large to broadcast gets at least one bucket per shuffle partition, up to this limit.
PREFERRED_BUCKETS = 256
MAX_BUCKETS = 65_536
PAGE_ROWS = 1024

# Maximum keys collected to the driver for filter pushdown. Larger lookups prune by bucket only.
MOST_SOUGHT = 4096
SOUGHT_PER_SCAN = 256
# For longer IN lists, Parquet prunes pages using only the list's minimum and maximum.
_MAX_IN_LIST_LENGTH = 10
_BUCKET = "_bucket"
_FILE_BUCKET_ID_EXPR = "int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]', 1))"


class TableLayout(NamedTuple):
    """A table's bucketing, its row count (``rows``) and whether its non-null keys are ``unique``."""

    keys: tuple[str, ...]
    buckets: int
    rows: int = 0
    unique: bool = False


def choose_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the bucket count for a table, or group of tables, built from ``size`` input bytes."""
    if size <= get_broadcast_threshold(spark):
        return 1
    min_buckets = min(get_shuffle_partitions(spark), PREFERRED_BUCKETS)
    return min(max(math.ceil(size / BUCKET_BYTES), min_buckets), MAX_BUCKETS)


def cast_request_keys(
    requests: DataFrame, target_schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """Cast the requested keys to a table's key types, dropping those that cannot be cast."""
    keys_df = requests.select(
        *(column(key).try_cast(target_schema[key].dataType).alias(key) for key in keys)
    )
    return keys_df.filter(has_key(keys_df, keys))


class KeyedView:
    """A view derived from keyed ``tables`` that share the same key columns.

    ``make`` receives a function that reads a table. Its output for each key must depend only on
    that key's input rows, because the tables may be only partially read.
    """

    def __init__(
        self,
        tables: Iterable[KeyedTable],
        make: Callable[[Callable[[KeyedTable], DataFrame]], DataFrame],
    ):
        self.tables = list(dict.fromkeys(tables))
        self.make = make
        self.keys = self.tables[0].layout.keys
        bucket_counts = {table.layout.buckets for table in self.tables}
        self.common_buckets = bucket_counts.pop() if len(bucket_counts) == 1 else None

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, with their bucketing visible to Spark's planner."""
        return self.make(lambda table: table.in_buckets())

    def part_for(self, requests: DataFrame) -> DataFrame | None:
        """Return a superset of the requested rows, or ``None`` if nothing can be pruned."""
        tables_by_size = sorted(self.tables, key=lambda table: table.layout.rows)
        largest_tables = {table.layout.buckets: table for table in tables_by_size}
        lookups = {
            buckets: table.locate(requests) for buckets, table in largest_tables.items()
        }
        if all(keys_by_bucket is None for keys_by_bucket in lookups.values()):
            return None
        return self.make(lambda table: table.read_places(lookups[table.layout.buckets]))


class KeyedTable(KeyedView):
    """A table stored in a folder along with its :class:`TableLayout` and file count."""

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        layout: TableLayout,
        file_count: int | None = None,
    ):
        self.folder = folder
        self.schema = schema
        self.layout = layout
        self._written_files = file_count
        super().__init__([self], lambda read: read(self))

    @classmethod
    def open(cls, folder: Location) -> Self | None:
        """Open the table in a folder, or return ``None`` if it was written without keys."""
        if not (folder / LAYOUT_FILE).exists():
            return None
        metadata = json.loads((folder / LAYOUT_FILE).read_text())
        schema = StructType.fromJson(metadata.pop("schema"))
        keys = tuple(metadata.pop("keys"))
        file_count = metadata.pop("files", None)
        return cls(folder, schema, TableLayout(keys, **metadata), file_count)

    @classmethod
    def write(
        cls, rows: DataFrame, folder: Location, keys: Names, buckets: int | None = None
    ) -> Self:
        """Write all rows, including those with duplicate or null keys.

        The table is marked complete only after its layout metadata has been written.
        """
        keys = normalize_names(keys)
        require_columns(rows, keys, f"The table {folder}")
        if buckets is None:
            rows = rows if estimate_input_bytes(rows) is not None else materialize(rows)
            buckets = choose_bucket_count(rows.sparkSession, estimate_input_bytes(rows))
        # Bucketing requires Spark's catalog, which would expand glob characters in the path.
        if escape_glob(folder.uri) != folder.uri:
            buckets = 1
        _write_buckets(rows, prepare_output_folder(folder), keys, buckets)

        table = cls(folder, rows.schema.toNullable(), TableLayout(keys, buckets))
        key_counts = table.rows.groupBy(quote_identifiers(keys)).agg(
            F.count("*").alias("_rows")
        )
        total_rows, max_rows_per_key = key_counts.agg(
            F.sum("_rows"), F.max(F.when(has_key(key_counts, keys), F.col("_rows")))
        ).first()
        table.layout = TableLayout(
            keys, buckets, total_rows or 0, (max_rows_per_key or 0) <= 1
        )
        metadata = {**table.layout._asdict(), "schema": table.schema.jsonValue()}
        metadata["files"] = len(table.files.inputFiles())
        (folder / LAYOUT_FILE).write_text(json.dumps(metadata))
        (folder / SUCCESS_MARKER).write_text("")
        return table

    @classmethod
    def for_session(cls, rows: DataFrame, keys: Names) -> Self:
        """Write a temporary copy to the shared folder, kept for as long as a run retains it."""
        return cls.write(rows, create_session_folder(rows.sparkSession) / "table", keys)

    def require_intact(self) -> None:
        """Raise if the file count has changed since the write. Files are listed but not opened.

        A missing bucket would produce nulls for its keys, and an extra file may duplicate a key.
        """
        if self._written_files not in (
            None,
            actual_count := len(self.files.inputFiles()),
        ):
            raise InputError(
                f"The table {self.folder} was saved in {self._written_files} files, "
                f"but now has {actual_count}"
            )

    def files_for(self, requests: DataFrame) -> DataFrame:
        """Return a superset of the requested rows, for a table with many rows per key.

        Rows are partitioned by size rather than by bucket, so a hot key is read by many tasks.
        """
        if (keys_by_bucket := self.locate(requests)) is None:
            return self.files
        if None in keys_by_bucket.values():
            return self.files.filter(_bucket_file_filter(keys_by_bucket))
        return self.read_places(keys_by_bucket)

    def in_buckets(self, bucket_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all buckets, or only ``bucket_ids``, with one partition per bucket."""
        if self.layout.buckets == 1:
            return (
                self.files.coalesce(1) if is_broadcastable(self.files) else self.files
            )
        rows = (
            self._bucketed
            if bucket_ids is None
            else self._bucketed.filter(_bucket_file_filter(bucket_ids))
        )

        def restore_metadata(field: StructField) -> Column:
            """Restore metadata the catalog drops. Untagged keys can lose bucketing in a union."""
            metadata = field.metadata | (
                {_BUCKET: True} if field.name in self.keys else {}
            )
            return (
                column(field.name)
                .cast(field.dataType)
                .alias(field.name, metadata=metadata)
            )

        return rows.select([restore_metadata(field) for field in self.schema])

    def locate(self, requests: DataFrame) -> dict[int, list[str] | None] | None:
        """Map each bucket with requested keys to the requested values of the first key column.

        The values are SQL expressions. Buckets map to ``None`` if the values are too numerous or
        cannot be pushed down. Returns ``None`` if pruning has no benefit over a full scan.
        """
        if self.layout.rows <= PAGE_ROWS:
            return None
        buckets = self.layout.buckets
        key_type = self.schema[self.keys[0]].dataType
        keys_df = cast_request_keys(requests, self.schema, self.keys)
        bucket_expr = _bucket_of(self.keys, buckets)
        if isinstance(key_type, StringType | IntegralType | DateType):
            # Parquet filters would miss strings with invalid UTF-8, so those are never pushed down.
            hex_expr = F.hex(F.try_validate_utf8(column(self.keys[0]).cast("string")))
            key_rows = (
                keys_df.select(bucket_expr, hex_expr).distinct().take(MOST_SOUGHT + 1)
            )
            if len(key_rows) <= MOST_SOUGHT and all(
                hex_key is not None for _, hex_key in key_rows
            ):
                keys_by_bucket = defaultdict(list)
                for bucket_id, hex_key in key_rows:
                    keys_by_bucket[bucket_id].append(
                        f"CAST(string(X'{hex_key}') AS {key_type.simpleString()})"
                    )
                can_skip_pages = len(key_rows) * PAGE_ROWS < self.layout.rows
                return (
                    keys_by_bucket
                    if can_skip_pages or len(keys_by_bucket) < buckets
                    else None
                )
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(bucket_expr).distinct().collect()
        ]
        return dict.fromkeys(bucket_ids) if len(bucket_ids) < buckets else None

    def read_places(
        self, keys_by_bucket: Mapping[int, list[str] | None] | None
    ) -> DataFrame:
        """Read the rows selected by :meth:`locate` on this table or an identically bucketed one."""
        if keys_by_bucket is None or None in keys_by_bucket.values():
            return self.in_buckets(keys_by_bucket)
        batches = [{}]
        for bucket_id, values in sorted(keys_by_bucket.items()):
            if (
                batches[-1]
                and sum(map(len, batches[-1].values())) + len(values) > SOUGHT_PER_SCAN
            ):
                batches.append({})
            batches[-1][bucket_id] = values
        return union_by_name([self._scan(batch) for batch in batches])

    def _scan(self, keys_by_bucket: Mapping[int, list[str]]) -> DataFrame:
        """Filter by key with one hash lookup per row, plus short IN lists for page pruning."""
        values = [value for literals in keys_by_bucket.values() for value in literals]
        key = quoted(self.keys[0])
        if not values:
            return self.files.limit(0)
        rows, bucket_expr = self.files, 0
        if self.layout.buckets > 1:
            rows, bucket_expr = (
                self._files_with_buckets.filter(_bucket_file_filter(keys_by_bucket)),
                _BUCKET,
            )
        rows = rows.filter(f"{key} IN ({', '.join(values)})")
        if len(values) <= SOUGHT_PER_SCAN:
            predicates = (
                f"{bucket_expr} = {bucket_id} AND {key} IN ({', '.join(literals[start : start + _MAX_IN_LIST_LENGTH])})"
                for bucket_id, literals in keys_by_bucket.items()
                for start in range(0, len(literals), _MAX_IN_LIST_LENGTH)
            )
            rows = rows.filter(" OR ".join(predicates))
        return rows.selectExpr(*quote_identifiers(self.schema.names))

    @cached_property
    def _files_with_buckets(self) -> DataFrame:
        return read_folders(
            [self.folder], StructType([*self.schema]).add(_BUCKET, "integer")
        )

    @cached_property
    def files(self) -> DataFrame:
        """All rows as a plain Parquet scan, partitioned by size rather than by bucket."""
        return read_folders([self.folder], self.schema)

    @cached_property
    def _bucketed(self) -> DataFrame:
        """Open the table via a temporary catalog entry, the only way to tell Spark about buckets."""
        spark = self.folder.spark
        name = _temp_table_name()
        spark.sql(
            f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(quote_identifiers(self.keys))}) INTO {self.layout.buckets} BUCKETS "
            f"LOCATION {text_literal(self.folder.uri)}"
        )
        try:
            return spark.table(name)
        finally:
            _drop_external_table(spark, name)


def _write_buckets(
    rows: DataFrame, folder: Location, keys: Sequence[str], buckets: int
) -> None:
    options = {SUCCESS_MARKER_OPTION: False, "parquet.page.row.count.limit": PAGE_ROWS}
    if buckets == 1:
        rows.sortWithinPartitions(quote_identifiers(keys)).write.options(
            **options
        ).parquet(folder.path)
        return
    # Unlike repartition, rebalance lets Spark split a hot key's bucket across several tasks.
    rebalanced_df = rows.hint("rebalance", buckets, *map(column, keys))
    name = _temp_table_name()
    rebalanced_df = rebalanced_df.select("*", _bucket_of(keys, buckets).alias(_BUCKET))
    writer = (
        rebalanced_df.write.options(**options).bucketBy(buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(name, format="parquet", path=folder.uri)
    _drop_external_table(rows.sparkSession, name)


def _bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.hash(*map(column, keys)), F.lit(buckets))


def _temp_table_name() -> str:
    return f"rowgraft_{uuid.uuid4().hex}"


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog, leaving its files in place."""
    spark.sql(f"DROP TABLE {name}")


def _bucket_file_filter(buckets: Iterable[int]) -> str:
    """Build a predicate that Spark applies to the file listing, so other buckets are never opened."""
    return f"{_FILE_BUCKET_ID_EXPR} IN ({', '.join(map(str, buckets))})"
