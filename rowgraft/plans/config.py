"""Run enrichment pipelines from a declarative config, e.g. JSON. See the README for all settings."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions import aggregates as agg
from rowgraft.functions.names import Names
from rowgraft.functions.order_statistics import (
    commonest,
    median,
    quantile,
    trimmed_mean,
)
from rowgraft.io.batches import AppendTable
from rowgraft.io.csv_files import read_csv
from rowgraft.io.databases import Database, DatabaseTable
from rowgraft.io.editions import Editions
from rowgraft.io.formats import Csv, FileFormat, Parquet
from rowgraft.io.keyed_tables import KeyedTable
from rowgraft.io.location import Location
from rowgraft.io.scratch import materialize_for_session
from rowgraft.io.store import Store
from rowgraft.io.tables import read_folders
from rowgraft.operators.conform import infer_types
from rowgraft.operators.time_window import TimeWindow
from rowgraft.plans.enrichment import Enrichment, first_records
from rowgraft.plans.runs import enrich_in_order, enrich_to_files
from rowgraft.sources.areas import AreaSources, StoredAreas
from rowgraft.sources.base import Source, SourceGroup, flatten_sources
from rowgraft.sources.crosswalk import Crosswalk
from rowgraft.sources.external import database_crosswalk, database_source, sql_source
from rowgraft.sources.extract import Extract
from rowgraft.sources.keyed import TableSource
from rowgraft.sources.timed import Events, PeriodSource, VisitSource, WindowSource
from rowgraft.streaming.enrich import enrich_stream
from rowgraft.streaming.job import StreamJob, read_file_stream
from rowgraft.streaming.live import enrich_live_stream

Settings = Mapping[str, Any]

FILE_FORMATS = {"parquet": Parquet, "csv": Csv}
AREA_SOURCES = (
    "income",
    "deprivation",
    "crime",
    "crime_outcomes",
    "crime_street",
    "census",
)
AGGREGATES = {
    function.__name__: function
    for function in (
        agg.count,
        agg.count_if,
        agg.active_days,
        agg.total,
        agg.minimum,
        agg.maximum,
        agg.mean,
        agg.standard_deviation,
        agg.quantiles,
        agg.distinct_count,
    )
}
HOLISTIC_AGGREGATES = {
    function.__name__: function
    for function in (median, quantile, trimmed_mean, commonest)
}


def run_configured(spark: SparkSession, config: Settings) -> DataFrame:
    """Enrich a file, table or stream according to ``config`` and return the result."""
    return _call_with_settings(_run, config, spark)


def _run(
    spark: SparkSession,
    sources: Sequence[Settings],
    dataset: Settings | None = None,
    stream: Settings | None = None,
    crosswalks: Sequence[Settings] = (),
    store: str | None = None,
    editions: str | None = None,
    extract: str | None = None,
    events: Mapping[str, Settings] | None = None,
    on_missing: str = "fail",
    separator: str = ".",
    where: str | None = None,
    preview: Settings | None = None,
    output: Settings | None = None,
) -> DataFrame:
    if (dataset is None) == (stream is None):
        raise ConfigurationError("Give either a dataset or a stream")
    if stream is not None and (output is None or preview is not None):
        raise ConfigurationError("A stream needs an output and cannot be previewed")
    if store is not None and editions is not None:
        raise ConfigurationError("Give either a store or editions")

    def build_enrichment(tables: Store | None) -> Enrichment:
        factory = _ComponentFactory(spark, tables, extract, events or {})
        return Enrichment(
            [_call_with_settings(factory.source, settings) for settings in sources],
            [
                _call_with_settings(factory.crosswalk, settings)
                for settings in crosswalks
            ],
            on_missing=on_missing,
            separator=separator,
            transform=(lambda df: df.filter(where)) if where else None,
        )

    static_store = store and Store(spark, store)
    versioned_store = editions and Editions(spark, editions)
    if stream is not None:
        stream_df = _call_with_settings(_read_stream, stream, spark)
        if versioned_store:
            job = partial(
                enrich_live_stream, stream_df, versioned_store, build_enrichment
            )
        else:
            job = partial(enrich_stream, stream_df, build_enrichment(static_store))
        return _call_with_settings(_run_stream, output, spark, job)
    enrichment = build_enrichment(
        versioned_store.open() if versioned_store else static_store
    )
    records = _rows(spark, dataset)
    if preview is not None:
        records = _call_with_settings(first_records, preview, records)
    return (
        _call_with_settings(_save, output, enrichment, records)
        if output
        else enrichment.apply(records)
    )


class _ComponentFactory:
    """Builds a pipeline's sources and crosswalks from their settings."""

    def __init__(
        self,
        spark: SparkSession,
        store: Store | None,
        extract: str | None,
        events: Mapping[str, Settings],
    ):
        self._spark = spark
        self._store = store
        self._extract = extract
        self._events = {
            name: _call_with_settings(self._event_table, settings)
            for name, settings in events.items()
        }

    def source(self, kind: str, prefix: bool = True, **settings) -> SourceGroup:
        builders = {
            "table": self._table_source,
            "stored": self._stored_source,
            "sql": self._sql_source,
            "database": self._database_source,
            "visit": self._visit_source,
            "period": self._period_source,
            "window": self._window_source,
            **dict.fromkeys(AREA_SOURCES),
        }
        source_group = _call_with_settings(
            _resolve_choice(builders, kind, "source kind")
            or getattr(self._areas(), kind),
            settings,
        )
        return (
            source_group
            if prefix
            else [source.unprefixed() for source in flatten_sources(source_group)]
        )

    def crosswalk(self, kind: str, **settings) -> Crosswalk:
        builders = {
            "areas": self._hierarchy,
            "table": self._table_crosswalk,
            "database": self._database_crosswalk,
        }
        return _call_with_settings(
            _resolve_choice(builders, kind, "crosswalk kind"), settings
        )

    def _areas(self) -> AreaSources:
        if (self._store is None) == (self._extract is None):
            raise ConfigurationError("Area sources need either a store or an extract")
        if self._store is not None:
            return StoredAreas(self._store)
        return Extract(self._spark, self._extract)

    def _rows(self, rows: Settings) -> DataFrame | KeyedTable:
        return (
            _call_with_settings(self._stored_table, rows)
            if "stored" in rows
            else _rows(self._spark, rows)
        )

    def _stored_table(self, stored: str) -> DataFrame | KeyedTable:
        if self._store is None:
            raise ConfigurationError(f"The table {stored!r} needs a store or editions")
        return self._store.open(stored)

    def _event_table(self, rows: Settings, **settings) -> Events:
        return _call_with_settings(Events, settings, self._rows(rows))

    def _table_source(
        self, name: str, keys: Names, rows: Settings, **settings
    ) -> Source:
        return _call_with_settings(TableSource, settings, name, keys, self._rows(rows))

    def _stored_source(self, name: str, keys: Names, table: str, **settings) -> Source:
        return _call_with_settings(
            TableSource, settings, name, keys, self._stored_table(table)
        )

    def _sql_source(
        self,
        name: str,
        keys: Names,
        query: str,
        tables: Mapping[str, Settings] | None = None,
    ) -> Source:
        query_tables = {
            placeholder: self._rows(settings)
            for placeholder, settings in (tables or {}).items()
        }
        query_tables |= {
            placeholder: table.files
            for placeholder, table in query_tables.items()
            if isinstance(table, KeyedTable)
        }
        return sql_source(self._spark, name, keys, query, **query_tables)

    def _database_source(
        self, name: str, keys: Names, rows: Settings, **settings
    ) -> Source:
        table = _call_with_settings(_database_table, rows)
        return _call_with_settings(
            database_source, settings, self._spark, name, keys, table
        )

    def _visit_source(
        self, name: str, events: str, first: bool = False, **window
    ) -> Source:
        table = _resolve_choice(self._events, events, "event table")
        return VisitSource(
            name, table, _call_with_settings(TimeWindow, window), first=first
        )

    def _period_source(
        self, name: str, events: str, aggregates: Mapping[str, Sequence[str]], **window
    ) -> Source:
        resolved_aggregates = {
            column: _call_with_settings(
                _resolve_choice(AGGREGATES, function, "aggregate"),
                {},
                *map(F.expr, args),
            )
            for column, (function, *args) in aggregates.items()
        }
        table = _resolve_choice(self._events, events, "event table")
        return PeriodSource(
            name, table, _call_with_settings(TimeWindow, window), resolved_aggregates
        )

    def _window_source(
        self, name: str, events: str, aggregates: Mapping[str, str | list], **window
    ) -> Source:
        resolved_aggregates = dict(aggregates)
        for column, spec in aggregates.items():
            if spec and isinstance(spec, list):
                function = _resolve_choice(
                    HOLISTIC_AGGREGATES, spec[0], "order statistic"
                )
                resolved_aggregates[column] = _call_with_settings(
                    function, {}, *spec[1:]
                )
        table = _resolve_choice(self._events, events, "event table")
        return WindowSource(
            name, table, _call_with_settings(TimeWindow, window), resolved_aggregates
        )

    def _hierarchy(self, on_conflict: str = "fail") -> Crosswalk:
        return self._areas().hierarchy(on_conflict)

    def _table_crosswalk(self, name: str, rows: Settings, **settings) -> Crosswalk:
        return _call_with_settings(Crosswalk, settings, name, self._rows(rows))

    def _database_crosswalk(self, name: str, rows: Settings, **settings) -> Crosswalk:
        return _call_with_settings(
            database_crosswalk,
            settings,
            self._spark,
            name,
            _call_with_settings(_database_table, rows),
        )


def _rows(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load a DataFrame from a database (materialized once), a Spark SQL query, files or a table."""
    if "url" in settings:
        return materialize_for_session(
            _call_with_settings(_database_table, settings).read(spark)
        )
    return _call_with_settings(
        _query if "query" in settings else _read, settings, spark
    )


def _query(
    spark: SparkSession, query: str, tables: Mapping[str, Settings] | None = None
) -> DataFrame:
    return spark.sql(
        query,
        **{name: _rows(spark, settings) for name, settings in (tables or {}).items()},
    )


def _read(
    spark: SparkSession,
    path: str | None = None,
    table: str | None = None,
    schema: str | None = None,
    infer: bool = False,
    row_number: str | None = None,
    **file_settings,
) -> DataFrame:
    if (path is None) == (table is None):
        raise ConfigurationError("Rows come from either a path or a table")
    file_format = _build_file_format(file_settings)
    if row_number and not isinstance(file_format, Csv):
        raise ConfigurationError("Only the records of CSV files can be numbered")
    if table is not None:
        return spark.table(table)
    if isinstance(file_format, Csv):
        df = read_csv(spark, path, schema, file_format, row_number=row_number)
        return infer_types(df) if infer else df
    return read_folders([Location(spark, path).require()], schema)


def _read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **file_settings,
) -> DataFrame:
    return read_file_stream(
        spark, path, schema, _build_file_format(file_settings), files_per_batch
    )


def _database_table(
    url: str,
    table: str | None = None,
    query: str | None = None,
    options: Mapping[str, str] | None = None,
    **settings,
) -> DatabaseTable:
    if (table is None) == (query is None):
        raise ConfigurationError(
            "A database gives the rows of either a table or a query"
        )
    name = table or f"({query}) queried_rows"
    return _call_with_settings(
        DatabaseTable, settings, Database(url, options or {}), name
    )


def _save(
    enrichment: Enrichment,
    records: DataFrame,
    path: str,
    overwrite: bool = False,
    order_by: str | None = None,
    **file_settings,
) -> DataFrame:
    file_format = _build_file_format(file_settings)
    if order_by is None:
        return enrich_to_files(
            enrichment, records, path, file_format, overwrite=overwrite
        )
    return enrich_in_order(
        enrichment, records, order_by, path, file_format, overwrite=overwrite
    )


def _run_stream(
    spark: SparkSession,
    job: Callable[[AppendTable], StreamJob],
    path: str,
    checkpoint: str,
    overwrite: bool = False,
    **file_settings,
) -> DataFrame:
    output = AppendTable(spark, path, _build_file_format(file_settings))
    job(output).run(checkpoint, overwrite=overwrite)
    return output.read()


def _build_file_format(settings: Settings) -> FileFormat:
    options = dict(settings)
    return _call_with_settings(
        _resolve_choice(FILE_FORMATS, options.pop("format", "parquet"), "format"),
        options,
    )


def _resolve_choice(choices: Mapping[str, Any], name: str, label: str) -> Any:
    if name not in choices:
        raise ConfigurationError(f"Unknown {label} {name!r}; use one of {[*choices]}")
    return choices[name]


def _call_with_settings(function: Callable, settings: Settings, *args) -> Any:
    """Pass ``settings`` as kwargs. Errors name missing or unknown keys but never expose values."""
    try:
        inspect.signature(function).bind(*args, **settings)
    except TypeError as exc:
        raise ConfigurationError(f"In the settings {[*settings]}: {exc}") from None
    return function(*args, **settings)
