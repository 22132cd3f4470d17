"""Sources that look up events in a time window anchored on each record's date columns."""

from abc import abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import cached_property, partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.aggregates import Aggregate, require_mergeable
from rowgraft.functions.keys import has_key, require_matching_types
from rowgraft.functions.names import (
    Names,
    get_aggregate_input_columns,
    quote_identifiers,
    normalize_names,
    column,
    require_columns,
)
from rowgraft.functions.order_statistics import OrderStatistic
from rowgraft.io.keyed_tables import KeyedTable
from rowgraft.io.scratch import materialize_for_session
from rowgraft.operators.group_ranks import VALUES_PER_TASK, aggregate_groups
from rowgraft.operators.instants import attach_exact_periods, scaled_parts
from rowgraft.operators.interval_join import TileSize, interval_join
from rowgraft.operators.kept_rows import SkewAwareBuckets
from rowgraft.operators.periods import Period, attach_periods, daily_parts
from rowgraft.operators.sizes import is_broadcastable
from rowgraft.operators.time_window import TimeWindow
from rowgraft.operators.timeline import TIME_POINT
from rowgraft.operators.visits import (
    VisitSelector,
    attach_visits,
    common_time_type,
    visits_as_known,
    visits_of,
)
from rowgraft.operators.windows import (
    WINDOW,
    DistinctWindows,
    build_anchor_struct,
    to_epoch_offset,
)
from rowgraft.sources.base import LOOKUP_RESULT, Source

# The struct column that exposes a record's anchor dates to a window source's aggregates.
ANCHOR = "anchor"


@dataclass(eq=False)
class Events:
    """An event table with many dated rows per entity, and the ``variables`` to average per visit.

    Rows missing an entity or date are ignored. If ``received`` names an arrival time column, a
    record sees only rows that arrived before the start of its reference day. With ``reuse``, the
    events are preprocessed once and bucketed by entity, and each batch reads only its entities'
    buckets. Events of a skewed entity are stored separately so that they can be read in parallel.

    A stored table laid out by all or part of the entity key needs no such copy to serve a small
    dataset. Only the pages or buckets containing that dataset's entities are read.
    """

    table: DataFrame | KeyedTable
    entity: Names
    date: str
    variables: Sequence[str] = ()
    _: KW_ONLY
    received: str | None = None
    reuse: bool = False
    stored: KeyedTable | None = field(default=None, repr=False)
    _kept: dict[tuple, DataFrame | SkewAwareBuckets] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self):
        self.entity = normalize_names(self.entity)
        self.variables = normalize_names(self.variables)
        if isinstance(self.table, KeyedTable):
            self.stored, self.table = self.table, self.table.files
        is_keyed_by_entity = self.stored and set(self.stored.keys) <= set(self.entity)
        if not is_keyed_by_entity or self.stored.files is not self.table:
            self.stored = None
        required_columns = filter(
            None, [*self.entity, self.date, *self.variables, self.received]
        )
        require_columns(self.table, required_columns, "The event table")

    @cached_property
    def reusable(self) -> Self:
        """These events with ``reuse`` enabled, cached so that their sources share one instance."""
        return self if self.reuse else replace(self, reuse=True)

    def visits(self, requests: DataFrame) -> DataFrame:
        """Return one row per entity and date, covering at least the requested entities."""
        aggregate = (
            partial(visits_as_known, received=self.received)
            if self.received
            else visits_of
        )
        build = partial(
            aggregate, self._rows_for(requests), self.entity, self.date, self.variables
        )
        return self._reduced((), build, requests)

    def parts(
        self, periods: Sequence[Period], time_type: str, requests: DataFrame
    ) -> DataFrame:
        """Return the periods' partial aggregates, for comparison in the SQL type ``time_type``."""
        period_specs = [
            (period.window, *period.aggregates.values()) for period in periods
        ]
        events_df = self._rows_for(requests)
        if time_type == "date":
            build = partial(daily_parts, events_df, self.entity, self.date, periods)
        else:
            event_time = column(self.date).cast(
                common_time_type((self.table, self.date))
            )
            build = partial(
                scaled_parts, events_df, self.entity, event_time, time_type, periods
            )
        return self._reduced((time_type, *period_specs), build, requests)

    def dated_rows(
        self, columns: Sequence[str], time_type: str, requests: DataFrame
    ) -> DataFrame:
        """Return each valid event's entity, ``columns`` and epoch offset for ``time_type``."""
        events_df = self._rows_for(requests)

        def build() -> DataFrame:
            event_time = column(self.date).cast(
                common_time_type((self.table, self.date))
            )
            names = quote_identifiers(dict.fromkeys([*self.entity, *columns]))
            dated_df = events_df.select(
                *names, to_epoch_offset(event_time, time_type).alias(TIME_POINT)
            )
            return dated_df.filter(has_key(dated_df, [*self.entity, TIME_POINT]))

        return self._reduced((TIME_POINT, time_type, *columns), build, requests)

    def _rows_for(self, requests: DataFrame) -> DataFrame:
        """Return the events to scan. ``reuse`` disables pruning, as later batches need all events."""
        if self.stored is None or self.reuse or is_broadcastable(self.table):
            return self.table
        return self.stored.files_for(requests)

    def _reduced(
        self, cache_key: tuple, build: Callable[[], DataFrame], requests: DataFrame
    ) -> DataFrame:
        if not self.reuse:
            return build()
        if cache_key not in self._kept:
            if is_broadcastable(df := build()):
                self._kept[cache_key] = materialize_for_session(df)
            else:
                self._kept[cache_key] = SkewAwareBuckets(df, self.entity)
        cached = self._kept[cache_key]
        return (
            cached.requested(requests)
            if isinstance(cached, SkewAwareBuckets)
            else cached
        )


@dataclass(eq=False)
class _TimedSource(Source):
    events: Events
    window: TimeWindow

    @property
    def keys(self) -> tuple[str, ...]:
        """The entity and anchor columns. A null anchor is treated as a missing key."""
        return tuple(dict.fromkeys([*self.events.entity, *self.window.anchors]))

    @property
    def family(self) -> Hashable:
        return type(self), self.events

    def for_batches(self) -> Self:
        return replace(self, events=self.events.reusable)

    @classmethod
    def attach(
        cls, dataset: DataFrame, requests: DataFrame, sources: Mapping[str, Self]
    ) -> DataFrame:
        """Join the sources, casting string entity keys as needed. A failed cast matches nothing."""
        events = next(iter(sources.values())).events
        event_types = dict(events.table.dtypes)
        dataset_types = dict(dataset.dtypes)
        keys_to_cast = [
            key
            for key in events.entity
            if dataset_types[key] == "string" != event_types[key]
        ]
        if not keys_to_cast:
            require_matching_types(events.table, dataset, events.entity)
            return cls._attach(dataset, requests, events, sources)
        casts = {key: column(key).try_cast(event_types[key]) for key in keys_to_cast}
        originals = {f"_text_of_{key}": column(key) for key in keys_to_cast}
        cast_dfs = dataset.withColumns(originals | casts), requests.withColumns(casts)
        restored = dict(zip(keys_to_cast, map(column, originals), strict=True))
        return cls.attach(*cast_dfs, sources).withColumns(restored).drop(*originals)

    @classmethod
    @abstractmethod
    def _attach(
        cls,
        dataset: DataFrame,
        requests: DataFrame,
        events: Events,
        sources: Mapping[str, Self],
    ) -> DataFrame: ...


@dataclass(eq=False)
class VisitSource(_TimedSource):
    """Looks up the latest visit in each record's window, or the earliest if ``first`` is set.

    Adds ``condition_date``, the number of rows on that date as ``amt_measures``, and
    ``avg_<variable>`` over those rows. All are null, including the count, if no event matches.
    """

    _: KW_ONLY
    first: bool = False

    def __post_init__(self):
        if self.events.received and (self.window.mode != "before" or self.first):
            raise ConfigurationError(
                "Arrival times apply only to the last visit before a date"
            )

    @classmethod
    def _attach(
        cls,
        dataset: DataFrame,
        requests: DataFrame,
        events: Events,
        sources: Mapping[str, Self],
    ) -> DataFrame:
        selectors = {
            slot: VisitSelector(source.window, source.first)
            for slot, source in sources.items()
        }
        visits = events.visits(requests)
        whole_days = bool(events.received)
        return attach_visits(
            dataset, visits, events.entity, selectors, requests, whole_days=whole_days
        )


@dataclass(eq=False)
class PeriodSource(_TimedSource):
    """Computes user-supplied ``aggregates`` over all events in each record's window.

    The aggregates must be mergeable, which avoids joining records to individual events. Time of
    day is taken into account if the events or any anchor include it. All columns are null,
    including counts, if no event matches.
    """

    aggregates: Mapping[str, Aggregate]

    def __post_init__(self):
        require_mergeable(self.aggregates)
        if self.events.received:
            raise ConfigurationError(
                "Arrival times apply only to the last visit before a date"
            )

    @classmethod
    def _attach(
        cls,
        dataset: DataFrame,
        requests: DataFrame,
        events: Events,
        sources: Mapping[str, Self],
    ) -> DataFrame:
        periods = {
            slot: Period(source.window, source.aggregates)
            for slot, source in sources.items()
        }
        time_type = _resolve_comparison_type(dataset, events, sources)
        partials = events.parts(list(periods.values()), time_type, requests)
        if time_type == "date":
            return attach_periods(dataset, partials, events.entity, periods, requests)
        return attach_exact_periods(
            dataset, partials, events.entity, periods, time_type, requests
        )


@dataclass(eq=False)
class WindowSource(_TimedSource):
    """Computes any Spark ``aggregates`` (columns or SQL) over all events in each record's window.

    The aggregates may be non-mergeable, such as an exact median. Besides the event columns, they
    can reference the record's dates, before any delay, as ``anchor.ref_date``, ``anchor.begin_date``
    and ``anchor.end_date``. All columns are null, including counts, if no event matches.

    Each distinct window is joined to its events, with task size bounded by ``tile``. Cost scales
    with the number of window-event pairs, so prefer :class:`PeriodSource` for mergeable aggregates.
    Sources that are given the same ``aggregates`` object share one join.

    Spark finalizes an aggregate such as ``median`` in a single task per window. The aggregates in
    :mod:`rowgraft.functions.order_statistics` are also exact, but split a window across tasks if it
    has more than ``values_per_task`` distinct values.
    """

    aggregates: Mapping[str, Column | str | OrderStatistic]
    _: KW_ONLY
    tile: TileSize = TileSize()
    values_per_task: int = VALUES_PER_TASK

    def __post_init__(self):
        if self.events.received:
            raise ConfigurationError(
                "Arrival times apply only to the last visit before a date"
            )
        if ANCHOR in map(str.lower, self.events.table.columns):
            raise ConfigurationError(
                f"Rename the events' column {ANCHOR!r}; that name is taken"
            )
        if not self.aggregates:
            raise ConfigurationError(f"The source {self.name!r} has no aggregates")
        input_df = self.events.table.withColumn(
            ANCHOR, build_anchor_struct(TimeWindow(), "date")
        )
        self._columns, referenced = {}, set()
        for name, spec in self.aggregates.items():
            if not isinstance(spec, Column | str | OrderStatistic):
                raise ConfigurationError(
                    f"The aggregate {name!r} is neither a column nor SQL"
                )
            try:
                agg = self._columns[name] = (
                    F.expr(spec) if isinstance(spec, str) else spec
                )
                analysis_expr = (
                    agg.stand_in() if isinstance(agg, OrderStatistic) else agg
                )
                referenced.update(
                    map(str.lower, get_aggregate_input_columns(input_df, analysis_expr))
                )
            except AnalysisException as exc:
                reason = exc.getMessage()
                raise ConfigurationError(
                    f"The aggregate {name!r} is unusable: {reason}"
                ) from None
        self._used = [
            name for name in self.events.table.columns if name.lower() in referenced
        ]
        ranked_columns = (
            agg.of for agg in self._columns.values() if isinstance(agg, OrderStatistic)
        )
        require_columns(self.events.table, ranked_columns, "The event table")

    @property
    def family(self) -> Hashable:
        return (
            WindowSource,
            self.events,
            id(self.aggregates),
            self.tile,
            self.values_per_task,
        )

    @classmethod
    def _attach(
        cls,
        dataset: DataFrame,
        requests: DataFrame,
        events: Events,
        sources: Mapping[str, Self],
    ) -> DataFrame:
        first_source = next(iter(sources.values()))
        time_type = _resolve_comparison_type(dataset, events, sources)
        windows_by_slot = {slot: source.window for slot, source in sources.items()}
        windows = DistinctWindows(requests, events.entity, windows_by_slot, time_type)
        events_df = events.dated_rows(first_source._used, time_type, requests)
        aggregated_df = interval_join(
            windows.asked,
            events_df,
            events.entity,
            first_source.tile,
            first_source._answers,
            windows.ranges_of,
        )
        return windows.attach(
            dataset, aggregated_df, dict.fromkeys(sources, F.col(LOOKUP_RESULT))
        )

    def _answers(self, pairs: DataFrame, by_entity: bool) -> DataFrame:
        """Return one row per window, aggregating non-skewed entities within their join partitions."""
        anchored_df = pairs.withColumn(ANCHOR, F.col(WINDOW)[ANCHOR])
        keys = [*self.events.entity, WINDOW]
        max_values = self.values_per_task
        are_small = by_entity and self.tile.events <= max_values
        return aggregate_groups(
            anchored_df,
            keys,
            self._columns,
            LOOKUP_RESULT,
            max_values,
            are_small=are_small,
        )


def _resolve_comparison_type(
    dataset: DataFrame, events: Events, sources: Mapping[str, _TimedSource]
) -> str:
    """Return the SQL type used to compare event times with the anchors of all sources."""
    anchors = [
        (dataset, name) for source in sources.values() for name in source.window.anchors
    ]
    return (
        common_time_type((events.table, events.date), *anchors) if anchors else "date"
    )
