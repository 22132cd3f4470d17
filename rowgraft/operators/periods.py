"""Aggregate the events in each record's time window without a range join.

Events are first pre-aggregated per day. The days before or after a bound are then a running
aggregate over the entity's timeline, and ``outside`` merges one of each.

A closed period is split at the boundary between two blocks of ``2 ** level`` days, with its *level*
chosen so that it overlaps exactly two. The left half is a suffix of one block and the right half a
prefix of the next, so each is a running aggregate within its block. A day is replicated once per
level used by its entity's periods: at most twice for periods of similar length, and never more
often than the number of bits in a day number.

Sketches are too large for running aggregates, so periods that use them are merged from a
:mod:`rowgraft.operators.range_tree` instead.

This module works at date granularity. :mod:`rowgraft.operators.instants` extends it to timestamps.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rowgraft.functions.aggregates import (
    Aggregate,
    Part,
    PartialAggregateColumns,
    count,
)
from rowgraft.functions.dates import to_epoch_micros
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import quote_identifiers, column
from rowgraft.functions.numbers import bit_length
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.range_tree import join_covering_nodes, build_range_tree
from rowgraft.operators.time_window import TimeWindow
from rowgraft.operators.timeline import IS_RECORD, TIME_POINT, Timeline
from rowgraft.operators.windows import DistinctWindows

_FIRST_DAY = "_first_day"
_LAST_DAY = "_last_day"
_LEVEL = "_level"
_COPY = "_copy"


class Period(NamedTuple):
    """A time window and the aggregates to compute over its events."""

    window: TimeWindow
    aggregates: Mapping[str, Aggregate]


class SummarySpec(NamedTuple):
    """An output column built by merging the partial aggregates in ``parts``.

    ``finish`` receives the merged values, keyed by name.
    """

    name: str
    parts: Mapping[str, Part]
    finish: Callable[[Mapping[str, Column]], Column]


class PeriodPartials(PartialAggregateColumns):
    """The partial aggregates for a set of periods, plus an event count to detect empty windows."""

    def __init__(self, periods: Iterable[Period]):
        self._events, periods = count(), list(periods)
        aggregates = [
            aggregate for period in periods for aggregate in period.aggregates.values()
        ]
        indexed = enumerate([self._events, *aggregates])
        super().__init__(
            {f"_aggregate_{index}": aggregate for index, aggregate in indexed}
        )
        has_bounds = any(period.window.anchors for period in periods)
        self.need_tree = has_bounds and any(
            part.merge.bulky for part in self.all.values()
        )

    def summary(self, name: str, period: Period) -> SummarySpec:
        """Return the spec for a period's result column."""
        required_parts = self.of(self._events, *period.aggregates.values())
        return SummarySpec(name, required_parts, partial(self.result, period))

    def has_events(self, merged: Mapping[str, Column] | None = None) -> Column:
        """Check whether the partial aggregates cover at least one event."""
        return self.finish(self._events, merged) > 0

    def result(
        self, period: Period, merged: Mapping[str, Column] | None = None
    ) -> Column:
        """Return a period's final aggregates as a struct, or null if it has no events."""
        values = [
            self.finish(aggregate, merged).alias(name)
            for name, aggregate in period.aggregates.items()
        ]
        return F.when(self.has_events(merged), F.struct(*values))

    def results(self, periods: Mapping[str, Period]) -> dict[str, Column]:
        """Return the :meth:`result` of each period, keyed by name."""
        return {name: self.result(period) for name, period in periods.items()}


def get_period_windows(periods: Mapping[str, Period]) -> dict[str, TimeWindow]:
    """Return the time window of each period, keyed by name."""
    return {name: period.window for name, period in periods.items()}


def daily_parts(
    events: DataFrame, entity: Sequence[str], date: str, periods: Iterable[Period]
) -> DataFrame:
    """Compute partial aggregates per entity and day, as a range tree if one is needed.

    Timezone-aware timestamps are grouped by their UTC date.
    """
    event_time = column(date)
    partials = PeriodPartials(periods)
    if isinstance(events.schema[date].dataType, TimestampType):
        event_time = F.to_utc_timestamp(event_time, F.current_timezone())
    dated_events = events.withColumn(TIME_POINT, F.unix_date(event_time.cast("date")))
    valid_events = dated_events.filter(has_key(dated_events, [*entity, TIME_POINT]))
    daily_partials = valid_events.groupBy(*quote_identifiers(entity), TIME_POINT).agg(
        *partials.partials()
    )
    return (
        build_range_tree(daily_partials, entity, partials)
        if partials.need_tree
        else daily_partials
    )


def attach_periods(
    dataset: DataFrame,
    daily_partials: DataFrame,
    entity: Sequence[str],
    periods: Mapping[str, Period],
    requests: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column per period, null where no event matches. All periods share one shuffle.

    ``daily_partials`` must be the output of :func:`daily_parts` for the same periods.
    """
    requests = dataset if requests is None else requests
    partials = PeriodPartials(periods.values())
    if all(period.window.mode == "any" for period in periods.values()):
        per_entity = daily_partials.groupBy(quote_identifiers(entity)).agg(
            *partials.merged()
        )
        results = [
            partials.result(period).alias(name) for name, period in periods.items()
        ]
        table = per_entity.select(*quote_identifiers(entity), *results)
        return lookup_join(dataset, table, entity, requests=requests)
    if partials.need_tree:
        windows = DistinctWindows(requests, entity, get_period_windows(periods), "date")
        nodes = join_covering_nodes(windows.sides, daily_partials, entity, windows.keys)
        merged = nodes.groupBy(windows.keys).agg(*partials.merged())
        return windows.attach(dataset, merged, partials.results(periods))

    return aggregate_over_timeline(
        Timeline(dataset, daily_partials, entity, requests), partials, periods, "date"
    )


def aggregate_over_timeline(
    timeline: Timeline,
    partials: PeriodPartials,
    periods: Mapping[str, Period],
    time_type: str,
) -> DataFrame:
    """Return the timeline's records with a result column for each period.

    The SQL type ``time_type`` determines whether time points are days or timestamps.
    """
    df = timeline.rows
    closed_periods = [
        name for name, period in periods.items() if period.window.mode == "between"
    ]
    for name, period in periods.items():
        if name not in closed_periods:
            frames = _unbounded_frames(timeline, period.window, time_type)
            df = _with_summary(df, partials.summary(name, period), frames)
    for name in closed_periods:
        window = periods[name].window
        summary = partials.summary(name, periods[name])
        bounds = _to_epoch_units(window.opens(time_type), time_type), _to_epoch_units(
            window.closes(time_type), time_type
        )
        df = aggregate_closed_range(
            timeline, df, *bounds, summary, is_last=name == closed_periods[-1]
        )
    return timeline.records(df, *map(column, periods))


def aggregate_closed_range(
    timeline: Timeline,
    df: DataFrame,
    start: Column,
    end: Column,
    summary: SummarySpec,
    *,
    is_last: bool = True,
) -> DataFrame:
    """Aggregate the events at integer time points from ``start`` to ``end``, inclusive.

    Events are replicated to each level in use, then both halves of each record's range are merged.
    """
    bounded = df.withColumns(
        {_FIRST_DAY: F.when(start <= end, start), _LAST_DAY: F.when(start <= end, end)}
    )
    first_day = F.col(_FIRST_DAY)
    last_day = F.col(_LAST_DAY)
    highest_differing_bit = bit_length(first_day.bitwiseXOR(last_day)) - 1
    level = F.least(highest_differing_bit, bit_length(last_day - first_day))
    full_window = timeline.whole()
    is_in_range = F.col(TIME_POINT).between(
        F.min(first_day).over(full_window), F.max(last_day).over(full_window)
    )
    levels = F.when(F.col(IS_RECORD), F.array(level))
    levels = levels.when(is_in_range, F.collect_set(level).over(full_window))
    # Drop days outside the records' overall range, unless a later period may still need them.
    explode_fn = F.posexplode if is_last else F.posexplode_outer
    replicated = bounded.withColumn(_LEVEL, levels).select(
        *quote_identifiers(bounded.columns), explode_fn(_LEVEL).alias(_COPY, _LEVEL)
    )

    def build_half_frame(bound: Column, later: bool) -> WindowSpec:
        block = F.call_function("shiftright", timeline.position(bound), F.col(_LEVEL))
        return timeline.beside(
            bound, later=later, inclusive=True, within=[F.col(_LEVEL), block]
        )

    frames = [
        build_half_frame(first_day, True),
        build_half_frame(F.when(last_day > first_day, last_day), False),
    ]
    aggregated = _with_summary(replicated, summary, frames)
    deduplicated = aggregated.filter(F.coalesce(_COPY, F.lit(0)) == 0)
    return deduplicated.drop(_FIRST_DAY, _LAST_DAY, _COPY, _LEVEL)


def _with_summary(
    df: DataFrame, summary: SummarySpec, frames: Sequence[WindowSpec]
) -> DataFrame:
    """Aggregate the events in each window frame and merge the results into the summary column."""
    window_columns, merged = {}, {}
    for alias, part in summary.parts.items():
        per_frame = {
            f"{alias}_side_{index}": part.merge.over(column(alias), frame)
            for index, frame in enumerate(frames)
        }
        window_columns.update(per_frame)
        merged[alias] = reduce(part.merge.across, map(F.col, per_frame))
    return (
        df.withColumns(window_columns)
        .withColumn(summary.name, summary.finish(merged))
        .drop(*window_columns)
    )


def _to_epoch_units(bound: Column, time_type: str) -> Column:
    return (
        F.unix_date(bound) if time_type == "date" else to_epoch_micros(bound, time_type)
    )


def _unbounded_frames(
    timeline: Timeline, window: TimeWindow, time_type: str
) -> list[WindowSpec]:
    """Return the frames for a time window that is unbounded in one or both directions."""
    if window.mode == "any":
        return [timeline.whole()]
    if window.mode == "after":
        return [
            timeline.beside(
                _to_epoch_units(window.opens(time_type), time_type),
                later=True,
                inclusive=False,
            )
        ]
    upper_bound = F.when(
        window.is_anchored(), _to_epoch_units(window.closes(time_type), time_type)
    )
    preceding_frame = timeline.beside(upper_bound, later=False, inclusive=False)
    if window.mode == "before":
        return [preceding_frame]
    # The two frames of a reversed period overlap, so clamp the bound to avoid double counting.
    lower_bound = F.when(
        window.is_anchored(),
        F.greatest(
            _to_epoch_units(window.opens(time_type), time_type), upper_bound - 1
        ),
    )
    return [preceding_frame, timeline.beside(lower_bound, later=True, inclusive=False)]
