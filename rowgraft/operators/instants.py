"""Aggregate events in each record's time window at microsecond precision, without a range join.

Most entities have few events. Their event timestamps and records are sorted into one timeline, over
which all windows are computed as running aggregates, so each record is shuffled only once.

The events of a skewed entity are pre-aggregated at three scales: microsecond, second and day. Each
side of a window is split into at most five sub-ranges: whole days in the middle, whole seconds
within the two boundary days, and microseconds within the two boundary seconds. Each sub-range is a
closed range over a sequence whose length is bounded by the time scale, regardless of event volume.
The partial aggregates are then merged per window. Sketches and per-day aggregates use this path for
all entities.
"""

from collections.abc import Iterable, Mapping, Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.dates import floor_divide, to_epoch_micros
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import quote_identifiers, column
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.periods import (
    Period,
    PeriodPartials,
    SummarySpec,
    aggregate_over_timeline,
    get_period_windows,
    aggregate_closed_range,
)
from rowgraft.operators.range_tree import join_covering_nodes, build_range_tree
from rowgraft.operators.timeline import TIME_POINT, Timeline
from rowgraft.operators.windows import UNBOUNDED, FIRST, LAST, DistinctWindows

# Conversion factors between consecutive scales: microseconds per second and seconds per day.
_SCALE_FACTORS = (1_000_000, 86_400)
# Sentinel scale for non-skewed entities, whose timestamps all belong to a single unit.
_UNSPLIT_SCALE = -1

# An entity with more events than this is treated as skewed.
EVENTS_PER_SEQUENCE = 4096

_SCALE = "_scale"
_UNIT = "_unit"
_DAY = "_day"
_PARTS = "_parts"
_EVENTS = "_events"


def scaled_parts(
    events: DataFrame,
    entity: Sequence[str],
    moment: Column,
    kind: str,
    periods: Iterable[Period],
) -> DataFrame:
    """Compute partial aggregates per entity, scale and time step, as a range tree if required."""
    epoch_micros = to_epoch_micros(moment, kind)
    partials = PeriodPartials(periods)
    valid_events = events.filter(has_key(events, entity) & moment.isNotNull())
    if _needs_range_split(partials):
        leaves = _aggregate_at_all_scales(valid_events, entity, epoch_micros, partials)
        return (
            build_range_tree(leaves, [*entity, _SCALE, _UNIT], partials)
            if partials.need_tree
            else leaves
        )

    counts = valid_events.groupBy(quote_identifiers(entity)).agg(
        F.count("*").alias(_EVENTS)
    )
    skewed_keys = materialize(
        counts.filter(F.col(_EVENTS) > EVENTS_PER_SEQUENCE).drop(_EVENTS)
    )
    if skewed_keys.isEmpty():
        return _unsplit_partials(valid_events, entity, epoch_micros, partials)
    regular_df, skewed_df = (
        lookup_join(valid_events, skewed_keys, entity, how)
        for how in ("left_anti", "left_semi")
    )
    scaled_df = _aggregate_at_all_scales(skewed_df, entity, epoch_micros, partials)
    return scaled_df.unionByName(
        _unsplit_partials(regular_df, entity, epoch_micros, partials)
    )


def attach_exact_periods(
    dataset: DataFrame,
    partials_df: DataFrame,
    entity: Sequence[str],
    periods: Mapping[str, Period],
    kind: str,
    requests: DataFrame,
) -> DataFrame:
    """Add a struct column for each period, null where no event qualifies.

    ``partials_df`` is the output of :func:`scaled_parts` for the same periods. A window that must
    be split into sub-ranges is computed once for all records with the same entity and anchors.
    """
    partials = PeriodPartials(periods.values())
    if _needs_range_split(partials):
        windows = DistinctWindows(requests, entity, get_period_windows(periods), kind)
        merged_df = _merge_range_partials(windows, partials_df, entity, partials)
        return windows.attach(dataset, merged_df, partials.results(periods))

    unsplit_df = partials_df.filter(F.col(_SCALE) == _UNSPLIT_SCALE).drop(_SCALE, _UNIT)
    timeline = Timeline(dataset, unsplit_df, entity, requests, counted=True)
    aggregated_df = aggregate_over_timeline(timeline, partials, periods, kind)
    scaled_df = partials_df.filter(F.col(_SCALE) != _UNSPLIT_SCALE)
    skewed_keys = materialize(scaled_df.select(quote_identifiers(entity)).distinct())
    if skewed_keys.isEmpty():
        return aggregated_df

    # Records of skewed entities matched no events on the timeline, so their results are still null.
    split_periods = {
        f"_pieced_{index}": period for index, period in enumerate(periods.values())
    }
    skewed_requests = lookup_join(requests, skewed_keys, entity, "left_semi")
    windows = DistinctWindows(
        skewed_requests, entity, get_period_windows(split_periods), kind
    )
    merged_df = _merge_range_partials(windows, scaled_df, entity, partials)
    combined_df = windows.attach(
        aggregated_df, merged_df, partials.results(split_periods), requests
    )
    coalesced = {
        name: F.coalesce(column(name), split_name)
        for name, split_name in zip(periods, split_periods)
    }
    return combined_df.withColumns(coalesced).drop(*split_periods)


def _needs_range_split(partials: PeriodPartials) -> bool:
    """Return whether any partial is unsuitable for a running aggregate over timestamps."""
    return any(
        partial.merge.bulky or partial.goes_by_day for partial in partials.all.values()
    )


def _unsplit_partials(
    events: DataFrame,
    entity: Sequence[str],
    epoch_micros: Column,
    partials: PeriodPartials,
) -> DataFrame:
    partials_df = events.groupBy(
        *quote_identifiers(entity), epoch_micros.alias(TIME_POINT)
    ).agg(*partials.partials())
    return partials_df.withColumns({_SCALE: F.lit(_UNSPLIT_SCALE), _UNIT: F.lit(0)})


def _aggregate_at_all_scales(
    events: DataFrame,
    entity: Sequence[str],
    epoch_micros: Column,
    partials: PeriodPartials,
) -> DataFrame:
    positions = [
        floor_divide(epoch_micros, prod(_SCALE_FACTORS[:scale]))
        for scale in range(len(_SCALE_FACTORS) + 1)
    ]
    time_steps = (
        F.struct(
            F.lit(scale).alias(_SCALE),
            unit.alias(_UNIT),
            positions[scale].alias(TIME_POINT),
        )
        for scale, unit in enumerate([*positions[1:], F.lit(0)])
    )
    exploded_df = events.select("*", F.inline(F.array(*time_steps)))
    return exploded_df.groupBy(
        *quote_identifiers(entity), _SCALE, _UNIT, TIME_POINT
    ).agg(*partials.partials())


def _merge_range_partials(
    windows: DistinctWindows,
    partials_df: DataFrame,
    entity: Sequence[str],
    partials: PeriodPartials,
) -> DataFrame:
    """Merge the partial aggregates from all scales for each window that contains events."""
    subranges = _split_ranges(windows.sides, windows.keys)
    sequence_keys = [*entity, _SCALE, _UNIT]
    if partials.need_tree:
        matched_df = join_covering_nodes(
            subranges, partials_df, sequence_keys, windows.keys
        )
    else:
        timeline = Timeline(subranges, partials_df, sequence_keys, subranges)
        partials_spec = SummarySpec(
            _PARTS, partials.all, lambda merged: F.struct(*_named(merged))
        )
        range_aggs = aggregate_closed_range(
            timeline, timeline.rows, F.col(FIRST), F.col(LAST), partials_spec
        )
        range_partials = timeline.records(range_aggs, F.col(_PARTS)).select(
            *windows.keys, _DAY, f"{_PARTS}.*"
        )
        matched_df = range_partials.filter(partials.has_events()).repartition(
            *windows.keys
        )

    daily_exprs = {
        name: F.when(F.isnull(_DAY), column(name)).otherwise(
            partial.of_one_day(column(name))
        )
        for name, partial in partials.all.items()
    }
    daily_df = (
        matched_df.groupBy(*windows.keys, _DAY)
        .agg(*partials.merged())
        .withColumns(daily_exprs)
    )
    return daily_df.groupBy(windows.keys).agg(*partials.merged())


def _split_ranges(ranges: DataFrame, kept: Sequence[str]) -> DataFrame:
    """Split microsecond ranges into sub-ranges that each fall within one unit of a scale."""

    def build_subrange(
        scale: int, unit: Column, first: Column, last: Column, day: Column
    ) -> Column:
        fields = {
            _SCALE: F.lit(scale),
            _UNIT: unit,
            FIRST: first,
            LAST: last,
            _DAY: day,
        }
        return F.struct(*_named(fields))

    start, end = F.col(FIRST), F.col(LAST)
    first_day, last_day = (
        floor_divide(bound, prod(_SCALE_FACTORS)) for bound in (start, end)
    )
    first, last, subranges = start, end, []
    for scale, factor in enumerate(_SCALE_FACTORS):
        left, right = (
            floor_divide(bound, prod(_SCALE_FACTORS[: scale + 1]))
            for bound in (start, end)
        )
        left_end = F.when(start > -UNBOUNDED, F.least(last, (left + 1) * factor - 1))
        right_start = F.when((end < UNBOUNDED) & (left < right), right * factor)
        subranges.append(build_subrange(scale, left, first, left_end, first_day))
        subranges.append(build_subrange(scale, right, right_start, last, last_day))
        first, last = left + 1, right - 1
    subranges.append(
        build_subrange(len(_SCALE_FACTORS), F.lit(0), first, last, F.lit(None))
    )
    return (
        ranges.filter(start <= end)
        .select(*kept, F.inline(F.array(*subranges)))
        .filter(start <= end)
    )


def _named(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]
