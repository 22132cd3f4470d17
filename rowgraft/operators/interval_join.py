"""Skew-aware interval join between ranges and the events they contain, with bounded task sizes.

A non-skewed entity's ranges and events are joined in a single task. A skewed entity's timeline is
split into buckets as wide as its mean range. A range then overlaps three buckets on average and is
joined only with their events. A bucket that is still too large, such as one day with a third of all
events, is salted into tiles, each of which joins a subset of its ranges with a subset of its
events. Every pair is produced exactly once.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.names import quote_identifiers, column
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join, prefilter_by_keys
from rowgraft.operators.sizes import num_partitions_for_rows
from rowgraft.operators.skew import repartition_by_keys
from rowgraft.operators.timeline import TIME_POINT
from rowgraft.operators.windows import FIRST, LAST
from rowgraft.session import get_shuffle_partitions

_SERIAL = "_serial"
_BUCKET = "_bucket"
_RANGE_PART = "_range_part"
_EVENT_PART = "_event_part"
_EARLIEST = "_earliest"
_LATEST = "_latest"
_WIDTH = "_width"
_RANGE_PARTS = "_range_parts"
_EVENT_PARTS = "_event_parts"
_RANGES = "_ranges"
_EVENTS = "_events"
_COPY = "_copy"


class TileSize(NamedTuple):
    """Approximate limits on the ranges and events of one entity that are joined in one task."""

    ranges: int = 256
    events: int = 4096


def interval_join(
    requests: DataFrame,
    events: DataFrame,
    entity: Sequence[str],
    tile_size: TileSize = TileSize(),
    transform_pairs: Callable[
        [DataFrame, bool], DataFrame
    ] = lambda pairs, by_entity: pairs,
    build_ranges: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> DataFrame:
    """Join each distinct range to its entity's events where ``FIRST <= TIME_POINT <= LAST``.

    ``requests`` must be cheap to re-read. Its rows are the ranges, unless ``build_ranges`` derives
    ranges from each row; for non-skewed entities this happens after the shuffle. The joined pairs
    are spread over all tasks and are not shuffled again, so partial aggregation runs in the tasks
    that produce them.

    ``transform_pairs`` is applied separately to the pairs of non-skewed and skewed entities, and
    the results are unioned. Its second argument is ``True`` for non-skewed pairs. These are
    partitioned by entity, with at most ``tile_size.events`` events each, so they can be grouped and
    sorted within an entity without a shuffle.
    """
    ranges = build_ranges(requests)
    filtered_events = prefilter_by_keys(
        events, ranges.select(quote_identifiers(entity)).distinct(), entity
    )
    # A materialized row ID spreads even identical events over tiles and is stable on task retry.
    events_with_id = materialize(
        filtered_events.withColumn(_SERIAL, F.monotonically_increasing_id())
    )
    sizes = materialize(_sizes(ranges, events_with_id, entity))
    skewed_keys = _crowded(sizes, tile_size).drop(_RANGE_PARTS, _EVENT_PARTS)
    num_tasks = _estimate_join_tasks(sizes.filter(~_exceeds_tile_size(tile_size)))

    def filter_pairs(joined: DataFrame) -> DataFrame:
        in_range_df = joined.filter(
            F.col(TIME_POINT).between(F.col(FIRST), F.col(LAST))
        )
        return in_range_df.select(
            quote_identifiers(dict.fromkeys([*ranges.columns, *events.columns]))
        )

    if skewed_keys.isEmpty():
        return transform_pairs(
            filter_pairs(
                _join_by_entity(
                    requests, events_with_id, entity, num_tasks, build_ranges
                )
            ),
            True,
        )
    regular_dfs = [
        lookup_join(df, skewed_keys, entity, "left_anti")
        for df in (requests, events_with_id)
    ]
    skewed_dfs = [
        lookup_join(df, skewed_keys, entity, "left_semi")
        for df in (ranges, events_with_id)
    ]
    regular_result = transform_pairs(
        filter_pairs(_join_by_entity(*regular_dfs, entity, num_tasks, build_ranges)),
        True,
    )
    return regular_result.unionByName(
        transform_pairs(
            filter_pairs(_join_by_tile(*skewed_dfs, entity, skewed_keys, tile_size)),
            False,
        )
    )


def _join_by_entity(
    requests: DataFrame,
    events: DataFrame,
    entity: Sequence[str],
    num_tasks: int,
    build_ranges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    left, right = (
        df.repartition(num_tasks, *map(column, entity)) for df in (requests, events)
    )
    ranges = build_ranges(left)
    # The join sorts the ranges anyway, so deduplicate with a window to avoid a hash table.
    dedup_window = Window.partitionBy(
        quote_identifiers(dict.fromkeys([*entity, *ranges.columns]))
    ).orderBy(FIRST)
    distinct_ranges = ranges.withColumn(
        _COPY, F.row_number().over(dedup_window)
    ).filter(F.col(_COPY) == 1)
    # Force a sort-merge join. If the ranges were broadcast, Spark would not know that the output
    # is partitioned by entity.
    return distinct_ranges.hint("merge").join(right, list(entity))


def _join_by_tile(
    ranges: DataFrame,
    events: DataFrame,
    entity: Sequence[str],
    skewed_keys: DataFrame,
    tile_size: TileSize,
) -> DataFrame:
    left, right = _assign_buckets(
        materialize(ranges.distinct()), materialize(events), entity, skewed_keys
    )
    left, right = _in_tiles(left, right, [*entity, _BUCKET], tile_size)
    join_keys = [*entity, _BUCKET, _RANGE_PART, _EVENT_PART]
    return repartition_by_keys(left, join_keys).join(
        repartition_by_keys(right, join_keys), join_keys
    )


def _sizes(ranges: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the range count, event count, and earliest and latest event time for each key."""
    key_cols = quote_identifiers(keys)
    combined_df = events.select(*key_cols, TIME_POINT).unionByName(
        ranges.select(key_cols), allowMissingColumns=True
    )
    return combined_df.groupBy(key_cols).agg(
        F.count_if(F.isnull(TIME_POINT)).alias(_RANGES),
        F.count(TIME_POINT).alias(_EVENTS),
        F.min(TIME_POINT).alias(_EARLIEST),
        F.max(TIME_POINT).alias(_LATEST),
    )


def _exceeds_tile_size(tile_size: TileSize) -> Column:
    """Flag keys that exceed the tile size on either side.

    This includes keys present on only one side, so that their rows are dropped before the join.
    """
    return (F.col(_RANGES) > tile_size.ranges) | (F.col(_EVENTS) > tile_size.events)


def _crowded(sizes: DataFrame, tile_size: TileSize) -> DataFrame:
    """Return the oversized keys, with the number of salts per side and the event time bounds."""
    num_salts = {
        _RANGE_PARTS: F.ceil(F.col(_RANGES) / tile_size.ranges),
        _EVENT_PARTS: F.ceil(F.col(_EVENTS) / tile_size.events),
    }
    return materialize(
        sizes.filter(_exceeds_tile_size(tile_size))
        .withColumns(num_salts)
        .drop(_RANGES, _EVENTS)
    )


def _estimate_join_tasks(sizes: DataFrame) -> int:
    """Estimate the tasks needed to sort both inputs and the worst-case output of the join."""
    spark = sizes.sparkSession
    num_ranges = F.col(_RANGES)
    num_events = F.col(_EVENTS)
    (num_rows,) = sizes.agg(
        F.sum(num_ranges + num_events + num_ranges * num_events)
    ).first()
    return max(
        get_shuffle_partitions(spark), num_partitions_for_rows(spark, num_rows or 0)
    )


def _assign_buckets(
    ranges: DataFrame, events: DataFrame, entity: Sequence[str], skewed_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each event to a time bucket, and replicate each range to every bucket it overlaps."""
    first = F.greatest(FIRST, _EARLIEST)
    last = F.least(LAST, _LATEST)
    ranges_with_bounds = lookup_join(
        ranges, skewed_keys.dropna(subset=_EARLIEST), entity, "inner"
    )
    by_entity = ranges_with_bounds.filter(first <= last).groupBy(
        *quote_identifiers(entity), _EARLIEST, _LATEST
    )
    widths = materialize(by_entity.agg(F.ceil(F.avg(last - first + 1)).alias(_WIDTH)))

    def to_bucket(time_point: Column) -> Column:
        index = F.call_function("div", time_point - F.col(_EARLIEST), F.col(_WIDTH))
        return F.coalesce(index, F.lit(0))

    range_buckets = F.explode(F.sequence(to_bucket(first), to_bucket(last))).alias(
        _BUCKET
    )
    ranges_with_width = lookup_join(ranges, widths, entity).filter(first <= last)
    events_with_width = lookup_join(events, widths, entity)
    return (
        ranges_with_width.select(*quote_identifiers(ranges.columns), range_buckets),
        events_with_width.select(
            *quote_identifiers(events.columns),
            to_bucket(F.col(TIME_POINT)).alias(_BUCKET)
        ),
    )


def _in_tiles(
    ranges: DataFrame, events: DataFrame, keys: Sequence[str], tile_size: TileSize
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides: hash each row to one salt, and replicate it for each of the other side's."""
    salt_counts = _crowded(_sizes(ranges, events, keys), tile_size).drop(
        _EARLIEST, _LATEST
    )
    count_cols = {_RANGE_PART: _RANGE_PARTS, _EVENT_PART: _EVENT_PARTS}
    num_salts = {
        salt_col: F.coalesce(count_col, F.lit(1))
        for salt_col, count_col in count_cols.items()
    }

    def add_salts(
        df: DataFrame, hash_cols: Sequence[str], salt_col: str, other_salt_col: str
    ) -> DataFrame:
        joined = lookup_join(df, salt_counts, keys).filter(
            num_salts[other_salt_col] > 0
        )
        salted_df = joined.withColumn(
            salt_col, F.pmod(F.xxhash64(*map(column, hash_cols)), num_salts[salt_col])
        )
        return salted_df.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), num_salts[other_salt_col] - 1)),
        ).drop(*count_cols.values())

    return (
        add_salts(ranges, ranges.columns, _RANGE_PART, _EVENT_PART),
        add_salts(events, [_SERIAL], _EVENT_PART, _RANGE_PART),
    )
