"""Deduplicate time windows so that each is computed once, however many records share it.

Times are represented as integer epoch offsets: days for dates and microseconds for timestamps. A
window is then one closed interval, or two in ``outside`` mode.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.dates import to_epoch_micros
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import quote_identifiers, column
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.time_window import ANCHOR_ROLES, TimeWindow

# Sentinel for the open end of a window, larger than any epoch offset.
UNBOUNDED = 1 << 62

FIRST, LAST = "_first", "_last"
# Identifies a window within an entity: a struct of the window's ``name`` and its ``anchor`` values.
WINDOW = "_window"
_ANCHORS = "_anchors"


def to_epoch_offset(time_col: Column, kind: str) -> Column:
    """Convert to epoch days if the SQL type ``kind`` is ``date``, otherwise to epoch microseconds."""
    if kind == "date":
        return F.unix_date(time_col.cast(kind)).cast("long")
    return to_epoch_micros(time_col, kind)


def build_anchor_struct(window: TimeWindow, kind: str) -> Column:
    """Build a struct of each role's anchor cast to the SQL type ``kind``, null for unused roles."""
    anchor_names = {role: getattr(window, role) for role in ANCHOR_ROLES}
    anchor_values = {
        role: column(name) if name else F.lit(None)
        for role, name in anchor_names.items()
    }
    return F.struct(
        *(value.cast(kind).alias(role) for role, value in anchor_values.items())
    )


class DistinctWindows:
    """The distinct windows produced by applying named time windows to ``requests``.

    ``sides`` holds each window's ``keys`` and the ``FIRST`` and ``LAST`` offset of each of its
    intervals. Empty windows, such as those with a null anchor, are excluded. ``asked`` holds only
    the distinct entities and anchors, which makes it many times cheaper to shuffle;
    :meth:`ranges_of` derives the intervals from it.
    """

    def __init__(
        self,
        requests: DataFrame,
        entity: Sequence[str],
        windows: Mapping[str, TimeWindow],
        kind: str,
    ):
        self.keys = [*quote_identifiers(entity), WINDOW]
        self._requests = requests
        self._entity = entity
        self._names = list(windows)
        self._identities = {
            name: F.struct(
                F.lit(name).alias("name"),
                build_anchor_struct(window, kind).alias("anchor"),
            )
            for name, window in windows.items()
        }
        anchors = dict.fromkeys(
            name for window in windows.values() for name in window.anchors
        )
        if len(windows) == 1:
            (self._of_record,) = self._identities.values()
        else:
            self._of_record = F.struct(
                F.lit(True).alias(_ANCHORS), *map(column, anchors)
            )
        self._ranges = [
            (self._identities[name].alias(WINDOW), start.alias(FIRST), end.alias(LAST))
            for name, window in windows.items()
            for start, end in _window_intervals(window, kind)
        ]
        # Distinct anchor values of another type, such as strings, may be equal after casting.
        anchor_types = {
            dtype for _, dtype in requests.select(quote_identifiers(anchors)).dtypes
        }
        self._may_repeat = len(windows) > 1 or bool(anchor_types - {kind})
        has_interval = reduce(
            operator.or_, (start <= end for _, start, end in self._ranges)
        )
        valid_requests = requests.filter(has_key(requests, entity) & has_interval)
        anchors_df = valid_requests.select(
            quote_identifiers(dict.fromkeys([*entity, *anchors]))
        )
        self.asked = materialize(anchors_df.distinct())

    def ranges_of(self, anchors_df: DataFrame) -> DataFrame:
        """Expand rows of ``asked`` into intervals, without deduplicating windows that rows share."""
        intervals = F.array(*(F.struct(*fields) for fields in self._ranges))
        intervals_df = anchors_df.select(
            *quote_identifiers(self._entity), F.inline(intervals)
        )
        return intervals_df.filter(F.col(FIRST) <= F.col(LAST))

    @cached_property
    def sides(self) -> DataFrame:
        """The deduplicated intervals of all windows."""
        intervals_df = self.ranges_of(self.asked)
        return (
            materialize(intervals_df.distinct()) if self._may_repeat else intervals_df
        )

    def attach(
        self,
        dataset: DataFrame,
        window_df: DataFrame,
        results: Mapping[str, Column],
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Join the named per-window ``results`` to each record, with null for unmatched windows.

        ``window_df`` has at most one row per window. Only ``results`` are added, not its columns.
        Pass the full dataset's ``requests`` if the windows were built from only a subset of it.
        """
        window_name = F.col(WINDOW)["name"]
        result_columns = (
            F.when(window_name == name, results[name]).alias(name)
            for name in self._names
        )
        results_df = materialize(window_df.select(*self.keys, *result_columns))
        join_keys = [*self._entity, _ANCHORS]
        if len(self._names) == 1:
            results_df = results_df.withColumnRenamed(WINDOW, _ANCHORS)
        else:
            # Combine each record's window results first, so the dataset is shuffled only once.
            window_id = F.explode(F.array(*self._identities.values())).alias(WINDOW)
            anchors = self._of_record.alias(_ANCHORS)
            requested_windows = self.asked.select(
                *quote_identifiers(self._entity), anchors, window_id
            )
            matched_df = lookup_join(
                requested_windows, results_df, [*self._entity, WINDOW], "inner"
            )
            aggregations = (
                F.any_value(column(name), True).alias(name) for name in self._names
            )
            results_df = matched_df.groupBy(quote_identifiers(join_keys)).agg(
                *aggregations
            )
        requests = self._requests if requests is None else requests
        requests = requests.withColumn(_ANCHORS, self._of_record)
        keyed_df = dataset.withColumn(_ANCHORS, self._of_record)
        return lookup_join(keyed_df, results_df, join_keys, requests=requests).drop(
            _ANCHORS
        )


def _window_intervals(window: TimeWindow, kind: str) -> list[tuple[Column, Column]]:
    """Return the inclusive start and end of each interval. Null anchors give null bounds."""
    min_offset = F.lit(-UNBOUNDED)
    max_offset = F.lit(UNBOUNDED)
    start, end = (
        (
            None
            if bound is None
            else F.when(window.is_anchored(), to_epoch_offset(bound, kind))
        )
        for bound in (window.opens(kind), window.closes(kind))
    )
    match window.mode:
        case "before":
            return [(min_offset, end - 1)]
        case "after":
            return [(start + 1, max_offset)]
        case "between":
            return [(start, end)]
        case "outside":
            # A reversed period gives overlapping intervals; clamp the second to avoid double counting.
            return [(min_offset, end - 1), (F.greatest(start + 1, end), max_offset)]
    return [(min_offset, max_offset)]
