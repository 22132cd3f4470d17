"""Bucketed storage for a large table with many rows per key, written once and queried per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.io.keyed_tables import KeyedTable, cast_request_keys
from rowgraft.io.scratch import materialize, materialize_for_session, scratch_scope
from rowgraft.operators.joins import read_requested_rows
from rowgraft.operators.skew import HotKeys

_HOT_KEY_FLAG = "_hot_key"


class SkewAwareBuckets:
    """Rows bucketed by ``keys``, with hot keys stored separately.

    A join reads each bucket in a single task, which a hot key would overload. Rows with hot keys
    are therefore stored in unbucketed files that Spark splits by size. They are selected with a
    filter, without a shuffle, and are not read at all for a batch that requests no hot key.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys, self._crowded = keys, None
        with scratch_scope():
            rows = materialize(rows)
            if hot_keys := HotKeys(rows, rows, keys, rows):
                self._mark = hot_keys.mark().alias(_HOT_KEY_FLAG)
                hot_rows = rows.select("*", self._mark).filter(
                    F.isnotnull(_HOT_KEY_FLAG)
                )
                self._crowded = materialize_for_session(
                    hot_rows.sortWithinPartitions(_HOT_KEY_FLAG)
                )
                rows = rows.filter(F.isnull(hot_keys.mark()))
            self._ordinary = KeyedTable.for_session(rows, keys)

    def requested(self, requests: DataFrame) -> DataFrame:
        """Return the rows for the requested keys. Duplicate requests do not duplicate rows."""
        rows = read_requested_rows(self._ordinary, requests)
        if self._crowded is None:
            return rows
        markers = cast_request_keys(requests, self._ordinary.schema, self._keys).select(
            self._mark
        )
        # Safe to collect: this is a subset of the hot-key markers the driver already holds.
        if requested_markers := [
            marker for (marker,) in markers.dropna().distinct().collect()
        ]:
            return rows.unionByName(
                self._crowded.filter(F.col(_HOT_KEY_FLAG).isin(requested_markers)).drop(
                    _HOT_KEY_FLAG
                )
            )
        return rows
