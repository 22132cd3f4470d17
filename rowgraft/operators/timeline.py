"""Union records and daily events into one time-ordered window partition per entity.

Joining records to events costs O(records * events) per entity. Sorting their union and filling
values with window functions processes only records + events rows, and shuffles the dataset once.

Window partitions stay bounded as the data grows. Events are either pre-aggregated by day, so the
calendar limits their number, or arrive in groups known to be small. An entity with very many
records is split across several partitions by salting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowgraft.functions.names import quote_identifiers, column
from rowgraft.operators.joins import prefilter_by_keys
from rowgraft.operators.sizes import has_few_rows, num_partitions_for_rows
from rowgraft.operators.skew import (
    repartition_by_keys,
    record_count_expr,
    salt_hot_keys,
)

# Event time column, used to order events within a window partition.
TIME_POINT = "_moment"
IS_RECORD = "_is_record"


class Timeline:
    """The union of records and events, exposed as ``rows``, with nulls in the other side's columns.

    If ``counted`` is true, the partition count scales with the row count so that sorts avoid spilling.
    """

    def __init__(
        self,
        records: DataFrame,
        events: DataFrame,
        entity: Sequence[str],
        requests: DataFrame,
        *,
        counted: bool = False,
    ):
        self._record_columns = quote_identifiers(records.columns)
        events = prefilter_by_keys(events, requests, entity)
        records, events, keys = salt_hot_keys(records, events, entity, requests)
        # The union widens keys to a common type, so use copies to preserve the records' own types.
        mismatched_keys = [
            key for key in keys if dict(records.dtypes)[key] != dict(events.dtypes)[key]
        ]
        key_aliases = {key: f"_common_{key}" for key in mismatched_keys}
        records = records.withColumns(
            {alias: column(key) for key, alias in key_aliases.items()}
        )
        events = events.withColumnsRenamed(key_aliases)
        self.rows = records.withColumn(IS_RECORD, F.lit(True)).unionByName(
            events.withColumn(IS_RECORD, F.lit(False)), allowMissingColumns=True
        )
        partition_keys = [key_aliases.get(key, key) for key in keys]
        is_large = not has_few_rows(requests.select(quote_identifiers(entity)))
        if is_large and counted:
            (num_records,) = requests.agg(F.sum(record_count_expr(requests))).first()
            num_partitions = num_partitions_for_rows(
                records.sparkSession, (num_records or 0) + events.count()
            )
            self.rows = self.rows.repartition(
                num_partitions, *map(column, partition_keys)
            )
        elif is_large:
            self.rows = repartition_by_keys(self.rows, partition_keys)
        self._sequence = quote_identifiers(partition_keys)

    @staticmethod
    def position(bound: Column) -> Column:
        """Return a row's sort key: ``bound`` for a record, and the event time for an event."""
        return F.when(F.col(IS_RECORD), bound).otherwise(F.col(TIME_POINT))

    def whole(self) -> WindowSpec:
        """Return a window spec covering all events of the record's entity."""
        return Window.partitionBy(*self._sequence)

    def beside(
        self,
        bound: Column,
        *,
        later: bool,
        inclusive: bool,
        within: Sequence[Column] = (),
    ) -> WindowSpec:
        """Return a window spec covering the events before a record's ``bound``, or after if ``later``.

        ``within`` adds partition columns. A record with a null bound sorts first, so its frame
        contains no events.
        """
        sort_key = self.position(bound)
        is_record = F.col(IS_RECORD)
        return (
            Window.partitionBy(*self._sequence, *within)
            .orderBy(
                sort_key.desc_nulls_first() if later else sort_key.asc_nulls_first(),
                is_record.asc() if inclusive else is_record.desc(),
            )
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def records(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Filter ``df`` to record rows and select their original columns plus ``extra_columns``."""
        return df.filter(F.col(IS_RECORD)).select(*self._record_columns, *extra_columns)
