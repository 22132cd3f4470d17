"""Persisted summaries that are updated incrementally by each micro-batch.

The persisted table is the only state. There is no watermark, so late-arriving rows always count,
and the result does not depend on batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.functions.aggregates import (
    Aggregate,
    PartialAggregateColumns,
    count,
    mean,
)
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import Names, quote_identifiers, normalize_names, column
from rowgraft.functions.numbers import measure
from rowgraft.io.batches import UpsertTable
from rowgraft.io.location import PathLike
from rowgraft.operators.visits import VISIT_DATE, VISIT_ROW_COUNT
from rowgraft.plans.enrichment import Transform
from rowgraft.sources.keyed import TableSource
from rowgraft.streaming.job import StreamJob


class _Summary(ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        keys: Names,
        aggregates: Mapping[str, Aggregate],
    ):
        self.keys = normalize_names(keys)
        self._aggregates = aggregates
        self._parts = PartialAggregateColumns(aggregates)
        self._table = UpsertTable(spark, path, self._merge)

    def add(self, df: DataFrame, batch: int) -> None:
        """Upsert a batch into the summary, unless its batch ID has already been applied."""
        self._table.upsert(self._reduce(df), batch)

    def job(
        self, stream: DataFrame, prepare: Transform = lambda batch: batch
    ) -> StreamJob:
        """Build a streaming job that applies ``prepare`` to each batch and updates the summary."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.add(prepare(batch), batch_id)

        return StreamJob(stream, process_batch, self._table.location, self.read)

    def read(self) -> DataFrame:
        """Return the current summary, with one row per key."""
        agg_cols = [
            self._parts.finish(agg).alias(name)
            for name, agg in self._aggregates.items()
        ]
        df = self._table.read()
        return df.select(
            *quote_identifiers(df.drop(*self._parts.all).columns), *agg_cols
        )

    def source(self, name: str) -> TableSource:
        """Return the current summary as an enrichment source."""
        return TableSource(name, self.keys, self.read(), unique=True)

    @abstractmethod
    def _reduce(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates from raw rows, in the schema of the persisted table."""

    @abstractmethod
    def _merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""


class RunningSummary(_Summary):
    """Cumulative ``aggregates`` grouped by ``keys``. Null is a valid key value."""

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(quote_identifiers(self.keys)).agg(*self._parts.partials())

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(quote_identifiers(self.keys)).agg(
            *self._parts.merged()
        )


class LatestVisits(_Summary):
    """Each entity's latest visit: ``condition_date``, ``amt_measures`` and ``avg_<variable>``.

    Late-arriving rows for the latest date update its count and averages; older dates are ignored.
    Values of string variables are included only if they parse as plain numbers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        entity: Names,
        date: str,
        variables: Names,
    ):
        means = {
            f"avg_{name}": mean(column(name)) for name in normalize_names(variables)
        }
        super().__init__(spark, path, entity, {VISIT_ROW_COUNT: count(), **means})
        self._date = date
        self._variables = normalize_names(variables)

    def _reduce(self, df: DataFrame) -> DataFrame:
        valid_df = df.filter(has_key(df, [*self.keys, self._date]))
        valid_df = valid_df.withColumns(
            {name: measure(df, name) for name in self._variables}
        )
        by_date = valid_df.groupBy(
            *quote_identifiers(self.keys), column(self._date).alias(VISIT_DATE)
        )
        return by_date.agg(*self._parts.partials())

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        keys = quote_identifiers(self.keys)
        # Partial aggregation leaves few rows per entity and date, so both groupings share a shuffle.
        by_date = partials_df.repartition(*keys).groupBy(*keys, VISIT_DATE)
        visits_df = by_date.agg(
            F.struct(VISIT_DATE, *self._parts.merged()).alias("visit")
        )
        return (
            visits_df.groupBy(keys)
            .agg(F.max("visit").alias("visit"))
            .select(*keys, "visit.*")
        )
