"""Mergeable aggregates, computed as partial results and then combined.

Period sources compute partial aggregates per day and merge them over a period. Running summaries
compute them per batch and merge across batches. Neither needs to rescan the raw rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import column

# KLL quantile sketches are exact up to this many values; above it, the rank error is about 0.15%.
QUANTILE_SKETCH_SIZE = 2048
# HLL distinct counts are nearly exact up to about 1,000 values; above that, the error is ~0.8%.
DISTINCT_SKETCH_BITS = 14

# Applies a window frame to an aggregate, or returns the aggregate unchanged.
WindowWrapper = Callable[[Column], Column]


class MergeOp(NamedTuple):
    """Functions that merge partial results: ``down`` aggregates rows, ``across`` two columns.

    If ``down`` uses several Spark aggregates, ``framed`` is the variant that windows each of them.
    ``bulky`` marks results that can be large, such as sketches, so copying should be minimized.
    """

    down: Callable[[Column], Column]
    across: Callable[[Column, Column], Column]
    framed: Callable[[Column, WindowWrapper], Column] | None = None
    bulky: bool = False

    def over(self, partials: Column, window: WindowSpec) -> Column:
        """Merge the partial results over a window frame."""
        if self.framed is None:
            return self.down(partials).over(window)
        return self.framed(partials, lambda aggregate: aggregate.over(window))


SUM = MergeOp(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MIN = MergeOp(F.min, F.least)
MAX = MergeOp(F.max, F.greatest)


class Part(NamedTuple):
    """A partial Spark aggregate over a subset of rows, and the operation that merges its results.

    If a day has several partial results, ``of_one_day`` is applied to their merged value.
    """

    partial: Column
    merge: MergeOp
    of_one_day: Callable[[Column], Column] = lambda merged: merged

    @property
    def goes_by_day(self) -> bool:
        """Whether partial results must be merged within each day before merging across days."""
        return self.of_one_day is not self._field_defaults["of_one_day"]


@dataclass(frozen=True, eq=False)
class Aggregate:
    """Mergeable partial aggregates, and a function that computes the final value from them."""

    parts: Sequence[Part]
    finish: Callable[..., Column] = lambda merged: merged


def count(value: Column | str = "*") -> Aggregate:
    """Count rows, or the non-null values of a column."""
    return Aggregate([Part(F.count(value), SUM)])


def count_if(condition: Column | str) -> Aggregate:
    """Count the rows that satisfy a condition."""
    return Aggregate([Part(F.count_if(condition), SUM)])


def active_days() -> Aggregate:
    """Count distinct days with an event, for period sources. Zoned timestamps use UTC days."""
    return Aggregate(
        [Part(F.max(F.lit(1)), SUM, lambda pieces: F.least(pieces, F.lit(1)))]
    )


def total(value: Column | str) -> Aggregate:
    """Sum the non-null values."""
    return Aggregate([Part(F.sum(value), SUM)])


def minimum(value: Column | str) -> Aggregate:
    """Compute the minimum of the non-null values."""
    return Aggregate([Part(F.min(value), MIN)])


def maximum(value: Column | str) -> Aggregate:
    """Compute the maximum of the non-null values."""
    return Aggregate([Part(F.max(value), MAX)])


def mean(value: Column | str) -> Aggregate:
    """Compute the mean of the non-null values, weighting every row equally."""
    return Aggregate([Part(F.sum(value), SUM), Part(F.count(value), SUM)], F.try_divide)


def standard_deviation(value: Column | str) -> Aggregate:
    """Compute the sample standard deviation of non-null values, or null for fewer than two."""
    number = _as_column(value).cast("double")
    partial_moments = _moments_struct(
        F.count(number), F.avg(number), F.var_pop(number) * F.count(number)
    )
    return Aggregate(
        [
            Part(
                partial_moments,
                MergeOp(_aggregate_moments, _combine_moments, _aggregate_moments),
            )
        ],
        lambda moments: F.when(
            moments.size > 1, F.sqrt(moments.squares / (moments.size - 1))
        ),
    )


def quantiles(value: Column | str, *shares: Column | float) -> Aggregate:
    """Estimate an array of quantiles from one KLL sketch, or null without any non-null values."""
    sketch_size = QUANTILE_SKETCH_SIZE
    merge = MergeOp(
        partial(F.kll_merge_agg_double, k=sketch_size),
        F.kll_sketch_merge_double,
        bulky=True,
    )

    def extract_quantiles(sketch: Column) -> Column:
        ranks = F.array(*map(F.lit, shares)).cast("array<double>")
        estimates = F.kll_sketch_get_quantile_double(sketch, ranks)
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, estimates)

    sketch = F.kll_sketch_agg_double(_as_column(value).cast("double"), sketch_size)
    return Aggregate([Part(sketch, merge)], extract_quantiles)


def distinct_count(value: Column | str) -> Aggregate:
    """Estimate the number of distinct non-null values with a HyperLogLog sketch."""
    hashed = F.when(_as_column(value).isNotNull(), F.xxhash64(value))

    # A union of zero sketches yields a lower-precision sketch, whose error would propagate.
    def null_if_empty(sketch: Column) -> Column:
        return F.when(F.hll_sketch_estimate(sketch) > 0, sketch)

    def union_sketches(left: Column, right: Column) -> Column:
        return F.coalesce(
            F.hll_union(null_if_empty(left), null_if_empty(right)),
            null_if_empty(left),
            right,
        )

    merge = MergeOp(
        lambda sketches: F.hll_union_agg(null_if_empty(sketches)),
        union_sketches,
        bulky=True,
    )
    sketch = F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
    return Aggregate([Part(sketch, merge)], F.hll_sketch_estimate)


def weighted_sum_of_squares(
    value: Column, weight: Column, framed: WindowWrapper = lambda agg: agg
) -> Column:
    """Return a Spark aggregate for the weighted sum of squared deviations from the weighted mean.

    Uses covariances, which Spark updates in a numerically stable way. Summing raw squares would
    cause catastrophic cancellation.
    """
    weighted_mean = F.try_divide(framed(F.sum(weight * value)), framed(F.sum(weight)))
    dispersion = framed(F.covar_pop(weight * value, value))
    dispersion -= weighted_mean * framed(F.covar_pop(weight, value))
    return F.greatest(framed(F.count(value)) * dispersion, F.lit(0.0))


def require_mergeable(aggregates: Mapping[str, object]) -> None:
    """Raise an error naming each entry that is not an :class:`Aggregate`, e.g. a plain Column."""
    if non_mergeable := {
        name: agg for name, agg in aggregates.items() if not isinstance(agg, Aggregate)
    }:
        raise ConfigurationError(
            f"These cannot be merged from pieces: {non_mergeable}. See {__name__}, or use a WindowSource"
        )


class PartialAggregateColumns:
    """The intermediate columns that hold partial aggregates until they are finalized.

    A single-part aggregate uses its own name. Multiple parts are named ``<name>_part_1`` and so on.
    """

    def __init__(self, aggregates: Mapping[str, Aggregate]):
        require_mergeable(aggregates)
        self._columns: dict[Aggregate, dict[str, Part]] = {}
        for name, aggregate in aggregates.items():
            self._columns[aggregate] = {
                (
                    name if len(aggregate.parts) == 1 else f"{name}_part_{part_number}"
                ): part
                for part_number, part in enumerate(aggregate.parts, start=1)
            }

    @property
    def all(self) -> dict[str, Part]:
        """The parts of all aggregates, keyed by column name."""
        return self.of(*self._columns)

    def of(self, *aggregates: Aggregate) -> dict[str, Part]:
        """Return the parts of the given aggregates, keyed by column name."""
        return {
            name: part
            for agg in aggregates
            for name, part in self._columns[agg].items()
        }

    def partials(self) -> list[Column]:
        """Return Spark aggregates that compute the partial results from raw rows."""
        return [part.partial.alias(name) for name, part in self.all.items()]

    def merged(self) -> list[Column]:
        """Return Spark aggregates that merge several rows of partial results into one."""
        return [
            part.merge.down(column(name)).alias(name) for name, part in self.all.items()
        ]

    def finish(
        self, aggregate: Aggregate, merged: Mapping[str, Column] | None = None
    ) -> Column:
        """Compute an aggregate's final value from its columns, or from ``merged`` if given."""
        lookup = column if merged is None else merged.get
        return aggregate.finish(*map(lookup, self._columns[aggregate]))


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _moments_struct(size: Column, mean_value: Column, sum_squares: Column) -> Column:
    """Build a struct of the count, mean and sum of squared deviations from the mean."""
    sum_squares = F.coalesce(sum_squares, F.lit(0.0))
    return F.struct(
        size.alias("size"), mean_value.alias("centre"), sum_squares.alias("squares")
    )


def _aggregate_moments(
    pieces: Column, framed: WindowWrapper = lambda agg: agg
) -> Column:
    size = framed(F.sum(pieces.size))
    value_sum = framed(F.sum(pieces.size * pieces.centre))
    sum_squares = framed(F.sum(pieces.squares)) + weighted_sum_of_squares(
        pieces.centre, pieces.size, framed
    )
    return _moments_struct(size, F.try_divide(value_sum, size), sum_squares)


def _combine_moments(left: Column, right: Column) -> Column:
    size = left.size + right.size
    delta = right.centre - left.centre
    mean_shift = delta * F.try_divide(right.size, size)
    sum_squares = left.squares + right.squares + delta * mean_shift * left.size
    combined = _moments_struct(size, left.centre + mean_shift, sum_squares)
    return (
        F.when(left.centre.isNull(), right)
        .when(right.centre.isNull(), left)
        .otherwise(combined)
    )
