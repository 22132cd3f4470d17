"""Exact statistics of the sorted values of a group, each written as an aggregate over their ranks.

:func:`rowgraft.operators.group_ranks.summarize` computes them for groups of any size. Null and NaN
are no values, and every statistic of a group without values is null.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import column


class TieGroup(NamedTuple):
    """The ``rows`` with one ``value``, of the ``total`` in their group. ``below`` have less."""

    value: Column
    rows: Column
    below: Column
    total: Column

    def ranked(self, first: Column, end: Column) -> Column:
        """How many of the rows have a rank from ``first`` up to ``end``; null if none has."""
        shared = F.least(self.below + self.rows, end) - F.greatest(self.below, first)
        return F.when((self.rows > 0) & (shared > 0), shared)


@dataclass(frozen=True, eq=False)
class OrderStatistic:
    """A statistic of the column ``of``, as an ``aggregate`` over the ties of a group."""

    of: str
    aggregate: Callable[[TieGroup], Column]

    def stand_in(self) -> Column:
        """An ordinary aggregate that reads the same column and has the same type."""
        return self.aggregate(TieGroup(column(self.of), F.lit(1), F.lit(0), F.lit(1)))


def quantile(name: str, fraction: float) -> OrderStatistic:
    """The value that lies a ``fraction`` of the way through the sorted ones, interpolated."""
    if not 0 <= fraction <= 1:
        raise ConfigurationError(f"A quantile lies from 0 to 1, not at {fraction}")

    def aggregate(tie: TieGroup) -> Column:
        place = (tie.total - 1) * float(fraction)

        def at(rank: Column, wanted: Column) -> Column:
            return F.max(F.when(tie.ranked(rank, rank + 1).isNotNull(), wanted))

        number = tie.value.cast("double")
        rank = F.floor(place)
        lower = at(rank, number)
        upper = at(F.ceil(place), number)
        weight = at(rank, place - rank)
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return OrderStatistic(name, aggregate)


def median(name: str) -> OrderStatistic:
    """The middle value, or the mean of the two middle ones."""
    return quantile(name, 0.5)


def trimmed_mean(name: str, share: float) -> OrderStatistic:
    """The mean without a ``share`` of the values, rounded down, at either end."""
    if not 0 <= share < 0.5:
        raise ConfigurationError(
            f"Less than half can be trimmed at either end, not {share}"
        )

    def aggregate(tie: TieGroup) -> Column:
        cut = F.floor(tie.total * float(share))
        kept = tie.ranked(cut, tie.total - cut)
        return F.sum(tie.value.cast("double") * kept) / F.sum(kept)

    return OrderStatistic(name, aggregate)


def commonest(name: str) -> OrderStatistic:
    """The most frequent value, of any type that can be sorted. Ties go to the smallest."""

    def aggregate(tie: TieGroup) -> Column:
        standing = F.struct((-tie.rows).alias("rarity"), tie.value.alias("value"))
        return F.min(F.when(tie.rows > 0, standing))["value"]

    return OrderStatistic(name, aggregate)
