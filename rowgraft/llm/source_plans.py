"""Compute each source's target size in a mixture and assign its blocks to a sampling urn.

A small number of sources is planned on the driver, with one urn per source. Larger numbers are
planned in Spark and share a bounded number of urns, each source taking a contiguous block range.
Merging categories of a multivariate hypergeometric distribution yields another such distribution,
so every source still gets its exact quota.
"""

import sys
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil, frexp
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.io.scratch import materialize
from rowgraft.io.tables import create_literal_table
from rowgraft.session import get_shuffle_partitions

Source = str | None
Weights = Mapping[Source, float]

# Wrapping the join key in a struct makes joins on it null-safe.
_SOURCE_SCHEMA = "source struct<name: string>"
_INVALID_WEIGHTS_MESSAGE = "Weights must be finite and not negative"


class SourcePlan(NamedTuple):
    """A sampling plan: ``sources``, block counts per urn (``quotas``) and total target (``taken``).

    Each ``source`` row has its ``number``, ``source_size``, ``target``, ``half_steps`` (twice the
    target, rounded up), ``urn`` and ``first_block`` (its offset within that urn).
    """

    sources: DataFrame
    quotas: list[int]
    taken: Fraction
    may_broadcast: bool


@dataclass(frozen=True)
class MixtureSpec:
    """Configuration of a source mixture; see :func:`~rowgraft.llm.mixing.mix_sources`."""

    weights: Weights | Column
    total: Fraction
    max_epochs: int
    block_size: int

    def plan(self, sizes_df: DataFrame, max_urns: int) -> SourcePlan:
        """Plan each ``source`` and ``source_size``, collecting at most about ``max_urns`` rows."""
        size_rows = sizes_df.select("source.name", "source_size").take(max_urns + 1)
        if len(size_rows) > max_urns:
            return self._in_spark(sizes_df, max_urns)
        sorted_sizes = dict(sorted(size_rows, key=lambda row: (row[0] is None, row[0])))
        return self._in_driver(sizes_df.sparkSession, sorted_sizes)

    def _in_driver(self, spark: SparkSession, sizes: dict[Source, int]) -> SourcePlan:
        rows = [
            ({"name": name}, index, sizes[name]) for index, name in enumerate(sizes)
        ]
        schema = f"{_SOURCE_SCHEMA}, number long, source_size long"
        weights = self.weights
        if isinstance(weights, Column):
            weighted_df = self._weighed(create_literal_table(spark, rows, schema))
            weights = dict(weighted_df.select("source.name", "weight").collect())
        targets = compute_capped_targets(
            sizes, weights, self.total * sum(sizes.values()), self.max_epochs
        )
        rows_with_targets = zip(rows, targets.values(), strict=True)
        rows = [
            (*row, float(target), ceil(2 * target)) for row, target in rows_with_targets
        ]
        sources_df = create_literal_table(
            spark, rows, f"{schema}, target double, half_steps long"
        )
        sources_df = sources_df.selectExpr(
            "*", "int(number) AS urn", "0L AS first_block"
        )
        quotas = [ceil(target / self.block_size) for target in targets.values()]
        return SourcePlan(sources_df, quotas, sum(targets.values()), may_broadcast=True)

    def _in_spark(self, sizes_df: DataFrame, num_urns: int) -> SourcePlan:
        weighted_df = materialize(self._weighed(_number_sources(sizes_df)))
        target, total_target = self._target(weighted_df)
        block_half_steps = 2 * self.block_size
        cumulative_quota = F.sum("quota").over(
            Window.partitionBy("urn").orderBy("number")
        )
        sources_df = materialize(
            weighted_df.withColumns(
                {"target": target, "urn": (F.col("number") % num_urns).cast("int")}
            )
            .withColumn("half_steps", F.ceil(2 * F.col("target")))
            .withColumn(
                "quota",
                F.expr(f"(half_steps + {block_half_steps - 1}) DIV {block_half_steps}"),
            )
            .withColumn("first_block", cumulative_quota - F.col("quota"))
        )
        quotas = [
            quota
            for _, quota in sorted(sources_df.groupBy("urn").sum("quota").collect())
        ]
        return SourcePlan(
            sources_df.drop("weight", "quota"),
            quotas,
            total_target,
            may_broadcast=False,
        )

    def _weighed(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Column):
            unwrapped_df = sources_df.withColumn("source", F.col("source.name"))
            weighted_df = unwrapped_df.withColumn("weight", self.weights.cast("double"))
            weighted_df = weighted_df.withColumn(
                "source", F.struct(F.col("source").alias("name"))
            )
        else:
            weight_rows = [
                ({"name": name}, float(weight)) for name, weight in self.weights.items()
            ]
            weights_df = create_literal_table(
                sources_df.sparkSession, weight_rows, f"{_SOURCE_SCHEMA}, weight double"
            )
            weighted_df = sources_df.join(weights_df, "source", "left")
        return weighted_df.withColumn("weight", F.coalesce("weight", F.lit(0.0)))

    def _target(self, sources_df: DataFrame) -> tuple[Column, Fraction]:
        """Return the per-source target expression and the sum of all targets.

        Each iteration redistributes the excess of capped sources among the uncapped ones.
        """
        weight = F.col("weight")
        cap = F.col("source_size") * self.max_epochs
        is_invalid = ~weight.between(0, sys.float_info.max)
        total_size, max_weight, has_invalid = sources_df.agg(
            F.sum("source_size"), F.max(weight), F.some(is_invalid)
        ).first()
        if has_invalid:
            raise ConfigurationError(_INVALID_WEIGHTS_MESSAGE)
        # Decimal sums are order-independent. Scale by a power of two to fit the decimal range.
        weight = (weight / 2.0 ** (frexp(max_weight)[1] - 1)).cast("decimal(26, 25)")
        budget = self.total * total_size
        allocation = F.lit(0.0)
        prev_num_capped = -1
        while True:
            is_capped = allocation > cap
            num_capped, capped_total, uncapped_weight = sources_df.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, weight)).cast("double"),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                return F.least(allocation, cap), (
                    budget if uncapped_weight else Fraction(capped_total)
                )
            allocation = (
                weight.cast("double") * float(budget - capped_total) / uncapped_weight
            )
            prev_num_capped = num_capped


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's ``max_epochs``."""
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ConfigurationError(_INVALID_WEIGHTS_MESSAGE)
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            budget * active_weights[name] / remaining_weight,
            Fraction(max_epochs * sizes[name]),
        )
        budget = budget - targets[name]
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def _number_sources(sizes_df: DataFrame) -> DataFrame:
    """Number the sources in code point order, nulls last, using per-partition offsets."""
    sort_order = F.asc_nulls_last("source.name")
    num_partitions = get_shuffle_partitions(sizes_df.sparkSession)
    partitioned_df = sizes_df.repartitionByRange(num_partitions, sort_order).withColumn(
        "part", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    row_counts = dict(partitioned_df.groupBy("part").count().collect())
    offsets = F.lit(
        list(
            accumulate(
                (row_counts.get(partition, 0) for partition in range(num_partitions)),
                initial=0,
            )
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy("part").orderBy(sort_order)).cast("long")
        - 1
    )
    return partitioned_df.withColumn(
        "number", F.get(offsets, F.col("part")) + local_index
    ).drop("part")
