"""Exact quantiles, trimmed means and modes for groups of any size, without collecting a group.

Spark's built-in ``median`` and ``mode`` hold all distinct values of a group in one task's memory.
Here rows are first counted per value, so only the counts are sorted. The counts of a large group
are range-partitioned, and each partition's local ranks are offset by the row count of the preceding
partitions. Given the ranks, every statistic is a sum, min or max, which Spark merges across tasks.

Groups that are known to be small skip these steps, and their rows are ranked directly.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rowgraft.functions.keys import has_key
from rowgraft.functions.names import quote_identifiers, column, has_python_udf
from rowgraft.functions.order_statistics import OrderStatistic, TieGroup
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join

# Approximate limit on the distinct values of one group that are sorted in a single task.
VALUES_PER_TASK = 1 << 20

_GROUP = "_group"
_VARIABLE = "_variable"
_RANGE = "_range"
_VALUES = "_values"
_ROWS = "_rows"
_BELOW = "_below"
_TOTAL = "_total"
_START = "_start"
# A series is the values of one column within one group. Each series is ranked separately.
_SERIES_KEYS = [_GROUP, _VARIABLE]


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column | OrderStatistic],
    output_col: str,
    values_per_task: int = VALUES_PER_TASK,
    *,
    are_small: bool = False,
) -> DataFrame:
    """Return one row per group, including null keys, with ``aggregates`` in struct ``output_col``.

    The input is scanned once for all order statistics and once for any regular aggregates. Set
    ``are_small`` if every group can be sorted in a single task. One pass then computes both, and
    input that is already partitioned by a subset of the keys is not shuffled.
    """
    regular_aggs = {
        name: agg for name, agg in aggregates.items() if isinstance(agg, Column)
    }
    order_stats = {
        name: agg for name, agg in aggregates.items() if name not in regular_aggs
    }
    grouped = df.groupBy(quote_identifiers(keys))
    if not order_stats:
        return grouped.agg(_as_struct(regular_aggs).alias(output_col))
    # Spark cannot mix Python UDF aggregates and built-in aggregates in one aggregation.
    if are_small and not (
        regular_aggs and has_python_udf(grouped.agg(*regular_aggs.values()))
    ):
        ranked_df, ties = _with_tie_ranks(
            df, keys, [stat.of for stat in order_stats.values()]
        )
        fields = aggregates | {
            name: stat.aggregate(ties[stat.of]) for name, stat in order_stats.items()
        }
        return ranked_df.groupBy(quote_identifiers(keys)).agg(
            _as_struct(fields).alias(output_col)
        )

    # Wrap the keys in a struct to make the join null-safe.
    group_key = F.struct(*map(column, keys)).alias(_GROUP)
    stats_df = _compute_order_statistics(
        df, group_key, order_stats, values_per_task
    ).toDF(_GROUP, "_ordered")
    if regular_aggs:
        regular_df = grouped.agg(_as_struct(regular_aggs).alias("_plain")).select(
            group_key, "_plain"
        )
        stats_df = stats_df.join(regular_df, _GROUP)
    fields = {
        name: F.col("_plain" if name in regular_aggs else "_ordered")[name]
        for name in aggregates
    }
    return stats_df.select(f"{_GROUP}.*", _as_struct(fields).alias(output_col))


def _with_tie_ranks(
    df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> tuple[DataFrame, dict[str, TieGroup]]:
    """Rank the named columns within each group. The last row of a tie represents the whole tie."""
    ties = {}
    for index, name in enumerate(dict.fromkeys(names)):
        value = F.when(has_key(df, [name]), column(name))
        dtype = df.schema[name].dataType
        if isinstance(dtype, DoubleType | FloatType):
            # Normalize -0.0 to 0.0, as grouping by value does.
            value += F.lit(0).cast(dtype)
        window = Window.partitionBy(quote_identifiers(keys)).orderBy(
            value.asc_nulls_last()
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows_below = F.rank().over(window).cast("long") - 1
        running_count = F.count(value).over(window)
        is_last = F.row_number().over(window) == running_count
        tie_size = F.when(is_last, running_count - rows_below).otherwise(0)
        tie = TieGroup(
            F.when(is_last, value),
            tie_size,
            rows_below,
            F.count(value).over(full_window),
        )
        tie_cols = [f"_{field}_{index}" for field in TieGroup._fields]
        df = df.withColumns(dict(zip(tie_cols, tie, strict=True)))
        ties[name] = TieGroup(*map(F.col, tie_cols))
    return df, ties


def _compute_order_statistics(
    df: DataFrame,
    group_key: Column,
    statistics: Mapping[str, OrderStatistic],
    values_per_task: int,
) -> DataFrame:
    names = list(dict.fromkeys(stat.of for stat in statistics.values()))
    value_cols = {name: f"_value_{index}" for index, name in enumerate(names)}
    ranked_df = _rank_counts(
        _count_values(df, group_key, value_cols),
        list(value_cols.values()),
        values_per_task,
    )

    def build_tie_group(name: str) -> TieGroup:
        value = F.col(value_cols[name])
        tie_size = F.when(value.isNotNull(), F.col(_ROWS)).otherwise(0)
        return TieGroup(value, tie_size, F.col(_BELOW), F.col(_TOTAL))

    agg_exprs = {
        name: stat.aggregate(build_tie_group(stat.of))
        for name, stat in statistics.items()
    }
    return ranked_df.groupBy(_GROUP).agg(_as_struct(agg_exprs))


def _count_values(
    df: DataFrame, group_key: Column, value_cols: Mapping[str, str]
) -> DataFrame:
    """Count rows per value in each series. Types differ, so each input has its own value column."""
    exploded_df = df.withColumn(
        _VARIABLE, F.explode(F.lit(list(range(len(value_cols)))))
    )
    value_exprs = (
        F.when((F.col(_VARIABLE) == index) & has_key(df, [name]), column(name)).alias(
            value_col
        )
        for index, (name, value_col) in enumerate(value_cols.items())
    )
    values_df = exploded_df.select(group_key, _VARIABLE, *value_exprs)
    # Missing values get a row count of zero, which preserves groups that have no other values.
    has_value = reduce(operator.or_, map(F.isnotnull, value_cols.values()))
    return materialize(
        values_df.groupBy(values_df.columns).agg(F.count_if(has_value).alias(_ROWS))
    )


def _rank_counts(
    counts: DataFrame, order_cols: Sequence[str], values_per_task: int
) -> DataFrame:
    sizes = counts.groupBy(_SERIES_KEYS).agg(F.count("*").alias(_VALUES))
    skewed_keys = materialize(sizes.filter(F.col(_VALUES) > values_per_task))
    if not (num_values := skewed_keys.agg(F.sum(_VALUES)).first()[0]):
        return _with_ranks(counts, _SERIES_KEYS, order_cols)
    regular_counts = lookup_join(counts, skewed_keys, _SERIES_KEYS, "left_anti")
    skewed_counts = lookup_join(counts, skewed_keys, _SERIES_KEYS, "left_semi")
    skewed_ranks = _rank_by_range_partition(
        skewed_counts, order_cols, math.ceil(num_values / values_per_task)
    )
    return _with_ranks(regular_counts, _SERIES_KEYS, order_cols).unionByName(
        skewed_ranks
    )


def _rank_by_range_partition(
    counts: DataFrame, order_cols: Sequence[str], num_partitions: int
) -> DataFrame:
    range_keys = [*_SERIES_KEYS, _RANGE]
    partitioned_df = counts.repartitionByRange(
        num_partitions, *_SERIES_KEYS, *order_cols
    )
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    ranged_df = materialize(partitioned_df.withColumn(_RANGE, F.spark_partition_id()))
    sizes = _with_ranks(
        ranged_df.groupBy(range_keys).agg(F.sum(_ROWS).alias(_ROWS)),
        _SERIES_KEYS,
        [_RANGE],
    )
    offsets = materialize(
        sizes.select(*range_keys, F.col(_BELOW).alias(_START), _TOTAL)
    )
    local_ranks = (
        _with_ranks(ranged_df, range_keys, order_cols)
        .drop(_TOTAL)
        .join(offsets, range_keys)
    )
    return local_ranks.withColumn(_BELOW, F.col(_START) + F.col(_BELOW)).drop(
        _RANGE, _START
    )


def _with_ranks(
    counts: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the running total of preceding counts and the overall total of each window partition."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    running_total = F.sum(_ROWS).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {_BELOW: running_total - F.col(_ROWS), _TOTAL: F.sum(_ROWS).over(full_window)}
    )


def _as_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
