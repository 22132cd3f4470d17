"""Merge sketches over ranges of a sequence using a dyadic tree of precomputed sketches.

A running aggregate would copy a large sketch onto every row. Instead, each entity's time points are
ranked, and node ``n`` at level ``l`` holds the merged partial aggregates for the ranks from
``n * 2 ** l`` up to the start of the next node. The tree has fewer than two nodes per time point,
however sparse they are, and any range decomposes into at most two nodes per level.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.aggregates import PartialAggregateColumns
from rowgraft.functions.names import quote_identifiers, column
from rowgraft.functions.numbers import bit_length
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join, prefilter_by_keys
from rowgraft.operators.sizes import is_broadcastable
from rowgraft.operators.timeline import TIME_POINT, Timeline
from rowgraft.operators.windows import FIRST, LAST
from rowgraft.session import get_shuffle_partitions

# Target total size of the sketches merged by a single task.
BYTES_PER_TASK = 32 * 1024 * 1024

_LEVEL = "_level"
_NODE = "_node"
_BYTES = "_bytes"
_RANK = "_rank"
_HEIGHT = "_height"
_START = "_start"
_END = "_end"


def build_range_tree(
    leaves: DataFrame, sequence_keys: Sequence[str], partials: PartialAggregateColumns
) -> DataFrame:
    """Build the tree from ``leaves``, which hold partial aggregates per sequence and ``TIME_POINT``."""
    sequence_window = Window.partitionBy(quote_identifiers(sequence_keys))
    rank = F.row_number().over(sequence_window.orderBy(TIME_POINT)).cast("long") - 1
    # Only complete nodes are needed. A leaf is in one at every level up to the highest bit where
    # its rank and the leaf count differ.
    height = bit_length(rank.bitwiseXOR(F.count("*").over(sequence_window)))
    ranked = leaves.withColumns({_RANK: rank, _HEIGHT: height})
    replicated = ranked.withColumn(_LEVEL, _explode_levels(F.col(_HEIGHT)))
    by_node = replicated.groupBy(
        *quote_identifiers(sequence_keys),
        _LEVEL,
        _node_index_at_level(F.col(_RANK)).alias(_NODE)
    )
    nodes = by_node.agg(F.min(TIME_POINT).alias(TIME_POINT), *partials.merged())
    sketch_columns = [
        name
        for name, dtype in nodes.dtypes
        if dtype == "binary" and name in partials.all
    ]
    sketch_sizes = (
        F.coalesce(F.octet_length(column(name)), F.lit(0)) for name in sketch_columns
    )
    return nodes.withColumn(_BYTES, sum(sketch_sizes, F.lit(0)))


def join_covering_nodes(
    ranges: DataFrame,
    tree: DataFrame,
    sequence_keys: Sequence[str],
    partition_columns: Sequence[str],
) -> DataFrame:
    """Join each range, from ``FIRST`` to ``LAST``, to the partial aggregates of its covering nodes.

    The result is partitioned by the already quoted ``partition_columns``, ready to be merged. The
    number of partitions scales with the measured size of the sketches.
    """
    tree = materialize(prefilter_by_keys(tree, ranges, sequence_keys))
    join_keys = [*sequence_keys, _LEVEL, _NODE]
    time_points = tree.filter(F.col(_LEVEL) == 0).select(
        *quote_identifiers(sequence_keys), TIME_POINT
    )
    node_requests = materialize(_decompose_ranges(ranges, time_points, sequence_keys))
    nodes = tree.drop(TIME_POINT)
    joined = lookup_join(node_requests, nodes, join_keys, "inner", widens=True)
    total_bytes = joined.agg(F.sum(_BYTES)).first()[0] or 0
    num_partitions = max(
        get_shuffle_partitions(ranges.sparkSession),
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    if is_broadcastable(nodes):
        # A left join stops Spark from broadcasting the ranges instead and shuffling the sketches.
        return lookup_join(
            node_requests.repartition(num_partitions, *partition_columns),
            nodes,
            join_keys,
        )
    return joined.repartition(num_partitions, *partition_columns)


def _decompose_ranges(
    ranges: DataFrame, time_points: DataFrame, sequence_keys: Sequence[str]
) -> DataFrame:
    """Convert bounds to ranks and select the nodes within each range whose parents are not."""
    timeline = Timeline(ranges, time_points, sequence_keys, ranges)

    def count_points_up_to(bound: str, inclusive: bool) -> Column:
        return F.count(TIME_POINT).over(
            timeline.beside(F.col(bound), later=False, inclusive=inclusive)
        )

    ranks = {
        _START: count_points_up_to(FIRST, False),
        _END: count_points_up_to(LAST, True),
    }
    start, end = F.col(_START), F.col(_END)
    ranked = timeline.records(timeline.rows.withColumns(ranks), start, end).filter(
        start < end
    )
    per_level = ranked.withColumn(_LEVEL, _explode_levels(bit_length(end - start)))
    first_node = _node_index_at_level(start - 1) + 1
    last_node = _node_index_at_level(end) - 1
    boundary_nodes = F.array(
        F.when(first_node % 2 == 1, first_node), F.when(last_node % 2 == 0, last_node)
    )
    nodes = per_level.filter(first_node <= last_node).withColumn(
        _NODE, F.explode(boundary_nodes)
    )
    return nodes.filter(F.isnotnull(_NODE)).drop(FIRST, LAST, _START, _END)


def _explode_levels(num_levels: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_levels - 1))


def _node_index_at_level(rank: Column) -> Column:
    return F.call_function("shiftright", rank, F.col(_LEVEL))
