"""Assign row numbers in file order, and restore that order from the row numbers."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.names import quote_identifiers, column
from rowgraft.io.scratch import materialize_for_session
from rowgraft.operators.joins import lookup_join
from rowgraft.session import get_shuffle_partitions

# Partition sizing for ordered output: the approximate maximum cell count and minimum row count.
CELLS_PER_PARTITION = 16_000_000
MIN_ROWS_PER_PARTITION = 1000
# Spark pads part file numbers to five digits, so any more would not sort by name.
MAX_PARTITIONS = 100_000

_OFFSET = "_offset"


def add_row_numbers(
    df: DataFrame,
    split_keys: Mapping[str, Column],
    position_column: str,
    output_column: str,
) -> DataFrame:
    """Replace ``split_keys`` and ``position_column`` with a global, 1-based row number.

    ``split_keys`` maps each column that identifies a file split to its sort expression. Positions
    within a split must be consecutive. The rows are materialized once so that their numbers are
    stable under recomputation. Only the per-split counts are sorted, not the rows themselves.
    """
    df, split_columns = materialize_for_session(df), quote_identifiers(split_keys)
    split_sizes = df.groupBy(split_columns).agg(
        F.count("*").alias("_rows"), F.max(position_column).alias("_last")
    )
    running_total = F.sum("_rows").over(Window.orderBy(*split_keys.values()))
    offsets = split_sizes.select(
        *split_columns, (running_total - F.col("_last")).alias(_OFFSET)
    )
    with_offsets = lookup_join(df, materialize_for_session(offsets), split_keys)
    data_columns = [
        name for name in df.columns if name not in (*split_keys, position_column)
    ]
    return with_offsets.select(
        (column(position_column) + F.col(_OFFSET)).alias(output_column),
        *quote_identifiers(data_columns),
    )


def sort_by_row_number(
    df: DataFrame, number_column: str, first: int, last: int
) -> DataFrame:
    """Sort by the integer ``number_column``, which runs from ``first`` to ``last``, and drop it.

    Each partition gets an equal range of row numbers, so output files are in order when sorted by
    name. Unlike ``orderBy``, this does not compute the rows a second time to sample them.
    """
    span = last - first + 1
    min_partitions = min(
        get_shuffle_partitions(df.sparkSession), span // MIN_ROWS_PER_PARTITION
    )
    num_partitions = min(
        max(math.ceil(span * len(df.columns) / CELLS_PER_PARTITION), min_partitions),
        MAX_PARTITIONS,
    )
    partition_id = F.call_function(
        "div", column(number_column) - first, F.lit(-(-span // num_partitions))
    ).cast("int")
    return (
        df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(column(number_column))
        .drop(number_column)
    )
