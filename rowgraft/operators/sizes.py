"""Spark size estimates that operators use to choose between a simple plan and a scalable one.

The library uses no broadcast hints. Spark only broadcasts what it estimates to be within
``spark.sql.autoBroadcastJoinThreshold``; these functions just predict that decision.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from rowgraft.session import get_shuffle_partitions

# Estimates are based on compressed file sizes, and a column with a hot key compresses very well.
# A DataFrame only counts as small if it is below the broadcast threshold by this factor.
COMPRESSION_MARGIN = 32

# By default Spark does not create file splits smaller than this, even if cores are idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Target row count for a task that holds its rows, or several times as many, in sorts and hash tables.
ROWS_PER_TASK = 200_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark will broadcast the table, avoiding a shuffle of the other join side."""
    return _estimate_plan_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def has_few_rows(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough that key skew cannot cause a straggler task."""
    return _estimate_plan_bytes(rows) * COMPRESSION_MARGIN <= get_broadcast_threshold(
        rows.sparkSession
    )


def num_partitions_for_widening(
    dataset: DataFrame, num_added_columns: int
) -> int | None:
    """Return the partition count to use before adding columns, or None if there are enough splits.

    Only a dataset too small to use every core is repartitioned, so the shuffle is always cheap.
    """
    num_cores = dataset.sparkSession.sparkContext.defaultParallelism
    num_splits = (
        min(_estimate_plan_bytes(dataset), num_cores * MIN_SPLIT_BYTES)
        / MIN_SPLIT_BYTES
    )
    num_partitions = min(
        num_cores,
        math.ceil(num_splits * (1 + num_added_columns / len(dataset.columns))),
    )
    return num_partitions if num_partitions > 2 * max(num_splits, 1) else None


def num_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the partition count for an in-memory step, scaled to keep rows per task bounded.

    Spark would size partitions by compressed bytes and never exceed the session's shuffle partitions.
    """
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return max(min_partitions, math.ceil(rows / ROWS_PER_TASK))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return spark._jconf.filesMaxPartitionBytes()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_input_bytes(rows: DataFrame) -> int | None:
    """Return the total estimated size of the plan's inputs, or None if any size is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return (
        total_bytes
        if total_bytes < rows.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def _estimate_plan_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
