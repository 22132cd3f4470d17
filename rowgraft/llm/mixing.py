"""Mix sources according to target weights into shuffled shards.

Each source's documents are concatenated in random order, repeated up to the epoch limit and
truncated at the source's target size. The result is split into equal-sized blocks, a
:class:`~rowgraft.llm.splitting_tree.SplittingTree` assigns the blocks to shards, and each shard is
shuffled independently. All randomness comes from hashes and seeds, so results are reproducible
regardless of input partitioning. No task processes an entire source, because cumulative sizes are
computed per hash bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import Names, normalize_names, column
from rowgraft.io.scratch import materialize
from rowgraft.llm.source_plans import MixtureSpec, SourcePlan, Weights
from rowgraft.llm.splitting_tree import SplittingTree
from rowgraft.llm.tasks import ship_library
from rowgraft.session import get_shuffle_partitions

MAX_URNS = 100_000
ADDED_COLUMNS = ("epoch", "shard", "position")


@dataclass(frozen=True)
class Mixture:
    """``rows`` has one row per document occurrence, with ``epoch``, ``shard`` and ``position``.

    ``sources`` has one row per ``source``, with its ``source_size`` and ``target``.
    """

    rows: DataFrame
    sources: DataFrame


def mix_sources(
    documents: DataFrame,
    size: Column,
    weights: Weights | Column,
    *,
    total: float = 1.0,
    max_epochs: int = 1,
    source: str = "source",
    key: Names = "doc_id",
    block_size: int = 4096,
    shard_size: int = 1 << 20,
    most_urns: int = MAX_URNS,
    seed: int = 0,
) -> Mixture:
    """Sample ``total`` times the summed ``size`` of the documents, weighted by source.

    ``weights`` is either keyed by source name or an expression over ``source``, ``source_size`` and
    ``number``, the source's zero-based index in code point order with nulls last.

    Sources without a weight are excluded. Each source is capped at ``max_epochs`` times its size,
    and any shortfall is redistributed among the others. Documents are never split, so a source
    misses its target by at most half a document. Repeat counts within a source differ by at most 1.

    A null source is treated like any other. Documents with a null or non-positive size are
    excluded. Rows are sampled individually even if they share a key, but sampling is only
    guaranteed to be deterministic for rows that differ in key or size. Other columns are preserved
    unless their names collide with an added column. Empty input returns no rows. Any number of
    sources is supported: up to ``most_urns`` are broadcast, and beyond that a regular join is used.
    """
    if total < 0 or min(max_epochs, block_size, shard_size, most_urns) < 1:
        raise ConfigurationError(
            "The total cannot be negative, nor epochs and sizes below 1"
        )
    bucketed_df = _assign_draw_ranges(
        documents, size, source, normalize_names(key), seed
    )
    bucket_sizes_df = materialize(
        bucketed_df.groupBy("source", "stretch").agg(F.sum("size").alias("length"))
    )
    source_sizes_df = bucket_sizes_df.groupBy("source").agg(
        F.sum("length").alias("source_size")
    )
    plan = MixtureSpec(weights, Fraction(str(total)), max_epochs, block_size).plan(
        source_sizes_df, most_urns
    )

    num_shards = max(min(ceil(plan.taken / shard_size), sum(plan.quotas)), 1)
    sampled_df = _expand_epochs(bucketed_df, bucket_sizes_df, plan, max_epochs)
    tree = SplittingTree.of(plan.quotas, num_shards, seed)
    block_index = F.expr(f"first_block + middle DIV {2 * block_size}")
    sharded_df = sampled_df.withColumn(
        "shard", _assign_shard(sampled_df, tree, block_index)
    )
    sort_keys = F.xxhash64("draw", "middle"), "number", "middle"
    position = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
    return Mixture(
        sharded_df.select("row.*", "epoch", "shard", position.alias("position")),
        plan.sources.select(
            F.col("source.name").alias("source"), "source_size", "target"
        ),
    )


def _assign_draw_ranges(
    documents: DataFrame, size: Column, source: str, keys: Sequence[str], seed: int
) -> DataFrame:
    """Give each ``row`` a hash sort key (``draw``) and a hash range bucket (``stretch``)."""
    bucket_bits = (2 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    return documents.select(
        F.struct("*").dropFields(*ADDED_COLUMNS).alias("row"),
        # Wrap the join key in a struct to make joins null-safe.
        F.struct(column(source).cast("string").alias("name")).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), *map(column, keys)).alias("draw"),
    ).withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))


def _expand_epochs(
    df: DataFrame, bucket_sizes_df: DataFrame, plan: SourcePlan, max_epochs: int
) -> DataFrame:
    """Repeat rows per epoch, keeping those whose midpoint lies before the source's target.

    ``middle`` is the midpoint's offset within the source, doubled so that it stays an integer.
    """
    bucket_start = F.sum("length").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - F.col("length")
    bucket_starts_df = bucket_sizes_df.select(
        "source", "stretch", bucket_start.alias("start")
    )
    running_window = Window.partitionBy("source", "stretch").orderBy("draw", "size")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if not plan.may_broadcast:
        # Avoid skew: joining documents on source alone would send a hot source to a single task.
        bucket_starts_df = bucket_starts_df.join(plan.sources, "source")
    offsets_df = df.join(bucket_starts_df, ["source", "stretch"])
    offsets_df = offsets_df.withColumn(
        "end", F.col("start") + F.sum("size").over(running_window)
    )
    if plan.may_broadcast:
        offsets_df = offsets_df.join(F.broadcast(plan.sources), "source")
    return (
        offsets_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("middle", F.expr("2 * (epoch * source_size + end) - size"))
        .where("size > 0 AND middle < half_steps")
    )


def _assign_shard(df: DataFrame, tree: SplittingTree, block_index: Column) -> Column:
    ship_library(df.sparkSession)

    @F.pandas_udf("long")
    def lookup_shard(urns: pd.Series, blocks: pd.Series) -> pd.Series:
        return pd.Series(tree.shards_of(urns.to_numpy(), blocks.to_numpy()))

    return lookup_shard("urn", block_index)
