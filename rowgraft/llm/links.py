"""Aggregate links found across tasks into per-row link counts and connected components.

Equivalent rows share a *profile* and are represented by a single *node* during a search. Instead
of emitting every matching pair, tasks emit a summary: for each node, the number of linked rows and
one reachable node. Output size is therefore linear in the size of a duplicate group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.io.scratch import materialize
from rowgraft.llm.tasks import Columns
from rowgraft.operators.groups import resolve_component_roots
from rowgraft.operators.joins import lookup_join


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def build_nodes(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Group by non-null ``profile`` into a ``node``, a ``copies`` count and the shared columns."""
    return (
        df.filter("profile IS NOT NULL")
        .groupBy("profile")
        .agg(
            F.struct(F.min("id").alias("id"), "profile").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in shared_cols),
        )
        .drop("profile")
    )


def link_summary_schema(nodes_df: DataFrame) -> str:
    """Return the DDL schema of the :func:`summarize_links` output."""
    node_type = nodes_df.schema["node"].dataType.simpleString()
    return f"node {node_type}, reaches {node_type}, links long"


def summarize_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Summarize links per node, given row index pairs into a batch with ``node`` and ``copies``."""
    copies = batch["copies"].to_numpy()
    num_nodes = batch.num_rows
    link_counts = np.bincount(left, copies[right], num_nodes) + np.bincount(
        right, copies[left], num_nodes
    )
    id_order = pc.sort_indices(batch["node"].field("id")).to_numpy()
    rank = np.argsort(id_order)
    roots = id_order[_find_component_roots(num_nodes, rank[left], rank[right])[rank]]
    linked = np.flatnonzero(link_counts)
    nodes = batch["node"]
    return [
        nodes.take(linked),
        nodes.take(roots[linked]),
        link_counts[linked].astype(np.int64),
    ]


def add_connected_components(
    df: DataFrame, internal_links_df: DataFrame, summaries_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to a DataFrame with ``id`` and ``profile`` columns.

    For each ``node``, ``internal_links_df`` holds the number of ``links`` each of its rows has to
    the other rows of that node.
    """
    summaries_df = materialize(summaries_df)
    edge_cols = F.greatest("node", "reaches").alias("node"), F.least(
        "node", "reaches"
    ).alias("smaller")
    roots_df = resolve_component_roots(
        summaries_df.filter("node != reaches").select(*edge_cols).distinct()
    )
    profile_stats_df = (
        internal_links_df.filter("links > 0")
        .unionByName(summaries_df.drop("reaches"))
        .unionByName(roots_df, allowMissingColumns=True)
        .groupBy(F.col("node.profile").alias("profile"))
        .agg(
            F.sum("links").alias("n_links"),
            F.min(F.least("node.id", "smaller.id")).alias("component_id"),
        )
    )
    joined_df = lookup_join(df, profile_stats_df, "profile").fillna(0, ["n_links"])
    return joined_df.withColumn("component_id", F.coalesce("component_id", "id"))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorized union-find: hook larger roots under smaller ones, then compress paths."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
