"""Find near-duplicate embeddings using a forest of random projection trees.

Identical vectors are deduplicated before the search. Each group of vectors builds its own trees
iteratively: every oversized leaf is split as far as a bounded sample of its members allows, then
recounted. Vectors within a leaf are compared exactly. A pair is counted only in the first leaf it
shares, so pairs never have to be emitted and deduplicated. A leaf that stays oversized is divided
into parts, and each pair of parts (a tile) is compared in its own task, with no cap on comparisons.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import column
from rowgraft.io.scratch import IterationCheckpoints, materialize
from rowgraft.llm.arrays import from_list_array, segment_ids
from rowgraft.llm.links import (
    fingerprint,
    build_nodes,
    summarize_links,
    link_summary_schema,
    add_connected_components,
)
from rowgraft.llm.projection_forest import (
    SPLIT_DTYPE,
    UNSPLIT,
    ProjectionForest,
    normalize_rows,
)
from rowgraft.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    group_sorted_batches,
    slice_batches,
)
from rowgraft.operators.joins import lookup_join

MAX_SAMPLE = 8192
# Half-width of the spill band, as a fraction of the distance between vectors at the threshold.
SPILL_MARGIN = 0.25
_LEAVES_PER_BATCH = 1024
_MEMBERS_PER_PART = 16_384
_LEAF_KEY_COLUMNS = ["group", "leaf"]


def find_embedding_components(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    trees: int = 12,
    leaf_size: int = 512,
    max_spills: int = 3,
    max_sample: int = MAX_SAMPLE,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's key, ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if they share a leaf, match on the ``within`` column, and have a
    double-precision cosine similarity of at least ``threshold``. Each connected component is
    identified by its smallest key, and that vector is kept. A leaf's splits are fitted on at most
    ``max_sample`` of its vectors, but all vectors are indexed. Each iteration adds about eight
    levels, during which a vector may spill up to ``max_spills`` times per tree. A pair exactly at
    the default threshold is separated by about 6% of splits, so twelve trees give over 99% recall
    on a million vectors.

    A vector that is null, empty or all zeros, or has a null or non-finite element, is never linked.
    Neither is a row with a null ``within`` value or key; a row with a null key gets a null
    component and is kept. Vectors of different dimensions are never linked. The output has one row
    per input row, and repeated rows are treated as ordinary duplicates. Other columns are ignored,
    and empty input returns no rows.
    """
    if not -1 <= threshold <= 1 or min(trees, leaf_size, max_sample) < 1:
        raise ConfigurationError(
            "The threshold must be a cosine, and the sizes at least 1"
        )
    vectors_df = _with_fingerprints(embeddings_df, key, vector, within)
    nodes_df = materialize(build_nodes(vectors_df, "group", "vector"))
    forest = ProjectionForest(
        trees, leaf_size, SPILL_MARGIN * sqrt(2 - 2 * threshold), max_spills, seed
    )
    link_summary_df = map_groups(
        _in_tiles(_assign_leaves(nodes_df, forest, max_sample), 2 * leaf_size),
        "tile",
        lambda tile: _find_similar_pairs(pa.concat_batches(list(tile)), threshold),
        link_summary_schema(nodes_df),
    )
    duplicate_links_df = nodes_df.select("node", (F.col("copies") - 1).alias("links"))
    components_df = add_connected_components(
        materialize(vectors_df.select("id", "profile")),
        duplicate_links_df,
        link_summary_df,
    )
    is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    return components_df.select(
        F.col("id").alias(key), "n_links", "component_id", is_kept
    )


def _with_fingerprints(
    embeddings_df: DataFrame, key: str, vector: str, within: str | None
) -> DataFrame:
    vector_type = embeddings_df.schema[vector].dataType
    is_float32 = isinstance(vector_type, ArrayType) and isinstance(
        vector_type.elementType, FloatType
    )
    vectors_df = embeddings_df.select(
        column(key).alias("id"),
        column(vector)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (column(within) if within else F.lit(0)).alias("label"),
    )

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    is_valid_vector = F.forall("vector", is_finite) & F.exists(
        "vector", lambda x: x != 0
    )
    is_linkable = F.col("id").isNotNull() & F.col("label").isNotNull() & is_valid_vector
    return vectors_df.withColumns(
        {
            "group": fingerprint("label", F.size("vector")),
            "profile": F.when(is_linkable, fingerprint("label", "vector")),
        }
    )


def _assign_leaves(
    nodes_df: DataFrame, forest: ProjectionForest, max_sample: int
) -> DataFrame:
    """Add each vector's ``leaves``, splitting oversized leaves until none can be split further."""
    assigned_df = nodes_df.withColumn("leaves", F.array(F.lit(UNSPLIT).cast("long")))
    checkpoints = IterationCheckpoints()
    # Splits are fitted on a sample, so a resulting leaf may somewhat exceed the target size.
    is_oversized = (
        F.col("count")
        > F.when(F.col("leaf") == UNSPLIT, 1).otherwise(2) * forest.leaf_size
    )
    while True:
        members_df = assigned_df.select(
            "node", "group", "vector", F.explode("leaves").alias("leaf")
        )
        oversized_df = materialize(
            members_df.groupBy(_LEAF_KEY_COLUMNS).count().filter(is_oversized)
        )
        if oversized_df.isEmpty():
            return assigned_df
        splits_df = materialize(
            _fit_leaf_splits(
                lookup_join(members_df, oversized_df, _LEAF_KEY_COLUMNS, "inner"),
                forest,
                max_sample,
            )
        )
        if splits_df.isEmpty():
            return assigned_df
        by_node = _apply_leaf_splits(members_df, splits_df, forest).groupBy("node")
        new_leaves = F.flatten(F.collect_list("leaves")).alias("reached")
        reassigned_df = by_node.agg(F.collect_list("leaf").alias("left"), new_leaves)
        leaves = F.coalesce(
            F.concat(F.array_except("leaves", "left"), "reached"), "leaves"
        )
        updated_df = assigned_df.join(reassigned_df, "node", "left").withColumn(
            "leaves", leaves
        )
        assigned_df = checkpoints.materialize(updated_df.drop("left", "reached"))


def _fit_leaf_splits(
    members_df: DataFrame, forest: ProjectionForest, max_sample: int
) -> DataFrame:
    """Fit ``splits`` for each splittable leaf, using at most ``max_sample`` of its members."""

    def fit_leaf(batches: Batches) -> Iterator[Columns]:
        sample = pa.concat_batches(list(batches))[:max_sample]
        group, leaf, count = (
            sample[name][0].as_py() for name in (*_LEAF_KEY_COLUMNS, "count")
        )
        if len(splits := forest.fit(_to_unit_vectors(sample), count, leaf)):
            yield [[group], [leaf], [count], [splits.tobytes()]]

    hashed_df = members_df.withColumns(
        {"draw": F.xxhash64("node", "leaf"), "cell": fingerprint(*_LEAF_KEY_COLUMNS)}
    )
    sampled_df = hashed_df.filter(
        F.pmod("draw", F.ceil(F.col("count") / max_sample)) == 0
    ).drop("node")
    schema = "group binary, leaf long, count long, splits binary"
    return map_groups(sampled_df, "cell", fit_leaf, schema, order=["draw"])


def _apply_leaf_splits(
    members_df: DataFrame, splits_df: DataFrame, forest: ProjectionForest
) -> DataFrame:
    """Return the new ``leaves`` of each member of a fitted ``leaf``.

    The row holding the splits is replicated to every part of the leaf and sorted before its members.
    """

    def route_members(batches: Batches) -> Iterator[Columns]:
        groups = group_sorted_batches(batches, "is_member")
        splits_batch = next(next(groups)[1])
        leaf = splits_batch["leaf"][0].as_py()
        splits = np.frombuffer(splits_batch["splits"][0].as_py(), SPLIT_DTYPE)
        for batch in slice_batches(
            (member_batch for _, group in groups for member_batch in group), "vector"
        ):
            yield [
                batch["node"],
                batch["leaf"],
                forest.leaves(_to_unit_vectors(batch), leaf, splits),
            ]

    n_parts = F.ceil(F.col("count") / _MEMBERS_PER_PART)
    replicated_splits_df = splits_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    )
    salted_members_df = lookup_join(
        members_df, splits_df.drop("splits"), _LEAF_KEY_COLUMNS, "inner"
    )
    salted_members_df = salted_members_df.withColumn(
        "part", F.pmod(F.xxhash64("node"), n_parts)
    )
    combined_df = salted_members_df.unionByName(
        replicated_splits_df, allowMissingColumns=True
    )
    keyed_df = combined_df.withColumns(
        {
            "part": fingerprint(*_LEAF_KEY_COLUMNS, "part"),
            "is_member": F.isnull("splits"),
        }
    )
    schema = f"node {members_df.schema['node'].dataType.simpleString()}, leaf long, leaves array<long>"
    return map_groups(keyed_df, "part", route_members, schema, order=["is_member"])


def _to_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return normalize_rows(from_list_array(rows["vector"])[0].reshape(rows.num_rows, -1))


def _in_tiles(placed: DataFrame, part_size: int) -> DataFrame:
    """Explode to one row per vector and ``tile``. ``side`` is 0 if a part is paired with itself."""
    members_df = placed.withColumn("leaf", F.explode("leaves"))
    n_parts = F.ceil(F.count("*") / part_size).alias("parts")
    oversized_df = materialize(
        members_df.groupBy("group", "leaf").agg(n_parts).filter("parts > 1")
    )
    return (
        lookup_join(members_df, oversized_df, ["group", "leaf"])
        .fillna(1, ["parts"])
        .withColumn("own", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            *("node", "copies", "vector", "leaves", "leaf"),
            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
            fingerprint("group", "leaf", F.sort_array(F.array("own", "other"))).alias(
                "tile"
            ),
        )
    )


def _find_similar_pairs(tile: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    vectors = _to_unit_vectors(tile)
    sides = tile["side"].to_numpy()
    left_rows = np.flatnonzero(sides <= 0)
    right_rows = np.flatnonzero(sides >= 0)
    left, right = np.nonzero(vectors[left_rows] @ vectors[right_rows].T >= threshold)
    left, right = left_rows[left], right_rows[right]
    is_unique_pair = (sides[left] != 0) | (left < right)
    left = left[is_unique_pair]
    right = right[is_unique_pair]
    if len(left):
        is_new = ~_shares_earlier_leaf(tile, left, right)
        yield summarize_links(tile, left[is_new], right[is_new])


def _shares_earlier_leaf(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that also share a leaf with a lower id than this tile's leaf."""
    is_linked = np.zeros(tile.num_rows, bool)
    is_linked[left] = is_linked[right] = True
    linked_index = np.cumsum(is_linked) - 1
    leaves, offsets = from_list_array(tile["leaves"].filter(is_linked))
    is_earlier = leaves < tile["leaf"][0].as_py()
    leaf_ids, col_indices = np.unique(leaves[is_earlier], return_inverse=True)
    row_indices = segment_ids(offsets)[is_earlier]

    shares_leaf = np.zeros(len(left), bool)
    for start in range(0, len(leaf_ids), _LEAVES_PER_BATCH):
        width = min(_LEAVES_PER_BATCH, len(leaf_ids) - start)
        in_batch = (col_indices >= start) & (col_indices < start + width)
        membership = np.zeros((len(offsets) - 1, width), np.float32)
        membership[row_indices[in_batch], col_indices[in_batch] - start] = 1
        shares_leaf |= (membership @ membership.T)[
            linked_index[left], linked_index[right]
        ] > 0
    return shares_leaf
