"""Exact Jaccard similarity self-join of documents over word n-grams, using prefix trees.

1. Convert each document to a globally ordered shingle set (:mod:`~rowgraft.llm.shingles`). Sets of
   equal size that differ only in n-grams unique to their document are collapsed into one node.
2. Partition the sets into bounded-size blocks by MinHash, so that similar sets usually colocate.
3. Apply prefix filtering: similar sets must share one of their rarest elements (Chaudhuri et al.,
   2006), so a set is sent only to blocks containing a set whose prefix overlaps its own.
4. Each task builds a :class:`~rowgraft.llm.prefix_tree.PrefixTree` over one block and probes it
   with a bounded share of the sets sent there. Each pair is compared at most once, and pairs are
   never shuffled.

A large cluster of near-duplicates is spread across many tasks. Counting its links exactly still
takes time quadratic in its number of distinct sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import column
from rowgraft.io.scratch import materialize
from rowgraft.llm.links import (
    fingerprint,
    build_nodes,
    summarize_links,
    link_summary_schema,
    add_connected_components,
)
from rowgraft.llm.prefix_tree import PrefixTree
from rowgraft.llm.relays import FAN_OUT
from rowgraft.llm.shingles import BATCH_BYTES, build_shingle_sets
from rowgraft.llm.tasks import Batches, Columns, map_groups, group_sorted_batches
from rowgraft.llm.texts import sanitize_text
from rowgraft.operators.joins import lookup_join

SETS_PER_BLOCK = 2048
# When sizing blocks, a large set counts as one extra set per this many elements.
_ELEMENTS_PER_SET = 256


def find_jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_sets: int = SETS_PER_BLOCK,
    batch_bytes: int = BATCH_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each document's key, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct n-grams of ``width`` words, after ASCII lowercasing; a
    shorter text yields a single shingle. Documents are linked if their Jaccard similarity is at
    least ``threshold``, and ``component_id`` is the smallest key in the connected component.
    ``block_sets``, ``batch_bytes`` and ``fan_out`` only control partitioning, not the result.

    Null or blank texts have no shingles and no links. Rows with a null key have no links and a null
    component. Texts are never truncated. Returns one row per input row, so empty input gives empty
    output, and repeated rows are treated like any other duplicates. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ConfigurationError(
            "The threshold must be in (0, 1], and the width at least 1"
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = documents.select(
        column(key).alias("id"), sanitize_text(text).alias("text")
    )
    is_linkable = (F.size("elements") > 0) & F.col("id").isNotNull()
    set_fingerprint = F.when(is_linkable, fingerprint("size", "elements"))
    sets_df = build_shingle_sets(texts_df, width, least, batch_bytes, fan_out)
    sets_df = materialize(sets_df.withColumn("profile", set_fingerprint))
    nodes_df = materialize(
        _assign_blocks(build_nodes(sets_df, "size", "elements", "weights"), block_sets)
    )

    link_summaries_df = map_groups(
        _in_tiles(nodes_df, least, block_sets),
        "tile",
        lambda rows: _search_tile(rows, least),
        link_summary_schema(nodes_df),
        order=[F.desc("is_held")],
    )
    overlap = _intersection_weight()
    meets_threshold = (
        overlap * least.denominator >= (2 * F.col("size") - overlap) * least.numerator
    )
    intra_node_links_df = nodes_df.filter(meets_threshold).select(
        "node", (F.col("copies") - 1).alias("links")
    )
    components_df = add_connected_components(
        sets_df.select("id", "size", "profile"), intra_node_links_df, link_summaries_df
    )
    return components_df.select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each component of :func:`find_jaccard_components`.

    All columns are preserved. Rows that share a key are deduplicated to the one whose text sorts
    first. Rows with a null key are always kept.
    """
    components_df = find_jaccard_components(
        documents, threshold, width, key=key, text=text
    )
    canonical_ids_df = components_df.filter(
        column(key) == F.col("component_id")
    ).select(column(key).alias("id"))
    keyed_df = documents.filter(column(key).isNotNull())
    keyed_df = keyed_df.select(column(key).alias("id"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("row")[text])
    )
    deduplicated_df = keyed_df.withColumn("place", row_number).filter("place = 1")
    canonical_df = deduplicated_df.join(canonical_ids_df, "id", "left_semi").select(
        "row.*"
    )
    return canonical_df.union(documents.filter(column(key).isNull()))


def _intersection_weight() -> Column:
    return F.aggregate(
        "weights", F.lit(0).cast("long"), lambda total, weight: total + weight
    )


def _estimate_set_cost() -> Column:
    return 1 + F.floor(F.size("elements") / _ELEMENTS_PER_SET)


def _assign_blocks(nodes_df: DataFrame, block_sets: int) -> DataFrame:
    """Add a ``block`` column by weighted MinHash bucket, salting oversized buckets.

    Blocks sort by the total load of their bucket.
    """

    def weighted_hash(element: Column, weight: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(element), F.lit(1 << 52)) + 1) / (1 << 52)
        return F.struct(
            (-F.log(uniform) / weight).alias("draw"), element.alias("element")
        )

    bucketed_df = nodes_df.withColumn(
        "home", F.array_min(F.zip_with("elements", "weights", weighted_hash)).element
    )
    bucket_load = F.sum(_estimate_set_cost()).alias("load")
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("load") / block_sets)).alias("part")
    with_load_df = lookup_join(
        bucketed_df, bucketed_df.groupBy("home").agg(bucket_load), "home"
    )
    return with_load_df.withColumn("block", F.struct("load", "home", salt)).drop(
        "load", "home"
    )


def _prefix_filter_elements(least: Fraction) -> Column:
    """Return a set's prefix: its rarest elements, which must overlap any similar set's prefix."""

    def count_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = acc.rest * least.denominator >= F.col("size") * least.numerator
        length = acc.length + in_prefix.cast("int")
        return F.struct((acc.rest - weight).alias("rest"), length.alias("length"))

    initial = F.struct(_intersection_weight().alias("rest"), F.lit(0).alias("length"))
    return F.slice("elements", 1, F.aggregate("weights", initial, count_prefix).length)


def _in_tiles(nodes_df: DataFrame, least: Fraction, block_sets: int) -> DataFrame:
    """Return one row per set and ``tile``, flagged as build side (``is_held``) and/or ``probes``.

    A set probes the higher-sorting (heavier) blocks that may contain a match. Each block's probes
    are hash-partitioned into as many tiles as their load requires. The block is replicated to each
    of these tiles as the build side, and is self-joined only in the first.
    """
    element = F.explode(_prefix_filter_elements(least)).alias("element")
    prefixes_df = nodes_df.select(
        "node", "block", _estimate_set_cost().alias("load"), element
    )
    inverted_index_df = prefixes_df.groupBy(
        "element", F.col("block").alias("held")
    ).count()
    candidates_df = lookup_join(
        prefixes_df, inverted_index_df, "element", "inner", widens=True
    )
    # Null out node and load for same-block candidates, so they deduplicate to one row per block.
    cross_block_cols = (
        F.expr(f"if(block < held, {name}, NULL) AS {name}") for name in ("node", "load")
    )
    needs_probe = F.expr("block < held OR (block = held AND count > 1)")
    probes_df = materialize(
        candidates_df.filter(needs_probe).select("held", *cross_block_cols).distinct()
    )
    num_tiles = F.coalesce(F.ceil(F.sum("load") / block_sets), F.lit(1)).alias("parts")
    needs_self_join = F.bool_or(F.isnull("node")).alias("probes")
    blocks_df = materialize(probes_df.groupBy("held").agg(num_tiles, needs_self_join))

    def to_tile_rows(
        rows: DataFrame, is_build_side: bool, is_probe_side: Column
    ) -> DataFrame:
        side_flags = F.lit(is_build_side).alias("is_held"), is_probe_side.alias(
            "probes"
        )
        tile = fingerprint("held", "part").alias("tile")
        return rows.select(*nodes_df.drop("block").columns, tile, *side_flags)

    probe_salt = F.pmod(F.xxhash64("node", "held"), "parts")
    salted_probes_df = lookup_join(probes_df, blocks_df, "held", "inner").withColumn(
        "part", probe_salt
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    block_nodes_df = nodes_df.withColumnRenamed("block", "held").join(blocks_df, "held")
    build_df = to_tile_rows(
        block_nodes_df.withColumn("part", all_salts),
        True,
        F.expr("probes AND part = 0"),
    )
    return build_df.union(
        to_tile_rows(nodes_df.join(salted_probes_df, "node"), False, F.lit(True))
    )


def _search_tile(rows: Batches, least: Fraction) -> Iterator[Columns]:
    sides = group_sorted_batches(rows, "is_held")
    build_batch = pa.concat_batches(list(next(sides)[1]))
    tree = PrefixTree(build_batch)
    if build_batch["probes"][0].as_py():
        for left, right in tree.search(build_batch, least):
            yield summarize_links(build_batch, left[left < right], right[left < right])
    for _, probe_batches in sides:
        for probe_batch in probe_batches:
            combined_batch = pa.concat_batches([build_batch, probe_batch])
            for left, right in tree.search(probe_batch, least):
                yield summarize_links(
                    combined_batch, build_batch.num_rows + left, right
                )
