"""Connected components of identifiers that are transitively linked by shared values.

This follows the alternating large-star/small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows and the number of
iterations is logarithmic in the longest path. Each step is a per-node minimum followed by a lookup
join, so no task ever holds all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column
from rowgraft.io.scratch import IterationCheckpoints
from rowgraft.operators.joins import lookup_join


def find_connected_components(
    pairs: DataFrame, member_col: str, shared_col: str
) -> DataFrame:
    """Return one row per non-null member, with its ``group`` and ``group_size``.

    Each group is identified by its smallest member.
    """
    node_values = pairs.select(
        column(member_col).alias("node"), column(shared_col).alias("shared")
    )
    node_values = node_values.filter("node IS NOT NULL")
    edges = resolve_component_roots(_build_star_edges(node_values))

    self_loops = node_values.select("node", F.col("node").alias("smaller"))
    members = (
        self_loops.union(edges).groupBy("node").agg(F.min("smaller").alias("group"))
    )
    non_root_counts = edges.groupBy(F.col("smaller").alias("group")).agg(
        F.count("*").alias("others")
    )
    return lookup_join(members, non_root_counts, "group").select(
        F.col("node").alias(member_col),
        "group",
        (F.coalesce("others", F.lit(0)) + 1).alias("group_size"),
    )


def resolve_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce ``node`` -> ``smaller`` edges to one edge per node, pointing to its component's root.

    The root is the smallest node of a component and has no row of its own.
    """
    checkpoints = IterationCheckpoints()
    edges = checkpoints.materialize(edges)
    while not _is_star_forest(edges):
        edges = checkpoints.materialize(
            _small_star(checkpoints.materialize(_large_star(edges)))
        )
    return edges


def _build_star_edges(node_values: DataFrame) -> DataFrame:
    """Link each node to the smallest node sharing its value, which avoids generating all pairs."""
    non_null_df = node_values.filter("shared IS NOT NULL")
    node_bounds = non_null_df.groupBy("shared").agg(
        F.min("node").alias("smaller"), F.max("node").alias("top")
    )
    centres = node_bounds.filter("smaller < top").drop("top")
    edges = lookup_join(non_null_df, centres, "shared", "inner").filter(
        "smaller < node"
    )
    return edges.select("node", "smaller").distinct()


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("smaller").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("node", "smaller")
    joined = lookup_join(edges, min_neighbours, "smaller")
    return joined.select("node", F.coalesce("smallest", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbour(edges), "node")
    node = F.when(F.col("smaller") == F.col("smallest"), F.col("node")).otherwise(
        F.col("smaller")
    )
    return joined.select(
        node.alias("node"), F.col("smallest").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("smaller", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter("points AND links > 1").isEmpty()
