"""Nearest-neighbour join that assigns each position the code of the closest reference point.

Space is divided into a grid of cubes as wide as the search diameter, so a query position's search
area overlaps at most eight. A query is compared directly with the points of sparse cubes only.
Dense cubes are subdivided, and a query descends only into subcubes that could improve on its best
distance so far. The result is exact, and dense regions need no more comparisons per query than
sparse ones.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.geo import (
    to_cartesian_metres,
    great_circle_metres,
    is_valid_coordinate,
)
from rowgraft.functions.names import column
from rowgraft.io.scratch import materialize
from rowgraft.operators.combine import union_by_name
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.sizes import num_partitions_for_rows
from rowgraft.operators.skew import SALT, salt_hot_keys

COORDINATE_COLUMNS = ["latitude", "longitude"]
AXES = ("x", "y", "z")

POINTS_PER_CUBE = 256
SPLITS_PER_EDGE = 4
# Bounds are padded by this much so that floating-point error never excludes a nearest point.
# Cubes narrower than this are not subdivided further.
TOLERANCE_METRES = 1e-6


def attach_nearest(
    dataset: DataFrame,
    points: DataFrame,
    code_column: str,
    radius_metres: float,
    points_per_cube: int = POINTS_PER_CUBE,
) -> DataFrame:
    """Add ``code_column`` from the nearest point within the radius. Ties go to the smallest code.

    Both tables must have ``latitude`` and ``longitude`` in degrees. Rows with invalid coordinates
    or no point within the radius get null.
    """
    valid_points = _filter_valid_coordinates(points).filter(
        column(code_column).isNotNull()
    )
    reference_points = materialize(
        _with_cartesian_coordinates(
            valid_points.groupBy(COORDINATE_COLUMNS).agg(
                F.min(column(code_column)).alias("code")
            )
        )
    )
    width = 2.0 * (radius_metres + TOLERANCE_METRES)
    queries = _with_cartesian_coordinates(
        materialize(
            _filter_valid_coordinates(dataset).select(COORDINATE_COLUMNS).distinct()
        )
    )
    queries = queries.select(
        "*",
        F.lit(float(radius_metres)).alias("reach"),
        _explode_overlapping_cubes(width).alias("cube"),
    )

    candidates = []
    while True:
        num_partitions = num_partitions_for_rows(
            dataset.sparkSession, queries.count() + reference_points.count()
        )
        reference_points = reference_points.withColumn("cube", _cube_key(width))
        cube_counts = reference_points.groupBy("cube").count()
        dense_cubes = cube_counts.filter(F.col("count") > points_per_cube).select(
            "cube"
        )
        if width < TOLERANCE_METRES or dense_cubes.isEmpty():
            candidates.append(
                _find_candidates_in_cube(queries, reference_points, num_partitions)
            )
            break
        sparse_points = lookup_join(reference_points, dense_cubes, "cube", "left_anti")
        candidates.append(
            _find_candidates_in_cube(queries, sparse_points, num_partitions)
        )
        reference_points = materialize(
            lookup_join(reference_points, dense_cubes, "cube", "left_semi")
        )
        width /= SPLITS_PER_EDGE
        queries = materialize(
            _descend_into_subcubes(queries, reference_points, width, num_partitions)
        )

    within_radius = union_by_name(candidates).filter(
        F.col("candidate.metres") <= radius_metres
    )
    nearest = within_radius.groupBy(COORDINATE_COLUMNS).agg(
        F.min("candidate")["code"].alias(code_column)
    )
    return lookup_join(dataset, nearest, COORDINATE_COLUMNS)


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude")))


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(to_cartesian_metres(F.col("latitude"), F.col("longitude")))


def _cube_key(width: float, offsets: tuple[float, ...] = (0, 0, 0)) -> Column:
    indices = (
        F.floor(F.col(axis) / width + offset)
        for axis, offset in zip(AXES, offsets, strict=True)
    )
    return F.array(*indices)


def _explode_overlapping_cubes(width: float) -> Column:
    return F.explode(
        F.array(
            *(_cube_key(width, offsets) for offsets in product((-0.5, 0.5), repeat=3))
        )
    )


def _join_on_cube(
    queries: DataFrame, cube_rows: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each query to the few ``cube_rows`` in its cube, across ``num_partitions`` partitions.

    Spark's size estimates ignore that each query is repeated once per cube. By default it would
    broadcast all queries and generate every pair in the few tasks that read the points.
    """
    *sides, join_keys = salt_hot_keys(queries, cube_rows, ["cube"], queries)
    queries, cube_rows = (
        side.repartition(num_partitions, *join_keys) for side in sides
    )
    return queries.join(cube_rows.hint("shuffle_hash"), join_keys).drop(SALT)


def _find_candidates_in_cube(
    queries: DataFrame, points: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the points in each query's cube and search radius. Assumes the cubes are sparse."""
    point_structs = points.select(
        "cube", F.struct(*COORDINATE_COLUMNS, *AXES, "code").alias("point")
    )
    point = F.col("point")
    chord_distance = _euclidean_norm([F.col(axis) - point[axis] for axis in AXES])
    metres = great_circle_metres(
        *map(F.col, COORDINATE_COLUMNS), point["latitude"], point["longitude"]
    )
    candidate = F.struct(metres.alias("metres"), point["code"].alias("code"))
    within_radius = _join_on_cube(queries, point_structs, num_partitions).filter(
        _is_within_radius(chord_distance)
    )
    return within_radius.select(*COORDINATE_COLUMNS, candidate.alias("candidate"))


def _descend_into_subcubes(
    queries: DataFrame, points: DataFrame, width: float, num_partitions: int
) -> DataFrame:
    """Reassign queries from dense cubes to the subcubes that may contain their nearest point."""
    subcubes = points.groupBy("cube", _cube_key(width).alias("part")).agg(
        F.struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
        F.min(F.struct(*AXES)).alias("sample"),
    )
    sample_distance = _euclidean_norm(
        [F.col(axis) - F.col("sample")[axis] for axis in AXES]
    )
    low, high = F.col("low"), F.col("high")
    bbox_distances = [
        F.greatest(low[axis] - F.col(axis), F.col(axis) - high[axis], F.lit(0))
        for axis in AXES
    ]
    may_contain_nearest = _is_within_radius(_euclidean_norm(bbox_distances))
    search_radius = F.least(
        "reach", F.min(sample_distance).over(Window.partitionBy(COORDINATE_COLUMNS))
    )
    candidates = (
        _join_on_cube(queries, subcubes, num_partitions)
        .filter(may_contain_nearest)
        .repartition(num_partitions, *COORDINATE_COLUMNS)
    )
    pruned = candidates.withColumn("reach", search_radius).filter(may_contain_nearest)
    return pruned.select(
        *COORDINATE_COLUMNS, *AXES, "reach", F.col("part").alias("cube")
    )


def _is_within_radius(distance: Column) -> Column:
    return distance <= F.col("reach") + TOLERANCE_METRES


def _euclidean_norm(deltas: list[Column]) -> Column:
    """Return the chord length, an order-preserving lower bound on great-circle distance."""
    return F.sqrt(sum(delta * delta for delta in deltas))
