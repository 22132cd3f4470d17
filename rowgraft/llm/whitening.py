"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

Raw embeddings share a few dominant directions, which makes them all look similar. Whitening centres
them and equalizes the variances, so that distances are more informative. The covariance and the
projection are distributed block matrix products; only the square covariance matrix is decomposed on
the driver.

A vector is *valid* unless it is null or empty, contains a null, a non-finite number or one too
large to square, or does not have the most common length. Rows without a valid vector are dropped.
"""

import json
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError, OutputError
from rowgraft.functions.names import column
from rowgraft.io.location import Location, PathLike
from rowgraft.llm.block_matrices import RowBlockMatrix

WHITENED_COLUMN = "whitened"
# Small enough that a sum of squared entries does not overflow a double.
MAX_ABS_ENTRY = 1e140


class Whitening(NamedTuple):
    """A fitted whitening transform: the vectors' ``mean``, and their principal ``axes`` as columns.

    Axes are sorted by descending variance. The largest-magnitude entry of each axis is made
    positive so that results are reproducible.
    """

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The projection matrix applied to centred vectors."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Write the transform to a new JSON file, so later jobs can project into the same space."""
        if (file := Location(spark, path)).exists():
            raise OutputError(f"The output {file} already exists")
        fields = {
            name: np.asarray(value).tolist() for name, value in self._asdict().items()
        }
        file.commit_text(json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> Self:
        """Load a saved transform with no loss of precision."""
        fields = json.loads(Location(spark, path).require().read_text())
        mean = np.array(fields["mean"])
        variances = np.array(fields["variances"])
        axes = np.reshape(fields["axes"], (len(mean), len(variances)))
        return cls(mean, axes, variances, fields["total_variance"])


class WhiteningResult(NamedTuple):
    """Whitened rows, and the transform that was fitted to them."""

    rows: DataFrame
    whitening: Whitening


def whiten(
    rows: DataFrame,
    *,
    vector: str = "embedding",
    components: int | None = None,
    **block_sizes,
) -> WhiteningResult:
    """Fit on all valid vectors and replace each with its top ``components``, as ``whitened``.

    Uses the population covariance. Duplicate rows are counted in the fit and kept in the output.
    Zero-variance directions are dropped, so few or identical vectors yield fewer components or
    none. Axes with tied variances are chosen arbitrarily, but are the same for all rows. Other
    columns are preserved, except an existing ``whitened`` column. Empty input yields no rows and a
    transform with no axes. ``block_sizes`` are passed to :class:`RowBlockMatrix` and do not affect
    the result.
    """
    if components is not None and components < 1:
        raise ConfigurationError(
            f"Whitening needs at least one component, not {components}"
        )
    count, mean = _count_and_mean(rows, vector)
    if not count:
        empty_transform = Whitening(mean, np.zeros((0, 0)), np.zeros(0), 0.0)
        return WhiteningResult(_with_empty_vectors(rows, vector, 0), empty_transform)
    blocks = RowBlockMatrix(_pack_rows(rows, vector, len(mean)), mean, **block_sizes)
    whitening = _fit_from_covariance(mean, blocks.scatter() / count, components)
    return WhiteningResult(_project_vectors(rows, vector, blocks, whitening), whitening)


def apply_whitening(
    rows: DataFrame, whitening: Whitening, *, vector: str = "embedding", **block_sizes
) -> DataFrame:
    """Apply a fitted transform to new rows, such as queries. Otherwise behaves like :func:`whiten`.

    Here a vector is valid only if it has the same dimension as the fitted vectors.
    """
    packed_df = _pack_rows(rows, vector, len(whitening.mean))
    if packed_df.isEmpty():
        return _with_empty_vectors(rows, vector, len(whitening.mean))
    return _project_vectors(
        rows,
        vector,
        RowBlockMatrix(packed_df, whitening.mean, **block_sizes),
        whitening,
    )


def filter_valid_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Return the rows that :func:`whiten` would keep."""
    return rows.filter(_is_valid_vector(vector, len(_count_and_mean(rows, vector)[1])))


def identity_error(rows: DataFrame, vector: str = WHITENED_COLUMN) -> float:
    """Return the maximum absolute deviation of the valid vectors' covariance from the identity."""
    count, mean = _count_and_mean(rows, vector)
    if not count:
        return 0.0
    blocks = RowBlockMatrix(
        _pack_rows(rows.select(column(vector)), vector, len(mean)), mean
    )
    return float(np.abs(blocks.scatter() / count - np.eye(len(mean))).max())


def _entries(vector: str) -> Column:
    return column(vector).cast("array<double>")


def _is_valid_vector(vector: str, dimension: int | None = None) -> Column:
    entries = _entries(vector)
    # Unlike higher-order functions, these built-ins support codegen. A null entry makes the first
    # expression null, and an empty array makes the second null.
    has_no_nans = ~F.array_contains(entries, np.nan)
    max_abs = F.greatest(F.array_max(entries), -F.array_min(entries))
    is_valid = has_no_nans & (max_abs <= MAX_ABS_ENTRY)
    return is_valid if dimension is None else is_valid & (F.size(entries) == dimension)


def _count_and_mean(rows: DataFrame, vector: str) -> tuple[int, np.ndarray]:
    """Return the count and mean of vectors with the most common length; ties go to the longer."""
    valid_df = rows.filter(_is_valid_vector(vector)).select(
        _entries(vector).alias("entries")
    )
    length_stats_df = valid_df.groupBy(F.size("entries").alias("length")).agg(
        F.count("*").alias("vectors"),
        Summarizer.mean(array_to_vector("entries")).alias("centre"),
    )
    most_common = length_stats_df.orderBy(F.desc("vectors"), F.desc("length")).first()
    return (
        (most_common.vectors, most_common.centre.toArray())
        if most_common
        else (0, np.zeros(0))
    )


def _fit_from_covariance(
    mean: np.ndarray, covariance: np.ndarray, components: int | None
) -> Whitening:
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances[-1] * len(variances) * np.finfo(float).eps * 16
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    axes = axes[:, top_indices]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return Whitening(
        mean, axes * signs, variances[top_indices], float(np.trace(covariance))
    )


def _passthrough_indices(rows: DataFrame, vector: str) -> list[int]:
    excluded = {vector.lower(), WHITENED_COLUMN}
    return [
        index for index, name in enumerate(rows.columns) if name.lower() not in excluded
    ]


def _pack_rows(rows: DataFrame, vector: str, dimension: int) -> DataFrame:
    """Select each valid ``vector``, packing the other columns by position into a ``member`` struct.

    A constant field ensures that the struct is never empty.
    """
    positional_names = [f"column_{index}" for index in range(len(rows.columns))]
    valid_df = rows.filter(_is_valid_vector(vector, dimension)).select(
        "*", _entries(vector)
    )
    passthrough_columns = [
        positional_names[index] for index in _passthrough_indices(rows, vector)
    ]
    member = F.struct(*passthrough_columns, F.lit(True).alias("present")).alias(
        "member"
    )
    return valid_df.toDF(*positional_names, "vector").select(member, "vector")


def _project_vectors(
    rows: DataFrame, vector: str, blocks: RowBlockMatrix, whitening: Whitening
) -> DataFrame:
    if not len(whitening.variances):
        return _with_empty_vectors(rows, vector, len(whitening.mean))
    return _unpack_rows(rows, vector, blocks.times(whitening.matrix))


def _with_empty_vectors(rows: DataFrame, vector: str, dimension: int) -> DataFrame:
    packed_df = _pack_rows(rows, vector, dimension)
    return _unpack_rows(
        rows, vector, packed_df.withColumn("vector", F.slice("vector", 1, 0))
    )


def _unpack_rows(rows: DataFrame, vector: str, packed_df: DataFrame) -> DataFrame:
    indices = _passthrough_indices(rows, vector)
    unpacked_df = packed_df.select(
        *(f"member.column_{index}" for index in indices), "vector"
    )
    return unpacked_df.toDF(
        *(rows.columns[index] for index in indices), WHITENED_COLUMN
    )
