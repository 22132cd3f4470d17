"""Multiply a DataFrame of vectors as an MLlib ``BlockMatrix``, with bounded task sizes.

Each task packs its own rows into blocks, so building the matrix needs no shuffle. Blocks may have
fewer rows than the block height, since multiplication only requires matching inner dimensions.

MLlib partitions a multiplication by the block grid of its result, and sends all inputs of one
output block to a single task. This parallelizes poorly for a tall matrix, so
:meth:`RowBlockMatrix.scatter` also splits the inner dimension and :meth:`RowBlockMatrix.times`
rearranges the blocks into a square grid. MLlib also collects every block index on the driver, so a
very tall matrix is multiplied in panels of bounded height.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from rowgraft.llm.arrays import from_list_array, run_offsets, to_list_array
from rowgraft.llm.tasks import Batches, Columns, map_batches, materialize_large_rows
from rowgraft.operators.combine import union_by_name

BLOCK_ENTRIES = 256 * 1024
BLOCKS_PER_TASK = 16
BLOCKS_PER_PANEL = 32_768


class _Panel(NamedTuple):
    """A range of row blocks, with the columns ``number`` (0-based), ``block`` and ``members``."""

    blocks: DataFrame
    count: int

    @property
    def tasks(self) -> int:
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self.count / BLOCKS_PER_TASK), min(self.count, parallelism)
        )


class RowBlockMatrix:
    """A matrix of each row's ``vector`` minus ``center``, with its ``member`` stored alongside.

    The blocks are materialized once in the shared folder and reused by every multiplication.
    """

    def __init__(
        self,
        rows: DataFrame,
        center: np.ndarray,
        block_entries: int = BLOCK_ENTRIES,
        blocks_per_panel: int = BLOCKS_PER_PANEL,
    ):
        self._width = len(center)
        self._height = max(block_entries // self._width, 1)
        self._member = rows.schema["member"].dataType
        packed_df = _packed(rows.select("member", "vector"), center, self._height)
        blocks_df = materialize_large_rows(
            packed_df.withColumn("task", F.spark_partition_id())
        )
        self._panels = list(_panels(blocks_df, blocks_per_panel))

    def scatter(self) -> np.ndarray:
        """Return the scatter matrix ``X.T @ X`` of the centered vectors."""
        total = np.zeros((self._width, self._width))
        for panel in self._panels:
            matrix = self._folded(panel, columns=1)
            # Call the JVM directly because PySpark's ``multiply`` cannot split the inner dimension.
            product = matrix.transpose()._java_matrix_wrapper.call(
                "multiply", matrix._java_matrix_wrapper._java_model, panel.tasks
            )
            total += (
                BlockMatrix(product, self._width, self._width).toLocalMatrix().toArray()
            )
        return total

    def times(self, right: np.ndarray) -> DataFrame:
        """Compute ``X @ right`` and return each row's ``member`` and resulting ``vector``."""
        product_dfs = [self._panel_times(panel, right) for panel in self._panels]
        return _unpacked(union_by_name(product_dfs), self._member, right.shape[1])

    def _panel_times(self, panel: _Panel, right: np.ndarray) -> DataFrame:
        """Multiply each block by ``right``, as a square grid times a block-diagonal matrix."""
        grid_size = math.isqrt(panel.count - 1) + 1
        indices_df = panel.blocks.sparkSession.range(
            grid_size, numPartitions=panel.tasks
        )

        def replicate_matrix(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield from (
                    [[index], _to_matrix_column(right)]
                    for index in batch["id"].to_pylist()
                )

        schema = StructType().add("number", "long").add("block", MatrixUDT())
        replicas_df = map_batches(indices_df, replicate_matrix, schema)
        diagonal = _build_block_matrix(
            replicas_df, ("number", "number"), right.shape, (grid_size, grid_size)
        )
        product = self._folded(panel, columns=grid_size).multiply(diagonal)
        blocks_df = callMLlibFunc(
            "getMatrixBlocks", product._java_matrix_wrapper._java_model
        )
        numbered_df = blocks_df.toDF("place", "block").select(
            F.expr(f"place._1 * {grid_size}L + place._2").alias("number"),
            F.unwrap_udt("block")["values"].alias("by_column"),
        )
        return numbered_df.join(panel.blocks.select("number", "members"), "number")

    def _folded(self, panel: _Panel, columns: int) -> BlockMatrix:
        index_exprs = f"number DIV {columns}", f"number % {columns}"
        grid = math.ceil(panel.count / columns), columns
        return _build_block_matrix(
            panel.blocks, index_exprs, (self._height, self._width), grid
        )


def _build_block_matrix(
    blocks_df: DataFrame,
    index_exprs: tuple[str, str],
    shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    """Build a ``grid`` of blocks of the given ``shape`` in the JVM, to avoid pickling entries."""
    indexed_df = blocks_df.selectExpr(
        f"struct({index_exprs[0]} AS down, {index_exprs[1]} AS across)", "block"
    )
    matrix_shape = shape[0] * grid[0], shape[1] * grid[1]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *shape, *matrix_shape), *shape
    )


def _to_matrix_column(matrix: np.ndarray) -> pa.Array:
    """Return an Arrow array containing one dense MLlib matrix in row-major order."""
    height, width = matrix.shape
    fields = {
        "numRows": height,
        "numCols": width,
        "values": matrix.ravel(),
        "isTransposed": True,
    }
    return pa.array([{"type": 1, **fields}], to_arrow_type(MatrixUDT.sqlType()))


def _packed(rows: DataFrame, center: np.ndarray, height: int) -> DataFrame:
    def pack_blocks(batches: Batches) -> Iterator[Columns]:
        chunks = (
            batch.slice(i, height)
            for batch in batches
            for i in range(0, len(batch), height)
        )
        for index, chunk in enumerate(chunks):
            centered = (
                from_list_array(chunk["vector"])[0].reshape(chunk.num_rows, -1) - center
            )
            yield [
                [index],
                _to_matrix_column(centered),
                to_list_array(chunk["member"], [0, chunk.num_rows]),
            ]

    members_type = ArrayType(rows.schema["member"].dataType)
    schema = (
        StructType()
        .add("place", "long")
        .add("block", MatrixUDT())
        .add("members", members_type)
    )
    return map_batches(rows, pack_blocks, schema)


def _panels(blocks_df: DataFrame, blocks_per_panel: int) -> Iterator[_Panel]:
    """Group whole tasks into panels and number their blocks, collecting only one count per task."""
    counts = dict(blocks_df.groupBy("task").count().collect())
    blocks_per_task = [
        counts.get(task, 0) for task in range(max(counts, default=-1) + 1)
    ]
    starts = np.array([*accumulate(blocks_per_task, initial=0)])
    for first, end in pairwise(run_offsets(starts[:-1] // blocks_per_panel).tolist()):
        offsets = ", ".join(map(str, starts[first:end] - starts[first]))
        panel_df = blocks_df.where(f"task >= {first} AND task < {end}")
        numbered_df = panel_df.withColumn(
            "number", F.expr(f"array({offsets})[task - {first}] + place")
        )
        yield _Panel(numbered_df, int(starts[end] - starts[first]))


def _unpacked(products_df: DataFrame, member_type: StructType, width: int) -> DataFrame:
    def unpack_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for column_major, members in zip(
                batch["by_column"], batch["members"], strict=True
            ):
                entries = column_major.values.to_numpy().reshape(width, -1).T.ravel()
                yield [
                    members.values,
                    to_list_array(entries, np.arange(0, len(entries) + 1, width)),
                ]

    schema = (
        StructType().add("member", member_type).add("vector", ArrayType(DoubleType()))
    )
    return map_batches(
        products_df.select("by_column", "members"), unpack_blocks, schema
    )
