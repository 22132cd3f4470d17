"""Helpers for running numpy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowgraft.io.scratch import create_job_folder, create_scratch_folder
from rowgraft.llm.arrays import run_offsets

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

# Spark sizes batches by row count regardless of row size, so they are sliced to about this size.
SLICE_BYTES = 4 * 1024 * 1024
# Small output batches are buffered up to this size before being returned to Spark.
_OUTPUT_BATCH_BYTES = 256 * 1024
# Spark may read a whole row group at once, so multi-megabyte rows are written in small row groups.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each partition. It must yield columns in ``schema`` order."""
    ship_library(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in work(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            buffer.append(pa.RecordBatch.from_arrays(arrays, schema=arrow_schema))
            buffered_bytes += buffer[-1].nbytes + 1024
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def add_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns ``compute`` derives from ``source``, replacing any with the same name."""
    added_schema = StructType.fromDDL(schema)
    dropped_names = {name.lower() for name in (*added_schema.names, *drop)}
    retained_indices = [
        index
        for index, name in enumerate(rows.columns)
        if name.lower() not in dropped_names
    ]
    # Refer to columns by position, since names may be duplicated or contain special characters.
    aliases = [f"column_{index}" for index in range(len(rows.columns))]
    input_df = rows.select("*", source).toDF(*aliases, "source")
    input_df = input_df.select(
        *(aliases[index] for index in retained_indices), "source"
    )

    def append_columns(batches: Batches) -> Iterator[Columns]:
        for chunk in slice_batches(batches, "source"):
            yield [*chunk.columns[:-1], *compute(chunk["source"])]

    result_df = map_batches(
        input_df,
        append_columns,
        StructType([*input_df.schema.fields[:-1], *added_schema.fields]),
    )
    return result_df.toDF(
        *(rows.columns[index] for index in retained_indices), *added_schema.names
    )


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``work`` to each key's sorted rows, streaming groups instead of materializing them."""

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, group in group_sorted_batches(batches, key):
            yield from work(group)

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key, *order), process_groups, schema
    )


def slice_batches(
    batches: Batches, column_name: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of a text or list column, never splitting a row."""
    for batch in batches:
        values = batch[column_name]
        if pa.types.is_list(values.type):
            byte_lengths = pc.multiply(
                pc.list_value_length(values), values.type.value_type.byte_width
            )
        else:
            byte_lengths = pc.binary_length(values)
        cumulative_bytes = np.cumsum(
            byte_lengths.fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(run_offsets(cumulative_bytes // target_bytes)):
            yield batch.slice(start, end - start)


def group_sorted_batches(
    batches: Batches, key: str
) -> Iterator[tuple[object, Batches]]:
    """Yield each key value and its rows from batches sorted by key, like ``itertools.groupby``."""

    def iter_keyed_slices() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for value, run in groupby(batch[key].to_pylist()):
                length = sum(1 for _ in run)
                yield value, batch.slice(start, length)
                start += length

    for value, group in groupby(iter_keyed_slices(), key=itemgetter(0)):
        yield value, map(itemgetter(1), group)


def bounded_sample(
    rows: DataFrame, keys: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by hashing ``keys``."""
    key_hash = F.xxhash64(*keys)
    # Downsample first so that each task does not contribute its own top ``limit`` rows.
    downsample_factor = max(rows.count() // (2 * limit), 1)
    return (
        rows.where(F.pmod(key_hash, F.lit(downsample_factor)) == 0)
        .orderBy(key_hash)
        .limit(limit)
    )


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Write multi-megabyte rows to shared scratch storage, to be read back in small row groups."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.mode("append").options(**LARGE_ROW_OPTIONS).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, so that it need not be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    folder = create_job_folder(spark, "code")
    folder.remove_at_exit()
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, data_type: pa.DataType
) -> pa.Array:
    if not isinstance(values, pa.Array):
        return pa.array(values, data_type)
    return values if values.type == data_type else values.cast(data_type)
