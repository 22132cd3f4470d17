"""Table I/O that never treats a partial write as committed and never deletes data."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowgraft.errors import OutputError
from rowgraft.io.formats import PARQUET, FileFormat
from rowgraft.io.location import Location, OwnedFolder, PathLike

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def is_committed(folder: Location) -> bool:
    """Return whether the folder has a success marker, which Spark writes after all data files."""
    return (folder / SUCCESS_MARKER).exists()


def prepare_output_folder(folder: Location) -> OwnedFolder:
    """Prepare an uncommitted folder for writing by moving aside any partial output."""
    if is_committed(folder):
        raise OutputError(f"The table {folder} already exists")
    folder.set_aside()
    return OwnedFolder(folder)


def write_once(
    rows: DataFrame, folder: Location, file_format: FileFormat = PARQUET
) -> OwnedFolder:
    """Write a DataFrame to a folder, failing if the folder is already committed."""
    output_folder = prepare_output_folder(folder)
    writer = rows.write.format(file_format.name).options(**file_format.write_options())
    writer.option(SUCCESS_MARKER_OPTION, True).save(output_folder.path)
    return output_folder


def read_folders(
    folders: Sequence[Location],
    schema: StructType | str | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read folders that share a schema into one DataFrame."""
    reader = (
        folders[0]
        .spark.read.format(file_format.name)
        .options(**file_format.read_options())
    )
    return reader.load([folder.literal for folder in folders], schema=schema)


def require_writable(target: Location, overwrite: bool) -> None:
    """Raise if the parent folder is missing, or if the target exists and ``overwrite`` is false."""
    if not target.parent.exists():
        raise OutputError(f"The folder {target.parent} does not exist")
    if not overwrite and target.exists():
        raise OutputError(f"The output {target} already exists")


def save_output(
    rows: DataFrame,
    path: PathLike,
    file_format: FileFormat = PARQUET,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write a DataFrame to an output folder and read it back.

    With ``overwrite``, the existing output stays in place until the new one is complete, so it can
    also be the input. It is then moved aside rather than deleted.
    """
    target = Location(rows.sparkSession, path)
    require_writable(target, overwrite)
    if target.exists():
        staging_folder = target.parent / f".{target.name}.incoming-{uuid.uuid4().hex}"
        write_once(rows, staging_folder, file_format)
        target.set_aside()
        staging_folder.move_to(target)
    else:
        write_once(rows, target, file_format)
    return read_folders([target], rows.schema, file_format)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a metadata DataFrame (e.g. headers or file names) readable without Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
