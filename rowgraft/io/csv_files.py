"""Read inconsistent CSV files, resolving columns from each file's own header.

Spark's reader binds columns by position across files, which silently swaps values when a file has
a different column order. It must also be told up front whether values contain line breaks, and it
cannot split multiline files. Unless the dialect sets ``multiline``, one distributed scan of the raw
lines therefore detects both properties for every file; otherwise only the first lines are read.
Files with the same layout are read together, and large files are split across tasks: by Spark, or
by :mod:`rowgraft.io.csv_records` if they have quoted line breaks. Results never depend on size.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgraft.errors import ConfigurationError, InputError
from rowgraft.functions.names import quoted, find_duplicate_names, require_columns
from rowgraft.io.csv_records import (
    SPLIT_KEY_COLUMNS,
    assemble_data_records,
    is_complete_record,
    read_numbered_lines,
)
from rowgraft.io.file_manifest import (
    is_arrow_readable,
    build_manifest_from_headers,
    read_manifest_rows_on_driver,
    decoded_path,
    decode_path_column,
    build_manifest_from_lines,
)
from rowgraft.io.formats import CSV, Csv
from rowgraft.io.location import Location, PathLike, escape_glob
from rowgraft.io.tables import create_literal_table
from rowgraft.operators.combine import union_by_name
from rowgraft.operators.ordinals import add_row_numbers
from rowgraft.operators.sizes import estimate_input_bytes, get_max_split_bytes

logger = logging.getLogger(__name__)

ColumnTypeResolver = Callable[[str], str | None]
PathFilter = Callable[[str], bool]
# File URIs keyed by (first line, has quoted line breaks, needs splitting).
_FilesByLayout = dict[tuple[bytes, bool, bool], list[str]]

# Up to this many files are grouped by layout on the driver; larger sets use a Spark job.
MAX_DRIVER_READ_FILES = 32

_URI, _SPLIT, _PLACE = "_uri", "_split", "_place"
_BITMAP_BITS = 32_768


class CsvLayout(NamedTuple):
    """A CSV file's layout. ``needs_cutting`` marks multiline files too large for a single task."""

    header: tuple[str, ...]
    has_line_breaks: bool
    needs_cutting: bool


# File URIs grouped by layout.
CsvFiles = Mapping[CsvLayout, Sequence[str]]


class FileListing:
    """A recursive listing of a folder, or a single file, built without opening any files."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.root = Location(spark, path).require()
        self._lines = spark.read.text(self.root.literal, recursiveFileLookup=True)
        self._top = self.root.absolute_path.rstrip("/")
        self.uri_by_path = {
            self.path_of(uri): uri for uri in sorted(self._lines.inputFiles())
        }

    def path_of(self, uri: str) -> str:
        """Return a file's path relative to the root folder."""
        return decoded_path(uri)[len(self._top) + 1 :]

    def paths_of(self, uris: Column) -> Column:
        """Return the column expression equivalent of :meth:`path_of`."""
        return F.substr(decode_path_column(uris), F.lit(len(self._top) + 2))

    def manifest(self, uris: Sequence[str], dialect: Csv = CSV) -> DataFrame:
        """Build a manifest with one row per given file; see :mod:`rowgraft.io.file_manifest`."""
        spark = self.root.spark
        if dialect.multiline is not None and is_arrow_readable(uris):
            return build_manifest_from_headers(spark, uris, dialect.multiline)
        is_full_listing = len(uris) == len(self.uri_by_path)
        manifest_df = build_manifest_from_lines(
            self._lines if is_full_listing else spark.read.text(_to_reader_paths(uris))
        )
        has_line_breaks = F.coalesce(F.lit(dialect.multiline), "has_line_breaks")
        return manifest_df.withColumn("has_line_breaks", has_line_breaks)

    def csv_files(self, wanted: PathFilter, dialect: Csv = CSV) -> CsvFiles:
        """Detect the layouts of the files whose relative path passes the ``wanted`` filter."""
        uris = [uri for path, uri in self.uri_by_path.items() if wanted(path)]
        if not uris:
            raise InputError(f"There are no files to read in {self.root}")
        uris_by_layout = self._alike(uris, dialect)
        if empty_uris := set(uris).difference(*uris_by_layout.values()):
            raise InputError(f"The file {unquote(min(empty_uris))} has no header line")

        files = defaultdict(list)
        for (line, *layout_flags), group_uris in sorted(
            uris_by_layout.items(), key=lambda group: min(group[1])
        ):
            if _is_complete_header(line, dialect):
                header = _split_header(line.decode(dialect.encoding), dialect)
                files[CsvLayout(header, *layout_flags)] += group_uris
                continue
            for uri in group_uris:
                header = _read_header_with_spark(self.root.spark, uri, dialect)
                files[
                    CsvLayout(header, has_line_breaks=True, needs_cutting=False)
                ].append(uri)
        return files

    def _alike(self, uris: Sequence[str], dialect: Csv) -> _FilesByLayout:
        spark = self.root.spark
        uris_by_layout = defaultdict(list)
        split_bytes = get_max_split_bytes(spark)
        if len(uris) > MAX_DRIVER_READ_FILES:
            # Splitting costs several times as much as reading. Skip it for files no larger than
            # the average input per core, since the other files keep the remaining cores busy.
            manifest_df = self.manifest(uris, dialect)
            bytes_per_core = (
                estimate_input_bytes(manifest_df) or 0
            ) // spark.sparkContext.defaultParallelism
            return _group_files_by_layout(
                manifest_df, uris, max(split_bytes, bytes_per_core)
            )
        if dialect.multiline is None:
            rows = self.manifest(uris, dialect).collect()
        else:
            rows = read_manifest_rows_on_driver(spark, uris, dialect.multiline)
        uri_by_path = {decoded_path(uri): uri for uri in uris}
        for path, size, line, has_breaks in rows:
            uris_by_layout[
                bytes(line), has_breaks, has_breaks and size > split_bytes
            ].append(uri_by_path[path])
        return uris_by_layout


def find_csv_files(
    spark: SparkSession,
    path: PathLike,
    wanted: PathFilter = lambda relative_path: True,
    dialect: Csv = CSV,
) -> CsvFiles:
    """Detect the layout of one file, or recursively of a folder's files that match ``wanted``."""
    return FileListing(spark, path).csv_files(wanted, dialect)


def union_csv_files(
    spark: SparkSession,
    files: CsvFiles,
    type_of: ColumnTypeResolver = lambda header: None,
    dialect: Csv = CSV,
    *,
    uri_column: str | None = None,
    row_number: str | None = None,
) -> DataFrame:
    """Union files by column name, filling missing columns with null.

    ``type_of`` maps a header name to its SQL type; columns default to string if it returns None.
    Columns with a blank header are dropped. ``uri_column`` adds each row's source file URI, and
    ``row_number`` adds a 1-based row number, with files sorted by path in code-point order.
    """
    dfs = []
    for layout, uris in files.items():
        schema = _schema(layout.header, type_of)
        blank_columns = _blank_column_names(layout.header)
        records_df, unsplit_uris = _split_multiline_files(spark, layout, uris, dialect)
        if records_df is not None:
            position = F.row_number().over(
                Window.partitionBy(SPLIT_KEY_COLUMNS).orderBy("number")
            )
            lineage = _lineage_columns(
                *map(F.col, SPLIT_KEY_COLUMNS), position, uri_column, row_number
            )
            dfs.append(
                records_df.select(_fields(schema, dialect), *lineage).drop(
                    *blank_columns
                )
            )
        if unsplit_uris:
            df = _build_csv_reader(spark, layout, dialect).csv(
                _to_reader_paths(unsplit_uris), schema
            )
            split_key = F.input_file_name(), F.input_file_block_start()
            lineage = _lineage_columns(
                *split_key, F.monotonically_increasing_id(), uri_column, row_number
            )
            dfs.append(df.select("*", *lineage).drop(*blank_columns))
    union_df = union_by_name(dfs)
    if not row_number:
        return union_df
    if find_duplicate_names([*union_df.columns, row_number]):
        raise ConfigurationError(f"The files have a column {row_number!r} already")
    sort_keys = {_URI: decode_path_column(F.col(_URI)), _SPLIT: F.col(_SPLIT)}
    return add_row_numbers(union_df, sort_keys, _PLACE, row_number)


def read_csv(
    spark: SparkSession,
    path: PathLike,
    schema: StructType | str | None = None,
    dialect: Csv = CSV,
    *,
    allow_absent: bool = False,
    row_number: str | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or a folder of them with differing columns or column order.

    ``schema`` selects and types columns by name. A column missing from every file is an error, or
    null with ``allow_absent``. Without a schema all columns are strings, so keys keep their leading
    zeros. ``row_number`` names a leading column that numbers the records in file order.
    """
    files = find_csv_files(spark, path, dialect=dialect)
    if schema is None:
        return union_csv_files(spark, files, dialect=dialect, row_number=row_number)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    df = union_csv_files(spark, files, column_types.get, dialect, row_number=row_number)
    if not allow_absent:
        require_columns(df, column_types, str(path))
    row_number_fields = [df.schema[row_number]] if row_number else []
    return df.to(StructType([*row_number_fields, *schema.toNullable()]))


def count_records(
    spark: SparkSession, files: CsvFiles, dialect: Csv = CSV
) -> DataFrame:
    """Return each file's ``uri`` and ``data_rows`` count. A multiline record counts once."""
    count_dfs = []
    for layout, uris in files.items():
        records_df, unsplit_uris = _split_multiline_files(spark, layout, uris, dialect)
        if records_df is not None:
            count_dfs.append(
                records_df.groupBy("uri").agg(F.count("*").alias("data_rows"))
            )
        if unsplit_uris:
            reader = _build_csv_reader(spark, layout, dialect).options(
                header=False, mode="PERMISSIVE"
            )
            df = reader.csv(_to_reader_paths(unsplit_uris), "first string")
            by_file = df.groupBy(F.input_file_name().alias("uri"))
            count_dfs.append(by_file.agg((F.count("*") - 1).alias("data_rows")))
    return union_by_name(count_dfs)


def read_csv_with_preamble(
    spark: SparkSession, path: PathLike, title_lines: int, dialect: Csv = CSV
) -> DataFrame:
    """Read one CSV file whose header follows ``title_lines`` preamble lines, counting blank ones.

    All columns are strings, and columns with a blank header are dropped. Records with too many or
    too few fields are an error, as is quoting that makes record boundaries ambiguous.
    """
    file = Location(spark, path).require()
    line_number, text = F.col("number"), F.col("text")
    lines_df = read_numbered_lines(spark, [file.literal], dialect, ending=None)
    header_line, has_line_breaks = lines_df.agg(
        F.max(F.when(line_number == title_lines, text)),
        F.bool_or((line_number > title_lines) & ~is_complete_record(text, dialect)),
    ).first()
    if not header_line:
        raise InputError(
            f"The file {file} has no header after its {title_lines} title lines"
        )

    records_df = lines_df.filter((line_number > title_lines) & (text != ""))
    if has_line_breaks:
        csv_lines_df = read_numbered_lines(spark, [file.literal], dialect).filter(
            line_number >= title_lines
        )
        records_df, unsafe_uris = assemble_data_records(csv_lines_df, dialect)
        # This read splits on LF only, so line numbers differ if the file uses other line endings.
        if unsafe_uris or [row.text.rstrip("\r") for row in csv_lines_df.take(1)] != [
            header_line
        ]:
            raise InputError(
                f"The quotes or line endings in {file} leave its records unclear"
            )
    header = _split_header(header_line, dialect)
    parsed_df = records_df.select(_fields(_schema(header, lambda name: None), dialect))
    return parsed_df.drop(*_blank_column_names(header))


def _group_files_by_layout(
    manifest_df: DataFrame, uris: Sequence[str], split_bytes: int
) -> _FilesByLayout:
    """Group files by layout in Spark, collecting each layout with a bitmap of its file indices."""
    indexed_paths = enumerate(map(decoded_path, uris))
    index_df = create_literal_table(
        manifest_df.sparkSession, list(indexed_paths), "place bigint, path string"
    )
    needs_splitting = F.col("has_line_breaks") & (F.col("size") > split_bytes)
    by_layout = manifest_df.join(index_df, "path").groupBy(
        "first_line",
        "has_line_breaks",
        needs_splitting,
        F.expr(f"place DIV {_BITMAP_BITS}"),
    )
    uris_by_layout = defaultdict(list)
    bitmaps_df = by_layout.agg(F.bitmap_construct_agg(F.col("place") % _BITMAP_BITS))
    for line, has_line_breaks, is_large, bucket, bitmap in bitmaps_df.collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        group_uris = (
            uris[bucket * _BITMAP_BITS + offset] for offset in np.flatnonzero(bits)
        )
        uris_by_layout[bytes(line), has_line_breaks, is_large] += group_uris
    return uris_by_layout


def _build_csv_reader(
    spark: SparkSession, layout: CsvLayout, dialect: Csv
) -> DataFrameReader:
    return spark.read.options(**dialect.read_options()).option(
        "multiLine", layout.has_line_breaks
    )


def _split_multiline_files(
    spark: SparkSession, layout: CsvLayout, uris: Sequence[str], dialect: Csv
) -> tuple[DataFrame | None, Sequence[str]]:
    """Return records from large multiline files that split safely, and the URIs left to Spark."""
    if not layout.needs_cutting:
        return None, uris
    lines_df = read_numbered_lines(spark, _to_reader_paths(uris), dialect)
    records_df, unsafe_uris = assemble_data_records(lines_df, dialect)
    for uri in unsafe_uris:
        logger.warning(
            "%s is too irregular to split, and is read by one task", unquote(uri)
        )
    return records_df, sorted(unsafe_uris)


def _fields(schema: str, dialect: Csv) -> Column:
    options = {**dialect.field_options(), "mode": "FAILFAST"}
    # Wrapping from_csv in a generator parses each record once instead of once per column.
    return F.inline(F.array(F.from_csv("text", schema, options)))


def _lineage_columns(
    uri: Column,
    split: Column,
    position: Column,
    uri_column: str | None,
    row_number: str | None,
) -> list[Column]:
    """Return the lineage columns needed for ``uri_column`` and ``row_number``, if requested."""
    ordering_columns = uri.alias(_URI), split.alias(_SPLIT), position.alias(_PLACE)
    return [
        *([uri.alias(uri_column)] if uri_column else []),
        *(ordering_columns if row_number else []),
    ]


def _is_complete_header(line: bytes, dialect: Csv) -> bool:
    """Return False for a blank first line, a multiline header, or a wide encoding like UTF-16."""
    is_wide_encoding = len("\n".encode(dialect.encoding)) > 1
    return bool(line) and line.count(b'"') % 2 == 0 and not is_wide_encoding


def _split_header(line: str, dialect: Csv) -> tuple[str, ...]:
    return tuple(next(csv.reader([line], delimiter=dialect.separator)))


def _read_header_with_spark(
    spark: SparkSession, uri: str, dialect: Csv
) -> tuple[str, ...]:
    records_df = spark.read.options(**dialect.read_options()).csv(
        _to_reader_paths([uri]), header=False
    )
    return tuple(name or "" for name in records_df.first() or ())


def _blank_column_names(header: Sequence[str]) -> list[str]:
    return [f"_blank_{index}" for index, name in enumerate(header) if not name.strip()]


def _schema(header: Sequence[str], type_of: ColumnTypeResolver) -> str:
    placeholder_names = iter(_blank_column_names(header))
    names = [name if name.strip() else next(placeholder_names) for name in header]
    if duplicates := find_duplicate_names(names):
        raise InputError(f"These headers come more than once in a file: {duplicates}")
    types = [(name.strip() and type_of(name)) or "string" for name in header]
    return ", ".join(
        f"{quoted(name)} {sql_type}"
        for name, sql_type in zip(names, types, strict=True)
    )


def _to_reader_paths(uris: Iterable[str]) -> list[str]:
    return [escape_glob(unquote(uri)) for uri in uris]
