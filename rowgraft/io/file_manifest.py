"""Build a manifest of per-file metadata for large numbers of text files on the executors.

A manifest has one row per non-empty file: its absolute ``path`` within the file system, its
``size``, its ``first_line`` and whether it ``has_line_breaks`` inside quoted values.
"""

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.io.csv_records import has_odd_quotes
from rowgraft.io.location import Location
from rowgraft.io.tables import create_literal_table
from rowgraft.operators.skew import repartition_by_keys
from rowgraft.session import run_concurrently

# Extensions of compressed files that use Hadoop-specific framing, which Arrow cannot read.
HADOOP_ONLY_EXTENSIONS = (".deflate", ".lz4", ".snappy", ".zstd", ".gzip")


def decoded_path(uri: str) -> str:
    """Return the URL-decoded path of a URI, without scheme or host."""
    return unquote(urlsplit(uri).path)


def decode_path_column(uri: Column) -> Column:
    """Column version of :func:`decoded_path`. Plus signs are preserved, not decoded as spaces."""
    return F.url_decode(
        F.replace(F.parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )


def build_manifest_from_lines(lines: DataFrame) -> DataFrame:
    """Build the manifest for files read as text, in a single pass over all their lines."""
    position = F.when(
        F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()
    )
    numbered_lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        "value",
        position.alias("position"),
    )
    # Using collect_set (at most two flags) instead of max avoids sorting the lines.
    per_file = numbered_lines.groupBy(
        "file_path", F.col("file_size").alias("size")
    ).agg(
        F.min_by("value", "position").cast("binary").alias("first_line"),
        F.array_max(F.collect_set(has_odd_quotes(F.col("value")))).alias(
            "has_line_breaks"
        ),
    )
    return per_file.select(
        decode_path_column(F.col("file_path")).alias("path"), *per_file.columns[1:]
    )


def build_manifest_from_headers(
    spark: SparkSession, uris: Sequence[str], has_line_breaks: bool
) -> DataFrame:
    """Build the manifest by reading only the first line of each file on the executors.

    The files must satisfy :func:`is_arrow_readable`.
    """

    # This function does not depend on rowgraft, so the executors do not need it installed.
    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, prefix = None, ""
        for batch in batches:
            paths, sizes, lines = [], [], []
            for uri in batch["uri"].to_pylist():
                paths.append(unquote(urlsplit(uri).path))
                if file_system is None:
                    file_system, full_path = fs.FileSystem.from_uri(uri)
                    prefix = full_path.removesuffix(paths[-1])
                sizes.append(file_system.get_file_info(prefix + paths[-1]).size)
                stream = file_system.open_input_stream(prefix + paths[-1])
                with io.TextIOWrapper(stream, "latin-1") as reader:
                    line = reader.readline().encode("latin-1")
                lines.append(
                    line.removeprefix(codecs.BOM_UTF8).rstrip(b"\n") if line else None
                )
            columns = zip([paths, sizes, lines], [pa.string(), pa.int64(), pa.binary()])
            yield pa.record_batch(
                [pa.array(*column) for column in columns], ["path", "size", "line"]
            )

    uris_df = create_literal_table(
        spark, [(_arrow_uri(uri),) for uri in uris], "uri string"
    )
    schema = "path string, size bigint, line binary"
    headers_df = (
        repartition_by_keys(uris_df, ["uri"])
        .mapInArrow(read_headers, schema)
        .dropna(subset="line")
    )
    line_breaks_flag = F.lit(has_line_breaks).alias("has_line_breaks")
    return headers_df.select(
        "path", "size", F.col("line").alias("first_line"), line_breaks_flag
    )


def is_arrow_readable(uris: Sequence[str]) -> bool:
    """Return whether Arrow can access the files' file system and decompress all of them."""
    try:
        file_system, path = fs.FileSystem.from_uri(_arrow_uri(uris[0]))
        file_exists = file_system.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False
    return file_exists and not any(uri.endswith(HADOOP_ONLY_EXTENSIONS) for uri in uris)


def read_manifest_rows_on_driver(
    spark: SparkSession, uris: Sequence[str], has_line_breaks: bool
) -> list[tuple]:
    """Build manifest rows for a few files from their first lines, without running a Spark job."""

    def read_manifest_row(uri: str) -> tuple | None:
        file = Location(spark, unquote(uri))
        if (line := file.first_line()) is None:
            return None
        return (
            decoded_path(uri),
            file.size(),
            line.removeprefix(codecs.BOM_UTF8),
            has_line_breaks,
        )

    return list(
        filter(
            None,
            run_concurrently(spark, [partial(read_manifest_row, uri) for uri in uris]),
        )
    )


def _arrow_uri(uri: str) -> str:
    """Convert a URI for Arrow, which uses the ``s3`` scheme for S3 and accepts only ASCII."""
    return quote(re.sub("^s3[an]:", "s3:", uri), safe="%:/@")
