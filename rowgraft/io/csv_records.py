"""Parse multiline CSV files into records, processing all input splits in parallel.

A line ends inside a quoted value if an odd number of quotes precede the line ending. Quotes are
counted per split, and a cumulative sum over a file's splits gives each split its initial state.
Only lines of the same record are ever grouped together. The records match those that Spark's
reader produces in a single task; files for which this cannot be guaranteed are excluded.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rowgraft.io.formats import Csv
from rowgraft.io.scratch import materialize_for_session

SPLIT_KEY_COLUMNS = ["uri", "split"]

# Spark's single-record parser treats this character as the end of a record.
RECORD_TERMINATOR = "\uffff"


class ParsedRecords(NamedTuple):
    """Records with the schema of :func:`read_numbered_lines`, and the URIs of excluded files."""

    records: DataFrame
    unsafe_uris: set[str]


def is_complete_record(line: Column, dialect: Csv) -> Column:
    """True if every quoted value is closed. Unquoted values may contain stray quotes."""
    separator = rf"\x{{{ord(dialect.separator):x}}}"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"\r?|(?!")[^{separator}]*+)'
    return line.rlike(rf"\A(?:{field_pattern}{separator})*+{field_pattern}\z")


def has_odd_quotes(line: Column) -> Column:
    """True if a line has an odd number of quotes, so it opens or closes a multiline value."""
    quote_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit('"'), F.lit(""))
    )
    return quote_count % 2 == 1


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], dialect: Csv, ending: str | None = "\n"
) -> DataFrame:
    """Read each line's ``text``, file ``uri``, ``split`` and ``number`` (increasing per split).

    When reading a single file, the numbers in its first split are consecutive from 0. If
    ``ending`` is ``None``, a carriage return also terminates a line.
    """
    return spark.read.text(list(paths), lineSep=ending).select(
        F.input_file_name().alias("uri"),
        F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.decode(F.col("value").cast("binary"), dialect.charset).alias("text"),
    )


def assemble_data_records(lines: DataFrame, dialect: Csv) -> ParsedRecords:
    """Assemble lines into records, skipping the header line of each file.

    A file is excluded if its lines could be merged incorrectly, for example after a stray quote.
    """
    text = F.col("text")
    lines = materialize_for_session(lines.withColumns(_line_flags(text, dialect)))
    unsafe_uris = _find_unsplittable_files(lines)

    is_header = (F.col("split") == 0) & (
        F.row_number().over(_running_split_window()) == 1
    )
    # Spark's reader detects a file's line ending from its header and normalizes it to a line feed.
    has_crlf = F.col("header_has_return") & F.col("has_return")
    data_lines = (
        _with_cumulative_quote_toggles(lines, ~F.col("uri").isin(list(unsafe_uris)))
        .withColumn("is_header", is_header)
        .filter("NOT is_header")
        .withColumn(
            "text", F.when(has_crlf, F.left(text, F.length(text) - 1)).otherwise(text)
        )
    )
    is_single_line = (F.col("turns") == 0) & (F.col("turns_so_far") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "text")))
    multiline_df = (
        data_lines.filter(~is_single_line)
        .groupBy("uri", F.ceil(F.col("turns_so_far") / 2))
        .agg(sorted_lines.alias("lines"))
        .selectExpr(
            "uri", "lines[0].split", "lines[0].number", r"array_join(lines.text, '\n')"
        )
    )
    single_line_df = data_lines.filter(is_single_line & (text != ""))
    return ParsedRecords(
        single_line_df.select(*SPLIT_KEY_COLUMNS, "number", "text").union(multiline_df),
        unsafe_uris,
    )


def _line_flags(text: Column, dialect: Csv) -> dict[str, Column]:
    """Build per-line flags, such as whether a line is valid starting inside or outside quotes."""
    toggles_quote = has_odd_quotes(text)
    quote = F.lit('"')
    # This suffix closes a quoted value, but opens one after a stray quote.
    closing_suffix = dialect.separator + '"'
    record_if_outside = F.concat_ws("", text, F.when(toggles_quote, closing_suffix))
    record_if_inside = F.concat_ws(
        "", quote, text, F.when(~toggles_quote, closing_suffix)
    )
    return {
        "turns": toggles_quote.cast("int"),
        "fits_outside": ~text.contains(quote)
        | is_complete_record(record_if_outside, dialect),
        "fits_inside": ~text.contains(quote)
        | is_complete_record(record_if_inside, dialect),
        "has_return": text.endswith("\r"),
        "has_inner_return": F.instr(text, "\r").between(1, F.length(text) - 1),
        "has_record_end": text.contains(RECORD_TERMINATOR),
    }


def _running_split_window() -> WindowSpec:
    return (
        Window.partitionBy(SPLIT_KEY_COLUMNS)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_cumulative_quote_toggles(lines: DataFrame, condition: Column) -> DataFrame:
    """Add a per-file running count of the lines that open or close a multiline value.

    Only lines matching ``condition`` are kept. For each file, it must match either all of the
    lines that toggle the quote state or none of them.
    """
    per_split = lines.groupBy(SPLIT_KEY_COLUMNS).agg(
        F.sum("turns").alias("turns"),
        F.min_by("has_return", "number").alias("has_return"),
    )
    file_window = Window.partitionBy("uri").orderBy("split")
    split_offsets = per_split.select(
        *SPLIT_KEY_COLUMNS,
        (F.sum("turns").over(file_window) - F.col("turns")).alias("earlier"),
        F.first("has_return").over(file_window).alias("header_has_return"),
    )
    lines_with_offsets = lines.join(split_offsets, SPLIT_KEY_COLUMNS).filter(condition)
    cumulative_toggles = F.col("earlier") + F.sum("turns").over(_running_split_window())
    return lines_with_offsets.withColumn("turns_so_far", cumulative_toggles)


def _find_unsplittable_files(lines: DataFrame) -> set[str]:
    """Find files with an unclosed value, a stray quote, or line endings Spark would not split on."""
    lacks_return = F.col("header_has_return") & ~F.col("has_return")
    needs_check = (
        F.expr("turns = 1 OR NOT (fits_outside AND fits_inside)") | lacks_return
    )
    is_well_formed = F.expr(
        "if((turns_so_far - turns) % 2 = 1, fits_inside, fits_outside)"
    )
    line_checks = (
        _with_cumulative_quote_toggles(lines, needs_check)
        .groupBy("uri")
        .agg(
            F.bool_or(~is_well_formed).alias("has_misfit"),
            F.count_if(lacks_return & (F.col("turns_so_far") % 2 == 0)).alias(
                "bare_ends"
            ),
        )
    )
    is_unsafe = (
        F.bool_or("has_record_end")
        | (F.sum("turns") % 2 == 1)
        | F.min_by("has_inner_return", F.when(F.col("split") == 0, F.col("number")))
    )
    ends_without_return = F.max_by(
        ~F.col("has_return"), F.struct("split", "number")
    ).cast("int")
    file_checks = lines.groupBy("uri").agg(
        is_unsafe.alias("is_unsafe"), ends_without_return.alias("ends_bare")
    )
    all_checks = file_checks.join(line_checks, "uri", "left")
    unsafe_files = all_checks.filter("is_unsafe OR has_misfit OR bare_ends > ends_bare")
    return {uri for (uri,) in unsafe_files.select("uri").collect()}
