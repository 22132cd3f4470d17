"""Abbreviate long headers to short column names, and build a data dictionary that maps them back.

These functions operate on a header table with columns ``table_name``, ``column_no`` and ``label``.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.errors import InputError
from rowgraft.functions.names import find_duplicate_names
from rowgraft.io.tables import create_literal_table

# Downstream databases that the tables may be published to truncate longer identifiers.
MAX_NAME_LENGTH = 60


@dataclass(frozen=True)
class NamingRule:
    """A header abbreviation function, with overrides for specific abbreviated names."""

    variant: str
    abbreviate: Callable[[Column], Column]
    overrides: Mapping[str, str] = field(default_factory=dict)


def build_header_table(
    spark: SparkSession, headers: Mapping[str, Sequence[str]], kept: Collection[str]
) -> DataFrame:
    """Return one row per ``kept`` header of each table, with its 1-based position in the file."""
    rows = [
        (table_name, position, label)
        for table_name, labels in headers.items()
        for position, label in enumerate(labels, start=1)
        if label in kept
    ]
    return create_literal_table(
        spark, rows, "table_name string, column_no int, label string"
    )


def build_data_dictionary(headers: DataFrame, rule: NamingRule) -> DataFrame:
    """Add the ``short_name`` of each header."""
    dictionary = headers.withColumn("short_name", rule.abbreviate(F.col("label")))
    return (
        dictionary.replace(dict(rule.overrides), subset="short_name")
        if rule.overrides
        else dictionary
    )


def validate_short_names(dictionary: DataFrame) -> dict[str, list[str]]:
    """Return each table's short names in column order. Raise if any are duplicated or too long."""
    names_by_table = defaultdict(list)
    entries = dictionary.select("table_name", "column_no", "short_name").collect()
    for table_name, _, name in sorted(entries):
        names_by_table[table_name].append(name)
    for table_name, short_names in names_by_table.items():
        if duplicates := find_duplicate_names(short_names):
            raise InputError(
                f"The headers of {table_name} give repeated short names: {duplicates}"
            )
        if too_long := [name for name in short_names if len(name) > MAX_NAME_LENGTH]:
            raise InputError(
                f"The headers of {table_name} give names over {MAX_NAME_LENGTH} characters: {too_long}"
            )
    return dict(names_by_table)


def header_report(
    headers: DataFrame, rules: Sequence[NamingRule], by: str
) -> DataFrame:
    """Report whether each rule, ignoring overrides, yields valid names for each header group."""
    label = F.col("label")
    variants = [
        F.struct(
            F.lit(rule.variant).alias("variant"), rule.abbreviate(label).alias("name")
        )
        for rule in rules
    ]
    counts = (
        headers.select(by, F.inline(F.array(*variants)))
        .groupBy(by, "variant")
        .agg(
            F.count("*").alias("headers"),
            F.count_distinct("name").alias("distinct_names"),
            F.max(F.length("name")).alias("longest"),
        )
    )
    is_valid = (F.col("headers") == F.col("distinct_names")) & (
        F.col("longest") <= MAX_NAME_LENGTH
    )
    return counts.withColumn("accepted", is_valid)
