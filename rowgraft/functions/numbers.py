"""Parsing and validation of numeric strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowgraft.functions.names import column

# An optional sign, digits, and an optional fractional part.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number, ignoring surrounding spaces. Return null if it is invalid.

    This is stricter than a cast, which would let ``NaN``, ``Infinity`` and ``1e2`` into averages.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed).cast("double")


def measure(df: DataFrame, name: str) -> Column:
    """Convert a column to double for averaging. Strings that are not plain numbers become null."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_number(column(name))
    return column(name).cast("double")


def number_status(text: Column) -> Column:
    """Classify a string as ``missing`` (null or blank), ``ok`` (parseable) or ``rejected``."""
    trimmed = F.trim(text)
    return (
        F.when(text.isNull() | (trimmed == ""), "missing")
        .when(trimmed.rlike(NUMBER_PATTERN), "ok")
        .otherwise("rejected")
    )


def bit_length(number: Column) -> Column:
    """Return the number of binary digits in an integer: 1 for zero and 64 for negative values."""
    return F.length(F.bin(number))
