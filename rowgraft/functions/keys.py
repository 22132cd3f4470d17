"""Join key validation."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import column


def is_missing(df: DataFrame, name: str) -> Column:
    """Check for null, or NaN in a floating-point column. Empty strings are not missing."""
    value = column(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def has_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Check that every key column has a value."""
    return reduce(operator.and_, (~is_missing(df, name) for name in keys))


def missing_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an array of the names of the key columns whose value is missing in each row."""
    missing_names = (F.when(is_missing(df, name), F.lit(name)) for name in keys)
    return F.array_compact(F.array(*missing_names).cast("array<string>"))


def require_matching_types(
    lookup_df: DataFrame, records_df: DataFrame, keys: Sequence[str]
) -> None:
    """Reject join keys that need an implicit cast that could fail or cause false matches.

    For example, the strings ``1`` and ``01`` are distinct keys, but both would match the number 1.
    """
    for key in keys:
        lookup_type = lookup_df.schema[key].dataType
        record_type = records_df.schema[key].dataType
        if not _is_safely_comparable(lookup_type, record_type):
            raise ConfigurationError(
                f"The key {key!r} is {record_type.simpleString()} in the records but "
                f"{lookup_type.simpleString()} where it is looked up; give both the same type"
            )


def _is_safely_comparable(lookup_type: DataType, record_type: DataType) -> bool:
    if isinstance(lookup_type, NumericType) and isinstance(record_type, NumericType):
        is_exact = isinstance(lookup_type, (LongType, DecimalType))
        return not (is_exact and isinstance(record_type, (DoubleType, FloatType)))
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    if isinstance(lookup_type, temporal_types) and isinstance(
        record_type, temporal_types
    ):
        return True
    return len({lookup_type.simpleString(), record_type.simpleString()} - {"void"}) <= 1
