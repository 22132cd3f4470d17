"""Conform the columns of an input file to a table's schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.errors import InputError
from rowgraft.functions.names import Names, normalize_names, column, require_columns

# Candidate types for string columns, in order of preference, and the pattern each must match.
# Numbers with a leading zero, or too many digits to stay exact, are codes and remain strings.
TYPE_PATTERNS = {
    "bigint": r"\A-?(0|[1-9][0-9]*)\z",
    "double": r"\A-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def conform_columns(
    df: DataFrame,
    source_name: str,
    *,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    drop_if_present: Iterable[str] = (),
) -> DataFrame:
    """Drop and rename the given columns, leaving all others unchanged.

    A missing column in ``drop`` is an error, since it indicates an upstream schema change.
    Missing columns in ``rename`` and ``drop_if_present`` are ignored.
    """
    require_columns(df, drop, source_name)
    pruned_df = df.drop(*drop, *drop_if_present)
    return (
        pruned_df.toDF(*(rename.get(name, name) for name in pruned_df.columns))
        if rename
        else pruned_df
    )


def rename_by_position(
    df: DataFrame, source_name: str, names: Sequence[str]
) -> DataFrame:
    """Rename columns by position, for files whose headers change with every release."""
    if len(df.columns) != len(names):
        raise InputError(
            f"{source_name} should have {len(names)} columns left, not {df.columns}"
        )
    return df.toDF(*names)


def infer_types(df: DataFrame, keep: Names = ()) -> DataFrame:
    """Cast each string column not in ``keep`` to the first type that matches all of its values.

    This costs one extra scan compared with an explicit schema.
    """

    def matches_type(name: str, dtype: str) -> Column:
        value = column(name)
        is_valid = value.rlike(TYPE_PATTERNS[dtype]) & value.try_cast(dtype).isNotNull()
        return F.bool_and(F.when(value.isNotNull(), is_valid))

    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in normalize_names(keep)
    ]
    if not string_cols:
        return df
    candidates = [
        [F.when(matches_type(name, dtype), dtype) for dtype in TYPE_PATTERNS]
        for name in string_cols
    ]
    inferred_types = df.agg(*(F.coalesce(*exprs) for exprs in candidates)).first()
    return df.withColumns(
        {
            name: column(name).cast(dtype)
            for name, dtype in zip(string_cols, inferred_types, strict=True)
            if dtype
        }
    )
