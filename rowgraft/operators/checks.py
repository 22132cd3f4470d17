"""Data quality checks on join keys, each available as a report and as a validator that raises."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.errors import DuplicateKeyError, LookupSizeError, MissingKeyError
from rowgraft.functions.keys import has_key, is_missing, require_matching_types
from rowgraft.functions.names import Names, quote_identifiers, normalize_names
from rowgraft.operators.skew import record_count_expr

# Maximum number of offending keys in an error message. The reports list all of them.
MAX_KEYS_IN_MESSAGE = 20


def missing_key_report(
    dataset: DataFrame, keys_by_source: Mapping[str, Names]
) -> DataFrame:
    """Report ``missing_rows`` and ``total_rows`` per ``source`` and ``key_column`` in one scan."""
    key_stats = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(name).alias("key_column"),
            F.count_if(is_missing(dataset, name)).alias("missing_rows"),
            F.count("*").alias("total_rows"),
        )
        for source, keys in keys_by_source.items()
        for name in normalize_names(keys)
    ]
    return dataset.agg(F.array(*key_stats).alias("lines")).select(F.inline("lines"))


def count_missing_keys(dataset: DataFrame, keys: Names) -> dict[str, int]:
    """Count the records with a missing value per key column, omitting columns that have none."""
    keys = normalize_names(keys)
    missing_exprs = (
        F.when(is_missing(dataset, name), record_count_expr(dataset)) for name in keys
    )
    counts = dataset.agg(*map(F.sum, missing_exprs)).first() if keys else ()
    return {name: count for name, count in zip(keys, counts, strict=True) if count}


def require_complete_keys(dataset: DataFrame, keys: Names) -> None:
    """Raise ``MissingKeyError`` with per-column counts if any record has a missing key."""
    if counts := count_missing_keys(dataset, keys):
        raise MissingKeyError(counts)


def find_duplicate_keys(df: DataFrame, keys: Names) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``source_rows``."""
    return _count_rows_per_key(df, normalize_names(keys), "source_rows").filter(
        "source_rows > 1"
    )


def duplicate_key_report(
    source_df: DataFrame, requests: DataFrame, keys: Names
) -> DataFrame:
    """Report requested keys that would fan out a join, with ``source_rows`` and ``dataset_rows``.

    Duplicate keys that no record requests are harmless and are excluded.
    """
    keys = normalize_names(keys)
    require_matching_types(source_df, requests, keys)
    return find_duplicate_keys(source_df, keys).join(
        _count_rows_per_key(requests, keys, "dataset_rows"), [*keys]
    )


def require_unique_keys(
    source: str, source_df: DataFrame, requests: DataFrame, keys: Names
) -> None:
    """Raise ``DuplicateKeyError`` if a requested key matches more than one source row."""
    keys = normalize_names(keys)
    if examples := collect_example_keys(
        duplicate_key_report(source_df, requests, keys), keys
    ):
        raise DuplicateKeyError(source, keys, examples)


def lookup_size_report(
    source_df: DataFrame, requests: DataFrame, keys: Names
) -> DataFrame:
    """Return one row with ``requested_rows``, matching ``returned_rows`` and a ``too_many`` flag."""
    keys = normalize_names(keys)
    require_matching_types(source_df, requests, keys)
    request_counts = _count_rows_per_key(requests, keys, "requested_rows")
    joined_counts = request_counts.join(
        _count_rows_per_key(source_df, keys, "returned_rows"), [*keys], "left"
    )
    totals = joined_counts.agg(
        F.coalesce(F.sum("requested_rows"), F.lit(0)).alias("requested_rows"),
        F.coalesce(F.sum("returned_rows"), F.lit(0)).alias("returned_rows"),
    )
    return totals.withColumn(
        "too_many", F.col("returned_rows") > F.col("requested_rows")
    )


def require_lookup_size(
    source: str, source_df: DataFrame, requests: DataFrame, keys: Names
) -> None:
    """Raise ``LookupSizeError`` if the source returns more rows than were requested."""
    sizes = lookup_size_report(source_df, requests, keys).first()
    if sizes.too_many:
        raise LookupSizeError(source, sizes.requested_rows, sizes.returned_rows)


def collect_example_keys(report_df: DataFrame, keys: Sequence[str]) -> list[tuple]:
    """Collect the first few keys of a report, in sorted order, for an error message."""
    key_cols = quote_identifiers(keys)
    return [
        tuple(row)
        for row in report_df.select(key_cols)
        .orderBy(key_cols)
        .take(MAX_KEYS_IN_MESSAGE)
    ]


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    keyed_df = df.filter(has_key(df, keys))
    return keyed_df.groupBy(quote_identifiers(keys)).agg(
        F.sum(record_count_expr(df)).alias(count_col)
    )
