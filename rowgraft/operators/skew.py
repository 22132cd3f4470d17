"""Skew handling: detect and salt hot keys so that no single task gets a large share of a dataset."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowgraft.functions.names import quote_identifiers, column
from rowgraft.operators.sizes import has_few_rows
from rowgraft.session import get_shuffle_partitions

SALT = "_salt"
# Column in pre-aggregated requests that holds the number of records each row represents.
RECORD_COUNT = "_counted_records"
_KEY_HASH = "_fingerprint"

# Bounds on how many of the most frequent keys are tracked, which scales with the partition count.
# Even at the upper bound, each task's sketch stays under a megabyte.
MIN_TRACKED_ITEMS = 1000
MAX_TRACKED_ITEMS = 16_000
# Per-task sketches are merged in two stages; the first stage uses this many groups.
SKETCH_MERGE_PARTITIONS = 256

# Types whose values are deterministic across task retries, unlike e.g. a sum of doubles.
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)


class SaltedJoinInputs(NamedTuple):
    """Both sides of a join and their join keys, including the salt column if there is one."""

    dataset: DataFrame
    table: DataFrame
    keys: list[str]


def approx_top_values(
    df: DataFrame, value: Column, k: int = MIN_TRACKED_ITEMS
) -> DataFrame:
    """Return the approximate top ``k`` non-null values by frequency.

    The columns are ``value``, ``estimated_rows`` and ``total_rows`` (the total non-null count).
    This takes one scan and shuffles only fixed-size sketches. Each estimate is off by less than
    ``total_rows / k``, and every value more frequent than twice that is included.
    """
    capacity = 3 * k
    values = df.select(value.alias("value"), F.spark_partition_id().alias("task"))
    sketches = (
        values.filter("value IS NOT NULL")
        .groupBy(F.col("task") % SKETCH_MERGE_PARTITIONS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
            F.count("*").alias("total_rows"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    # Group by a constant so that empty input returns no rows; a global aggregate would fail on it.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(top_k_sql).alias("top"), F.sum("total_rows").alias("total_rows")
    )
    return merged.select(F.inline("top").alias("value", "estimated_rows"), "total_rows")


def count_records_by_key(dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count records per distinct key. The result can replace the dataset in checks and salting."""
    return dataset.groupBy(quote_identifiers(keys)).agg(
        F.count("*").alias(RECORD_COUNT)
    )


def record_count_expr(requests: DataFrame) -> Column:
    """Return an expression for the number of records that each row of ``requests`` represents."""
    return F.col(RECORD_COUNT) if RECORD_COUNT in requests.columns else F.lit(1)


class HotKeys:
    """The keys, including null, with enough records to overload a task. Falsy if there are none.

    ``requests`` contains the dataset's keys and is cheaper to scan.
    """

    def __init__(
        self,
        dataset: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        requests: DataFrame,
    ):
        self._keys, self._by_salts = list(keys), {}
        request_keys = requests.select(quote_identifiers(keys))
        if not has_few_rows(
            dataset if RECORD_COUNT in requests.columns else request_keys
        ):
            common_schema = request_keys.union(
                table.select(quote_identifiers(keys))
            ).schema
            self._fingerprint = F.xxhash64(
                *(column(field.name).cast(field.dataType) for field in common_schema)
            )
            self._by_salts = _group_hot_keys_by_salt_count(requests, self._fingerprint)

    def __bool__(self) -> bool:
        return bool(self._by_salts)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return (
            self._salted(df, lambda num_salts: num_salts)
            .filter(F.col(SALT) > 1)
            .drop(SALT)
        )

    def mark(self) -> Column:
        """Return an expression for the row's key hash if the key is hot, and null otherwise."""
        hot_key_hashes = [
            key_hash
            for key_hashes in self._by_salts.values()
            for key_hash in key_hashes
        ]
        return F.when(self._fingerprint.isin(hot_key_hashes), self._fingerprint)

    def salted(self, dataset: DataFrame, table: DataFrame) -> SaltedJoinInputs:
        """Salt the records of each hot key and replicate its few table rows for every salt value."""
        if not self:
            return SaltedJoinInputs(dataset, table, self._keys)
        return SaltedJoinInputs(
            self._salted(
                dataset,
                lambda num_salts: F.pmod(_salt_hash(dataset, self._keys), num_salts),
            ),
            self._salted(
                table, lambda num_salts: F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
            [*self._keys, SALT],
        )

    def _salted(self, df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN {_KEY_HASH} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)}) THEN {num_salts}"
            for num_salts, key_hashes in self._by_salts.items()
        )
        salt = salt_fn(F.expr(f"CASE {when_clauses} ELSE 1 END"))
        hashed_df = df.withColumn(_KEY_HASH, self._fingerprint)
        return hashed_df.withColumn(SALT, salt).drop(_KEY_HASH)


def salt_hot_keys(
    dataset: DataFrame, table: DataFrame, keys: Sequence[str], requests: DataFrame
) -> SaltedJoinInputs:
    """Salt hot keys for a shuffle that co-locates each dataset row with its key's ``table`` rows."""
    return HotKeys(dataset, table, keys, requests).salted(dataset, table)


def repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition rows by their values, so that a retried task partitions them the same way."""
    partition_columns = _exact_type_columns(df)
    return (
        df.repartition(num_partitions, *map(column, partition_columns))
        if partition_columns
        else df
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key before a step that is far more expensive than its input size suggests.

    Without an explicit count, Spark would coalesce partitions by size into a few very long tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *map(column, keys))


def _group_hot_keys_by_salt_count(
    requests: DataFrame, key_hash_col: Column
) -> dict[int, list[int]]:
    """Group hot key hashes by the number of salts they need.

    That number is the power of two that splits a key into at most half an average partition per salt.
    """
    num_half_partitions = 2 * get_shuffle_partitions(requests.sparkSession)
    top_k = min(max(2 * num_half_partitions, MIN_TRACKED_ITEMS), MAX_TRACKED_ITEMS)
    load = F.ceil(
        F.col("estimated_rows") * num_half_partitions / F.col("total_rows")
    ).alias("load")
    if RECORD_COUNT in requests.columns:
        grouped = requests.groupBy(key_hash_col.alias("value"))
        counts = grouped.agg(F.sum(RECORD_COUNT).alias("estimated_rows"))
        counts = counts.withColumn(
            "total_rows", requests.agg(F.sum(RECORD_COUNT)).scalar()
        )
    else:
        counts = approx_top_values(requests, key_hash_col, top_k)
    hot_keys_df = (
        counts.select("value", load).filter("load > 1").orderBy(F.desc("load"))
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, min_salts in hot_keys_df.take(top_k):
        hashes_by_salt_count[2 ** (min_salts - 1).bit_length()].append(key_hash)
    return hashes_by_salt_count


def _salt_hash(dataset: DataFrame, keys: Sequence[str]) -> Column:
    """Return a deterministic hash that varies across rows with the same key.

    It hashes the first exact-typed non-key column, usually an ID, and the partition ID, which
    separates even identical rows. Unlike a random salt it is stable when a lost task is retried,
    so no row is dropped or duplicated.
    """
    non_key_columns = [
        column(name) for name in _exact_type_columns(dataset) if name not in keys
    ]
    return F.hash(F.spark_partition_id(), *non_key_columns[:1])


def _exact_type_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
