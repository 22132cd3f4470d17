"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from rowgraft.functions.keys import has_key, require_matching_types
from rowgraft.functions.names import Names, quote_identifiers, normalize_names, column
from rowgraft.io.keyed_tables import KeyedView, KeyedTable, cast_request_keys
from rowgraft.io.scratch import materialize, materialize_for_session
from rowgraft.operators.sizes import has_few_rows, is_broadcastable
from rowgraft.operators.skew import SALT, HotKeys, repartition_by_keys, salt_hot_keys
from rowgraft.session import get_shuffle_partitions

_ASKED, _HELD, _HOME = "_asked", "_held", "_home"


@dataclass(eq=False)
class Lookup:
    """A lookup table that is unique on ``keys``.

    If the table is ``stored`` by these keys and too large to broadcast, a dataset with few keys
    reads only the matching pages, and one with many is shuffled to match the table's buckets. With
    ``reuse``, any other large table is first stored in the same layout, once for all datasets.
    """

    table: DataFrame
    keys: tuple[str, ...]
    reuse: bool = False
    stored: KeyedView | None = None
    _extended: dict[tuple, Self] = field(default_factory=dict, init=False, repr=False)

    @property
    def added(self) -> set[str]:
        """The non-key columns that the join adds."""
        return set(self.table.columns) - set(self.keys)

    def attach(
        self,
        dataset: DataFrame,
        requests: DataFrame | None = None,
        *,
        widens: bool = False,
    ) -> DataFrame:
        """Left-join the table; see :func:`lookup_join`."""
        table = self.table
        requests = dataset if requests is None else requests
        if (self.stored or self.reuse) and not is_broadcastable(table):
            require_matching_types(table, requests, self.keys)
            stored = self.stored or self._copy
            if (pruned := stored.part_for(requests)) is not None:
                table = materialize(filter_bucketed_table(pruned, requests, self.keys))
            elif self.reuse:
                table = filter_bucketed_table(stored.rows, requests, self.keys)
            elif _can_join_on_buckets(stored, dataset):
                return _bucketed_join(dataset, stored, requests)
            elif (stored.common_buckets or 1) > 1:
                # Spark would otherwise limit the join's parallelism to the table's few buckets.
                table = repartition_by_keys(table, self.keys)
        return lookup_join(dataset, table, self.keys, requests=requests, widens=widens)

    def extended_by(self, dependents: Sequence[Self]) -> Self:
        """Return this lookup pre-joined with its dependent lookups, cached for later datasets."""
        if not dependents:
            return self
        if tuple(dependents) not in self._extended:
            joined = materialize_for_session(join_lookup_chain(self.table, dependents))
            self._extended[tuple(dependents)] = Lookup(joined, self.keys, self.reuse)
        return self._extended[tuple(dependents)]

    @cached_property
    def _copy(self) -> KeyedTable:
        return KeyedTable.for_session(self.table, self.keys)


def lookup_join(
    dataset: DataFrame,
    table: DataFrame,
    keys: Names,
    how: str = "left",
    requests: DataFrame | None = None,
    *,
    widens: bool = False,
) -> DataFrame:
    """Join a table with one row, or a small bounded number, per key. Dataset columns come first.

    A table within the broadcast threshold is joined without shuffling the dataset. A larger one is
    prefiltered to the requested keys if there are few; otherwise the hot keys are salted.
    ``requests`` may replace the dataset where only its keys are needed. Set ``widens`` if the join
    makes each row many times larger.
    """
    keys = normalize_names(keys)
    requests = dataset if requests is None else requests
    require_matching_types(table, requests, keys)
    left = dataset
    right = table
    join_keys = list(keys)
    if not is_broadcastable(table):
        left, right, join_keys = salt_hot_keys(
            dataset, prefilter_by_keys(table, requests, keys), keys, requests
        )
        if widens:
            left = repartition_by_keys(left, join_keys)
    added_columns = [
        name for name in table.columns if name not in keys and how in ("left", "inner")
    ]
    return left.join(right, join_keys, how).selectExpr(
        *quote_identifiers([*dataset.columns, *added_columns])
    )


def join_lookup_chain(
    dataset: DataFrame, lookups: Sequence[Lookup], requests: DataFrame | None = None
) -> DataFrame:
    """Left-join a chain of lookups, where later ones may be keyed on columns added by earlier ones.

    Joining each large table separately would reshuffle the dataset every time, so dependent
    lookups are pre-joined and the dataset is shuffled once for the group. A small dataset, or a
    batch that queries a stored table, is instead materialized after each large table so that its
    keys can prune the next one. ``requests``, if given, must contain the keys of all lookups.
    """
    is_small = has_few_rows(dataset)
    pending = list(lookups)
    while pending:
        lookup, *pending = pending
        if is_broadcastable(lookup.table):
            dataset = lookup.attach(dataset)
        elif is_small or (lookup.reuse and lookup.stored):
            dataset = materialize(lookup.attach(dataset))
        else:
            dependents, pending = _split_dependent_lookups(lookup, pending)
            dataset = lookup.extended_by(dependents).attach(dataset, requests)
    return dataset


def prefilter_by_keys(table: DataFrame, requests: DataFrame, keys: Names) -> DataFrame:
    """Filter a large table to the requested keys, if that can be done before any shuffle."""
    keys = normalize_names(keys)
    request_keys = requests.select(quote_identifiers(keys))
    if has_few_rows(request_keys) and not is_broadcastable(table):
        return table.join(request_keys, list(keys), "left_semi")
    return table


def filter_bucketed_table(
    table: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a table bucketed by ``keys`` to the requested rows, shuffling only the request keys."""
    require_matching_types(table, requests, keys)
    request_keys = cast_request_keys(requests, table.schema, keys).distinct()
    return table.join(request_keys, list(keys), "left_semi")


def read_requested_rows(stored: KeyedView, requests: DataFrame) -> DataFrame:
    """Read the requested rows from stored tables, scanning as few files and pages as possible."""
    pruned = stored.part_for(requests)
    return filter_bucketed_table(
        stored.rows if pruned is None else pruned, requests, stored.keys
    )


def distinct_keys(
    dataset: DataFrame, keys: Names, *, drop_empty: bool = False
) -> DataFrame:
    """Return the distinct complete keys, optionally excluding those with an empty string."""
    keys = normalize_names(keys)
    valid_keys = dataset.select(quote_identifiers(keys)).filter(has_key(dataset, keys))
    for key_field in valid_keys.schema:
        if drop_empty and isinstance(key_field.dataType, StringType):
            valid_keys = valid_keys.filter(column(key_field.name) != "")
    return valid_keys.distinct()


def requested_rows(table: DataFrame, requests: DataFrame, keys: Names) -> DataFrame:
    """Semi-join ``table`` to the requested keys. Duplicate requests do not duplicate rows."""
    return lookup_join(table, distinct_keys(requests, keys), keys, "left_semi")


def _can_join_on_buckets(stored: KeyedView, dataset: DataFrame) -> bool:
    """Check that the buckets provide enough parallelism and that the key types are compatible."""
    key_types = [stored.rows.schema[key].dataType for key in stored.keys]
    return (
        (stored.common_buckets or 0)
        >= max(get_shuffle_partitions(dataset.sparkSession), 2)
        and key_types == [dataset.schema[key].dataType for key in stored.keys]
        and isinstance(key_types[0], StringType | IntegerType | LongType)
    )


def _bucketed_join(
    dataset: DataFrame, stored: KeyedView, requests: DataFrame
) -> DataFrame:
    """Left-join a bucketed table without shuffling it, while still spreading out hot keys.

    Adding a salt to the join key would shuffle the whole table. Instead, records with a hot key use
    surrogate values for the first key column. These hash to other buckets, to which the matching
    lookup row is replicated.
    """
    table, keys = stored.rows, list(stored.keys)
    output_columns = quote_identifiers(
        [*dataset.columns, *(name for name in table.columns if name not in keys)]
    )
    hot_keys = HotKeys(dataset, table, keys, requests)
    if not hot_keys:
        return dataset.join(table, keys, "left").selectExpr(*output_columns)

    pruned = stored.part_for(hot_keys.among(requests))
    hot_rows = materialize(hot_keys.among(table if pruned is None else pruned))
    salted_records, replicas, _ = hot_keys.salted(dataset, hot_rows)
    salted_key = F.struct(*map(column, keys), SALT)
    surrogate_key = F.hash(salted_key).cast(table.schema[keys[0]].dataType)
    rekeyed_replicas = replicas.filter(F.col(SALT) > 0).withColumns(
        {_HELD: salted_key, keys[0]: surrogate_key}
    )
    originals = table.withColumn(SALT, F.lit(0)).withColumn(_HELD, salted_key)
    right = originals.unionByName(
        rekeyed_replicas.repartition(stored.common_buckets, *map(column, keys))
    )

    routing_key = F.when(F.col(SALT) > 0, surrogate_key).otherwise(column(keys[0]))
    key_aliases = {key: f"{_HELD}_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        column(_HOME if key == keys[0] else key) == F.col(key_aliases[key])
        for key in keys
    ]
    # A surrogate may collide with a real key. Use <= and >= because == would become a shuffle key.
    salted_keys_match = (F.col(_ASKED) <= F.col(_HELD)) & (
        F.col(_ASKED) >= F.col(_HELD)
    )
    left = salted_records.withColumns({_ASKED: salted_key, _HOME: routing_key}).drop(
        SALT
    )
    joined = left.join(
        right.withColumnsRenamed(key_aliases),
        [*join_conditions, salted_keys_match],
        "left",
    )
    return joined.selectExpr(*output_columns)


def _split_dependent_lookups(
    parent: Lookup, candidates: Sequence[Lookup]
) -> tuple[list[Lookup], list[Lookup]]:
    """Separate the large lookups whose keys all come from ``parent`` or each other from the rest."""
    available_columns = parent.added
    dependents, remaining = [], []
    for lookup in candidates:
        if available_columns.issuperset(lookup.keys) and not is_broadcastable(
            lookup.table
        ):
            dependents.append(lookup)
            available_columns |= lookup.added
        else:
            remaining.append(lookup)
    return dependents, remaining
