"""Enrich a dataset with columns from any number of sources, without adding or dropping rows."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError, MissingKeyError
from rowgraft.functions.keys import missing_key_columns
from rowgraft.functions.names import (
    Names,
    quote_identifiers,
    normalize_names,
    quoted,
    find_duplicate_names,
    with_column_metadata,
)
from rowgraft.io.formats import PARQUET, FileFormat
from rowgraft.io.scratch import materialize
from rowgraft.operators import checks
from rowgraft.operators.joins import Lookup, join_lookup_chain
from rowgraft.operators.sizes import (
    has_few_rows,
    is_broadcastable,
    num_partitions_for_widening,
)
from rowgraft.operators.skew import count_records_by_key, repartition_deterministically
from rowgraft.plans.routes import Hop, find_derivable_keys, find_hops, apply_hops
from rowgraft.session import run_concurrently
from rowgraft.sources.base import (
    Source,
    SourceGroup,
    group_by_family,
    flatten_sources,
    get_required_keys,
)
from rowgraft.sources.crosswalk import Crosswalk
from rowgraft.sources.keyed import TableFamily, TableSource

logger = logging.getLogger(__name__)

MISSING_KEY_POLICIES = ("fail", "report", "ignore")
MISSING_KEYS = "missing_keys"
# Column metadata key that records which source added the column.
SOURCE_METADATA_KEY = "added_by_source"

# Up to this many columns, pre-joining a source to every crosswalk row is cheaper than shuffling
# the dataset again.
MAX_NARROW_COLUMNS = 16

Transform = Callable[[DataFrame], DataFrame]


def derive_keys(
    dataset: DataFrame, keys: Names, crosswalks: Sequence[Crosswalk]
) -> DataFrame:
    """Join crosswalks to add the ``keys`` not in the dataset, plus any intermediate keys."""
    hops = find_hops(dataset.columns, normalize_names(keys), crosswalks)
    return apply_hops(dataset, hops).select(
        quote_identifiers([*dataset.columns, *_target_keys(hops)])
    )


def flag_missing_keys(
    dataset: DataFrame, keys: Names, crosswalks: Sequence[Crosswalk]
) -> DataFrame:
    """Derive ``keys`` and add a ``missing_keys`` column listing each record's null key columns."""
    keys = normalize_names(keys)
    key_columns = _key_columns(find_hops(dataset.columns, keys, crosswalks), keys)
    keyed_df = derive_keys(dataset, keys, crosswalks)
    return keyed_df.withColumn(MISSING_KEYS, missing_key_columns(keyed_df, key_columns))


def first_records(dataset: DataFrame, rows: int, order_by: Names) -> DataFrame:
    """Return the first ``rows`` records by ``order_by``, materialized to avoid repeated scans."""
    return materialize(
        dataset.orderBy(quote_identifiers(normalize_names(order_by))).limit(rows)
    )


@dataclass(eq=False)
class Enrichment:
    """An enrichment plan: sources, crosswalks to derive their join keys, and a missing-key policy.

    The output contains the dataset's columns, then the derived keys, then each source's columns
    in order, named ``<source><separator><column>`` and tagged with the source in column metadata.

    ``on_missing`` controls how records with null keys are handled, including derived keys and
    anchor dates. ``fail`` raises an error. ``report`` logs the counts and keeps the records, with
    nulls for the affected sources. ``ignore`` keeps them without counting.

    ``match_count`` names an optional column holding the number of sources that matched.
    ``transform`` is applied last and may change rows and columns.
    """

    sources: SourceGroup
    crosswalks: Sequence[Crosswalk] = ()
    _: KW_ONLY
    on_missing: str = "fail"
    separator: str = "."
    match_count: str | None = None
    transform: Transform | None = None
    _families: dict[tuple, TableFamily] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self):
        self.sources = list(flatten_sources(self.sources))
        if self.on_missing not in MISSING_KEY_POLICIES:
            raise ConfigurationError(
                f"on_missing must be one of {MISSING_KEY_POLICIES}"
            )

    @property
    def keys(self) -> list[str]:
        """The join keys required by the sources."""
        return get_required_keys(self.sources)

    def apply(self, dataset: DataFrame) -> DataFrame:
        """Validate the keys eagerly and return the enriched dataset as a lazy DataFrame.

        Validation scans the key columns, so materialize an expensive dataset first.
        """
        enriched_df, _ = self._enriched(dataset, check_missing=True)
        return self.transform(enriched_df) if self.transform else enriched_df

    def save(
        self, dataset: DataFrame, write: Transform, file_format: FileFormat
    ) -> DataFrame:
        """Enrich the dataset and pass it to ``write``, which must save it and read it back.

        In ``report`` mode, missing keys are counted from the saved output if it preserves them
        (Parquet with no transform). This avoids running the crosswalk joins twice.
        """
        if self.on_missing != "report" or self.transform or file_format != PARQUET:
            return write(self.apply(dataset))
        enriched_df, hops = self._enriched(dataset, check_missing=False)
        saved_df = write(enriched_df)
        self._check_missing(saved_df, hops, self.sources)
        return saved_df

    def for_batches(self) -> Self:
        """Return a copy for reuse across batches, with each source computed once as a snapshot."""
        return replace(
            self,
            sources=[source.for_batches() for source in self.sources],
            crosswalks=[crosswalk.for_batches() for crosswalk in self.crosswalks],
        )

    def preview(self, dataset: DataFrame, rows: int, order_by: Names) -> DataFrame:
        """Enrich the first ``rows`` records, limiting before validation and the transform."""
        return self.apply(first_records(dataset, rows, order_by))

    def missing_key_report(self, dataset: DataFrame) -> DataFrame:
        """Report missing values in the key columns of each crosswalk and source used."""
        hops = find_hops(dataset.columns, self.keys, self.crosswalks)
        return checks.missing_key_report(
            apply_hops(dataset, hops), _keys_by_consumer(hops, self.sources)
        )

    def split(self, dataset: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into records with complete keys and invalid records with ``missing_keys`` added."""
        flagged_df = flag_missing_keys(dataset, self.keys, self.crosswalks)
        hops = find_hops(dataset.columns, self.keys, self.crosswalks)
        # Both outputs need the derived keys, so materialize them to avoid repeating the shuffle.
        if not all(is_broadcastable(hop.lookup().table) for hop in hops):
            flagged_df = materialize(flagged_df)
        is_complete = F.size(MISSING_KEYS) == 0
        return flagged_df.filter(is_complete).drop(MISSING_KEYS), flagged_df.filter(
            ~is_complete
        )

    def _enriched(
        self, dataset: DataFrame, check_missing: bool
    ) -> tuple[DataFrame, list[Hop]]:
        """Return the dataset joined to all sources, and the hops used to derive their keys."""
        if dataset.isStreaming:
            raise ConfigurationError(
                "A stream is enriched batch by batch; use enrich_stream"
            )
        sources_by_alias = {
            f"_source_{index}": source for index, source in enumerate(self.sources)
        }
        pending = dict(sources_by_alias)
        enriched_df, all_hops, added_columns = dataset, [], {}
        # Join in dependency order, since a source's join key may come from another source.
        while pending:
            ready = self._within_reach(enriched_df, pending) or pending
            hops = find_hops(
                enriched_df.columns, get_required_keys(ready.values()), self.crosswalks
            )
            enriched_df = self._attach(enriched_df, hops, ready, check_missing)
            column_exprs = {
                alias: self._values(ready[alias], enriched_df, alias) for alias in ready
            }
            enriched_df = _add_source_columns(enriched_df, column_exprs.values())
            all_hops += hops
            added_columns.update(column_exprs)
            pending = {
                alias: source for alias, source in pending.items() if alias not in ready
            }

        column_metadata = {
            name: {SOURCE_METADATA_KEY: sources_by_alias[alias].name}
            for alias in sources_by_alias
            for name in added_columns[alias]
        }
        select_exprs = quote_identifiers(
            [*dataset.columns, *_target_keys(all_hops), *column_metadata]
        )
        if self.match_count:
            match_terms = "".join(
                f" + int({alias} IS NOT NULL)" for alias in sources_by_alias
            )
            select_exprs.append(f"0L{match_terms} AS {quoted(self.match_count)}")
        return (
            with_column_metadata(
                enriched_df.selectExpr(*select_exprs), column_metadata
            ),
            all_hops,
        )

    def _within_reach(
        self, dataset: DataFrame, sources: Mapping[str, Source]
    ) -> dict[str, Source]:
        available_keys = {
            *dataset.columns,
            *find_derivable_keys(dataset.columns, self.crosswalks),
        }
        return {
            alias: source
            for alias, source in sources.items()
            if available_keys.issuperset(source.keys)
        }

    def _attach(
        self,
        dataset: DataFrame,
        hops: Sequence[Hop],
        sources: Mapping[str, Source],
        check_missing: bool,
    ) -> DataFrame:
        """Validate all keys and join the sources in an order that keeps shuffled rows narrow."""
        table_sources = {
            alias: source
            for alias, source in sources.items()
            if isinstance(source, TableSource)
        }
        other_sources = {
            alias: source
            for alias, source in sources.items()
            if alias not in table_sources
        }
        families = self._scanned_families(dataset.sparkSession, table_sources, hops)
        narrow, wide, broadcastable = _group_by_size(families)
        narrow_lookups = [family.side_by_side for family in narrow]
        key_counts_df = _build_key_counts(dataset, hops, narrow_lookups, families)
        if key_counts_df is None:
            keyed_df = apply_hops(dataset, hops, then=narrow_lookups)
        else:
            keyed_df = join_lookup_chain(
                dataset,
                [*(hop.lookup() for hop in hops), *narrow_lookups],
                key_counts_df,
            )

        def get_keys_df(keys: Sequence[str]) -> DataFrame:
            """Return the cheapest DataFrame to scan that contains ``keys``."""
            candidates = (
                df for df in (key_counts_df, dataset, keyed_df) if df is not None
            )
            return next(df for df in candidates if set(keys) <= set(df.columns))

        if check_missing:
            validation_df = keyed_df if hops and key_counts_df is None else dataset
            self._check_missing(validation_df, hops, [*sources.values()], key_counts_df)
        for family in families:
            family.check(get_keys_df(family.keys))

        enriched_df = keyed_df
        for members in group_by_family(other_sources):
            source_cls = type(next(iter(members.values())))
            enriched_df = source_cls.attach(
                enriched_df, get_keys_df(get_required_keys(members.values())), members
            )
        for family in wide:
            widens = not is_broadcastable(dataset)
            enriched_df = family.side_by_side.attach(
                enriched_df, get_keys_df(family.keys), widens=widens
            )
        if not wide and (
            num_partitions := num_partitions_for_widening(
                dataset, sum(table_family.width for table_family in broadcastable)
            )
        ):
            enriched_df = repartition_deterministically(enriched_df, num_partitions)
        for family in broadcastable:
            enriched_df = family.side_by_side.attach(enriched_df)
        return enriched_df

    def _scanned_families(
        self,
        spark: SparkSession,
        table_sources: Mapping[str, TableSource],
        hops: Sequence[Hop],
    ) -> list[TableFamily]:
        """Group tables into families, scanning them and crosswalks concurrently on first use."""

        def get_or_create_family(members: Mapping[str, TableSource]) -> TableFamily:
            if tuple(members) not in self._families:
                self._families[tuple(members)] = TableFamily(members)
            return self._families[tuple(members)]

        scans = [
            partial(get_or_create_family, members)
            for members in group_by_family(table_sources)
        ]
        return run_concurrently(spark, [*scans, *(hop.lookup for hop in hops)])[
            : len(scans)
        ]

    def _check_missing(
        self,
        keyed_df: DataFrame,
        hops: Sequence[Hop],
        sources: Sequence[Source],
        key_counts_df: DataFrame | None = None,
    ) -> None:
        if self.on_missing == "ignore" or not sources:
            return
        keys, missing_counts = _key_columns(hops, get_required_keys(sources)), {}
        if key_counts_df is not None:
            counted_keys = [key for key in keys if key in key_counts_df.columns]
            missing_counts = checks.count_missing_keys(key_counts_df, counted_keys)
            keys = [key for key in keys if key not in counted_keys]
        if missing_counts := missing_counts | checks.count_missing_keys(keyed_df, keys):
            error = MissingKeyError(missing_counts, _keys_by_consumer(hops, sources))
            if self.on_missing == "fail":
                raise error
            logger.warning("%s. They are kept, with nulls.", error)

    def _values(
        self, source: Source, enriched_df: DataFrame, alias: str
    ) -> dict[str, str]:
        prefix = source.name + self.separator if source.prefix else ""
        return {
            prefix + name: sql
            for name, sql in source.values(enriched_df.schema[alias]).items()
        }


def _group_by_size(families: Sequence[TableFamily]) -> tuple[list[TableFamily], ...]:
    """Split table families into large narrow, large wide and broadcastable groups, in join order.

    Narrow tables share the crosswalks' shuffle, and wide tables take the final shuffles.
    Broadcastable tables need no shuffle and are joined last.
    """
    broadcastable = [
        family for family in families if is_broadcastable(family.side_by_side.table)
    ]
    large = sorted(
        (family for family in families if family not in broadcastable),
        key=lambda family: family.width,
    )
    narrow = [family for family in large if family.width <= MAX_NARROW_COLUMNS]
    return narrow, large[len(narrow) :], broadcastable


def _build_key_counts(
    dataset: DataFrame,
    hops: Sequence[Hop],
    narrow_lookups: Sequence[Lookup],
    families: Sequence[TableFamily],
) -> DataFrame | None:
    """Count records by existing and derived keys when a large lookup will shuffle the dataset.

    Validation and hot key detection then share one scan, and the full dataset goes through the
    crosswalk joins only once. Return None if the dataset is small or all lookups are broadcastable.
    """
    lookups = [
        *(hop.lookup() for hop in hops),
        *(family.side_by_side for family in families),
    ]
    if all(is_broadcastable(lookup.table) for lookup in lookups) or has_few_rows(
        dataset
    ):
        return None
    existing_keys = list(
        dict.fromkeys(
            key for lookup in lookups for key in lookup.keys if key in dataset.columns
        )
    )
    key_counts_df = materialize(count_records_by_key(dataset, existing_keys))
    if not hops:
        return key_counts_df
    keyed_df = apply_hops(key_counts_df, hops, then=narrow_lookups)
    return materialize(
        keyed_df.select(
            quote_identifiers([*key_counts_df.columns, *_target_keys(hops)])
        )
    )


def _target_keys(hops: Sequence[Hop]) -> list[str]:
    return [key for hop in hops for key in hop.targets]


def _key_columns(hops: Sequence[Hop], keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*(hop.origin for hop in hops), *keys]))


def _keys_by_consumer(
    hops: Sequence[Hop], sources: Iterable[Source]
) -> dict[str, list[str]]:
    """Map each crosswalk and source name to the key columns it requires."""
    keys = defaultdict(list)
    for hop in hops:
        keys[hop.crosswalk.name].append(hop.origin)
    for source in sources:
        keys[source.name].extend(source.keys)
    return keys


def _add_source_columns(
    dataset: DataFrame, source_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    column_exprs = [item for exprs in source_exprs for item in exprs.items()]
    if duplicates := find_duplicate_names(
        [*dataset.columns, *(name for name, _ in column_exprs)]
    ):
        raise ConfigurationError(
            f"These columns would come more than once: {duplicates}"
        )
    return dataset.selectExpr(
        "*", *(f"{sql} AS {quoted(name)}" for name, sql in column_exprs)
    )
