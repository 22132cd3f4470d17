"""Base class and shared helpers for enrichment sources."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from rowgraft.functions.names import quote_identifiers, column, quoted
from rowgraft.operators.joins import distinct_keys

LOOKUP_RESULT = "_answer"


@dataclass(eq=False)
class Source(ABC):
    """A named provider of enrichment columns, with at most one result per record.

    Every source has ``keys``: the dataset columns used as lookup keys. Its output columns are
    added as ``<name>.<column>``, or unprefixed if ``prefix`` is false.
    """

    name: str
    prefix: bool = field(default=True, kw_only=True)

    @property
    def family(self) -> Hashable:
        """Grouping key for sources that are attached together in one pass over the dataset."""
        return self

    @classmethod
    @abstractmethod
    def attach(
        cls, dataset: DataFrame, requests: DataFrame, sources: Mapping[str, Self]
    ) -> DataFrame:
        """Add each source's result as a struct column, which is null for unmatched records.

        ``sources`` maps result column names to sources of the same family. ``requests`` contains
        the key columns of the same records and is cheaper to scan than the dataset.
        """

    def values(self, result_field: StructField) -> dict[str, str]:
        """Map each output column to the SQL expression that extracts it from the result struct."""
        return {
            name: f"{quoted(result_field.name)}.{quoted(name)}"
            for name in result_field.dataType.names
        }

    def lookup(self, requests: DataFrame) -> DataFrame:
        """Return the key and output columns for each distinct requested key that has a match."""
        keys_df = distinct_keys(requests, self.keys)
        result_df = self.attach(keys_df, keys_df, {LOOKUP_RESULT: self})
        return self._unpacked(result_df.filter(column(LOOKUP_RESULT).isNotNull()))

    def unprefixed(self) -> Self:
        """Return a copy of this source that does not prefix its output columns."""
        return replace(self, prefix=False)

    def named(self, name: str) -> Self:
        """Return a copy of this source with the given name."""
        return replace(self, name=name)

    def for_batches(self) -> Self:
        """Return a version of this source that reuses any intermediate results across batches."""
        return self

    def _unpacked(self, result_df: DataFrame) -> DataFrame:
        value_exprs = self.values(result_df.schema[LOOKUP_RESULT])
        aliased_exprs = [
            f"{expr} AS {quoted(name)}" for name, expr in value_exprs.items()
        ]
        return result_df.selectExpr(*quote_identifiers(self.keys), *aliased_exprs)


SourceGroup = Source | Iterable["SourceGroup"]


def flatten_sources(group: SourceGroup) -> Iterator[Source]:
    """Yield sources in order from arbitrarily nested lists or generators."""
    if isinstance(group, Source):
        yield group
    elif isinstance(group, Iterable) and not isinstance(group, str):
        for member in group:
            yield from flatten_sources(member)
    else:
        raise TypeError(f"{group!r} is neither a source nor a group of sources")


def get_required_keys(sources: Iterable[Source]) -> list[str]:
    """Return the deduplicated key columns required by the sources."""
    return list(dict.fromkeys(key for source in sources for key in source.keys))


def group_by_family(sources: Mapping[str, Source]) -> list[dict[str, Source]]:
    """Group named sources into families that can be attached together."""
    families = defaultdict(dict)
    for result_col, source in sources.items():
        families[source.family][result_col] = source
    return list(families.values())
