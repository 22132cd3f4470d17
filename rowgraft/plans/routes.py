"""Plan and apply the crosswalk joins that derive missing key columns, matching by column name."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowgraft.errors import UnreachableKeyError
from rowgraft.operators.joins import Lookup, join_lookup_chain
from rowgraft.sources.crosswalk import Crosswalk


class Hop(NamedTuple):
    """A single crosswalk join that derives all ``targets`` from the ``origin`` column."""

    crosswalk: Crosswalk
    origin: str
    targets: tuple[str, ...]

    def lookup(self) -> Lookup:
        """Return the lookup table for this join."""
        return self.crosswalk.lookup(self.origin, self.targets)


def find_derivable_keys(
    columns: Iterable[str], crosswalks: Sequence[Crosswalk]
) -> dict[str, tuple[Crosswalk, str]]:
    """Map each derivable key to its crosswalk and origin column, in breadth-first order.

    Ties between equal-length paths are broken by origin column name, then by crosswalk order.
    """
    existing_columns = set(columns)
    derived: dict[str, tuple[Crosswalk, str]] = {}
    frontier = existing_columns
    while frontier:
        visited = set(derived)
        for origin in sorted(frontier):
            for crosswalk in crosswalks:
                for target in crosswalk.targets_of(origin):
                    if target not in existing_columns:
                        derived.setdefault(target, (crosswalk, origin))
        frontier = set(derived) - visited
    return derived


def find_hops(
    columns: Sequence[str], keys: Iterable[str], crosswalks: Sequence[Crosswalk]
) -> list[Hop]:
    """Return the joins on the shortest path to each missing key column, in dependency order."""
    derivable = find_derivable_keys(columns, crosswalks)
    required_keys = {key for key in keys if key not in columns}
    if unreachable := sorted(required_keys - set(derivable)):
        raise UnreachableKeyError(
            f"No crosswalk leads to {unreachable} from the dataset's columns {list(columns)}"
        )
    for key, (_, origin) in reversed(derivable.items()):
        if key in required_keys:
            required_keys.add(origin)

    targets_by_step: dict[tuple[Crosswalk, str], list[str]] = {}
    for key, step in derivable.items():
        if key in required_keys:
            targets_by_step.setdefault(step, []).append(key)
    return [Hop(*step, tuple(targets)) for step, targets in targets_by_step.items()]


def apply_hops(
    dataset: DataFrame, hops: Sequence[Hop], then: Sequence[Lookup] = ()
) -> DataFrame:
    """Apply all hops, followed by the lookups in ``then``, as a single join chain."""
    keyed_df = join_lookup_chain(dataset, [*(hop.lookup() for hop in hops), *then])
    for crosswalk, origin, targets in hops:
        crosswalk.check(
            dataset if origin in dataset.columns else keyed_df, origin, targets
        )
    return keyed_df
