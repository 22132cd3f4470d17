"""Crosswalk tables that map one key to other keys."""

import logging
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError, DuplicateKeyError
from rowgraft.functions.keys import has_key
from rowgraft.functions.names import (
    Names,
    quote_identifiers,
    normalize_names,
    column,
    require_columns,
)
from rowgraft.io.keyed_tables import KeyedView, KeyedTable
from rowgraft.io.scratch import materialize_for_session, create_job_folder
from rowgraft.io.tables import save_output
from rowgraft.operators.checks import collect_example_keys, find_duplicate_keys
from rowgraft.operators.joins import Lookup, requested_rows

logger = logging.getLogger(__name__)

CONFLICT_POLICIES = ("fail", "set_aside")

# Column in the saved conflicts table listing the levels at which a key has multiple targets.
AMBIGUOUS_LEVELS = "ambiguous_levels"


@dataclass(frozen=True)
class _KeyMapping:
    """A lookup with one row per key, plus any keys with conflicting targets."""

    lookup: Lookup
    conflicts: DataFrame | None = None


@dataclass(eq=False)
class Crosswalk:
    """A mapping table whose ``levels`` are key columns for the same entity.

    If ``ordered``, the levels form a hierarchy and only map from fine to coarse. Otherwise they
    map in any direction. Duplicate rows and null targets are tolerated. Requesting a key with
    multiple distinct targets fails the run, unless ``on_conflict`` is ``set_aside``, in which case
    its ambiguous levels are null. Under either policy, all conflicting keys are written to the
    shared folder, and their count and path are logged. With ``reuse``, the crosswalk is laid out
    for repeated lookups across batches. A stored table with a unique key needs neither this
    preparation nor a conflict scan when mapping from that key.
    """

    name: str
    table: DataFrame | KeyedTable
    levels: Sequence[str]
    _: KW_ONLY
    ordered: bool = True
    on_conflict: str = "fail"
    reuse: bool = False
    stored: KeyedTable | None = field(default=None, repr=False)
    _translations: dict[tuple, _KeyMapping] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self):
        self.levels = normalize_names(self.levels)
        if isinstance(self.table, KeyedTable):
            self.stored, self.table = self.table, self.table.rows
        elif self.stored and self.stored.rows is not self.table:
            self.stored = None
        require_columns(self.table, self.levels, f"The crosswalk {self.name!r}")
        if self.on_conflict not in CONFLICT_POLICIES:
            raise ConfigurationError(f"on_conflict must be one of {CONFLICT_POLICIES}")

    def targets_of(self, origin: str) -> tuple[str, ...]:
        """Return the levels that ``origin`` maps to directly."""
        if origin not in self.levels:
            return ()
        if self.ordered:
            return self.levels[self.levels.index(origin) + 1 :]
        return tuple(level for level in self.levels if level != origin)

    def for_batches(self) -> Self:
        """Return a copy of this crosswalk with ``reuse`` enabled."""
        return replace(self, reuse=True)

    def mapping(self, origin: str, targets: Names) -> DataFrame:
        """Return the distinct combinations of a non-null ``origin`` and its ``targets``."""
        return self._rows(origin, normalize_names(targets)).distinct()

    def all_mappings(self) -> DataFrame:
        """Return the distinct mappings for every allowed pair of levels.

        The columns are ``from_level``, ``to_level``, ``from_code`` and ``to_code``.
        """
        mapping_structs = [
            F.struct(
                F.lit(origin).alias("from_level"),
                F.lit(target).alias("to_level"),
                column(origin).cast("string").alias("from_code"),
                column(target).cast("string").alias("to_code"),
            )
            for origin in self.levels
            for target in self.targets_of(origin)
        ]
        return (
            self.table.select(F.inline(F.array(*mapping_structs)))
            .dropna(subset="from_code")
            .distinct()
        )

    def conflicts(self) -> DataFrame:
        """Return the codes that map to multiple distinct codes, with the count in ``targets``."""
        grouped_by_code = self.all_mappings().groupBy(
            "from_level", "to_level", "from_code"
        )
        return grouped_by_code.agg(F.count("to_code").alias("targets")).filter(
            "targets > 1"
        )

    def translate(self, dataset: DataFrame, origin: str, targets: Names) -> DataFrame:
        """Add the ``targets`` for each record's ``origin`` key without adding or dropping rows."""
        self.check(dataset, origin, targets)
        return self.lookup(origin, targets).attach(dataset)

    def lookup(self, origin: str, targets: Names) -> Lookup:
        """Return a lookup with one row per ``origin`` key; missing or ambiguous targets are null."""
        return self._translation(origin, normalize_names(targets)).lookup

    def check(self, requests: DataFrame, origin: str, targets: Names) -> None:
        """Raise if a requested key has conflicting targets, unless the policy is ``set_aside``."""
        conflicts_df = self._translation(origin, normalize_names(targets)).conflicts
        if conflicts_df is None or self.on_conflict == "set_aside":
            return
        if examples := collect_example_keys(
            requested_rows(conflicts_df, requests, origin), [origin]
        ):
            raise DuplicateKeyError(self.name, [origin], examples)

    def _rows(self, origin: str, targets: Sequence[str]) -> DataFrame:
        invalid_targets = [
            target for target in targets if target not in self.targets_of(origin)
        ]
        if invalid_targets or not targets:
            raise ConfigurationError(
                f"The crosswalk {self.name!r} leads from {origin!r} to "
                f"{[*self.targets_of(origin)]}, not to {invalid_targets}"
            )
        return _select_valid_mappings(self.table, origin, targets)

    def _translation(self, origin: str, targets: tuple[str, ...]) -> _KeyMapping:
        """Return the key mapping, computing it on first use and caching it for later batches."""
        if (origin, targets) not in self._translations:
            self._translations[origin, targets] = self._worked_out(origin, targets)
        return self._translations[origin, targets]

    def _worked_out(self, origin: str, targets: tuple[str, ...]) -> _KeyMapping:
        mappings_df = self._rows(origin, targets)
        stored_table = self.stored
        if stored_table and stored_table.keys == (origin,):
            if stored_table.layout.unique:
                view = KeyedView(
                    [stored_table],
                    lambda read: _select_valid_mappings(
                        read(stored_table), origin, targets
                    ),
                )
                return _KeyMapping(Lookup(mappings_df, (origin,), self.reuse, view))
        elif (
            self.ordered
            and origin == self.levels[0]
            and find_duplicate_keys(mappings_df, origin).isEmpty()
        ):
            return _KeyMapping(Lookup(mappings_df, (origin,), self.reuse))
        return self._resolve(mappings_df, origin, targets)

    def _resolve(
        self, mappings_df: DataFrame, origin: str, targets: Sequence[str]
    ) -> _KeyMapping:
        """Deduplicate by key. Conflicts are counted during the write, then saved and logged."""
        min_by_target = {target: F.min(column(target)) for target in targets}
        is_unique = {
            target: min_by_target[target] == F.max(column(target)) for target in targets
        }
        ambiguous_levels = F.array_compact(
            F.array(*(F.when(~is_unique[level], level) for level in targets))
        )
        deduplicated_df = mappings_df.groupBy(column(origin)).agg(
            *(
                F.when(is_unique[target], min_by_target[target]).alias(target)
                for target in targets
            ),
            ambiguous_levels.alias(AMBIGUOUS_LEVELS),
        )
        is_conflict = F.size(AMBIGUOUS_LEVELS) > 0
        observation = Observation()
        conflict_key = F.when(is_conflict, column(origin))
        metric_exprs = (
            F.count(conflict_key).alias("keys"),
            F.min(conflict_key).alias("first"),
            F.max(conflict_key).alias("last"),
        )
        resolved_df = materialize_for_session(
            deduplicated_df.observe(observation, *metric_exprs)
        )
        lookup = Lookup(resolved_df.drop(AMBIGUOUS_LEVELS), (origin,), self.reuse)
        if not (metrics := observation.get)["keys"]:
            return _KeyMapping(lookup)
        conflicts_path = (
            create_job_folder(mappings_df.sparkSession, "conflicts") / "keys"
        )
        conflicts_df = resolved_df.filter(is_conflict).select(
            column(origin), AMBIGUOUS_LEVELS
        )
        saved_conflicts_df = save_output(conflicts_df, conflicts_path)
        examples = [metrics["first"], metrics["last"]][: metrics["keys"]]
        logger.warning(
            "In the crosswalk %r, %d %s keys have several targets, such as %s. All are in %s",
            *(self.name, metrics["keys"], origin, examples, conflicts_path),
        )
        return _KeyMapping(lookup, saved_conflicts_df)


def _select_valid_mappings(
    df: DataFrame, origin: str, targets: Sequence[str]
) -> DataFrame:
    return df.filter(has_key(df, [origin])).select(
        quote_identifiers([origin, *targets])
    )
