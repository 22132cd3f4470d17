"""Disclosure control: generalize area codes to meet a k-anonymity threshold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.functions.names import quote_identifiers, column
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join

_CODES, _PLACE = "_codes", "_place"


def coarsen_areas(
    df: DataFrame,
    levels: Sequence[str],
    person_col: str,
    min_people: int,
    variable_levels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace ``person_col`` and the ``levels`` columns with ``level``, ``area`` and ``people``.

    Levels are tried from finest to coarsest. At each level, unassigned records are grouped by area
    code, and every group with at least ``min_people`` distinct people is assigned to that area.
    Records assigned at a finer level are not counted, since differencing would reveal how few
    remain. A record with a null person follows its group; one that is never assigned gets nulls.

    ``variable_levels`` maps each area variable to its level. Its value could identify the area, so
    it is suppressed for records that are assigned at a coarser level or not at all.
    """
    if min_people < 1:
        raise ConfigurationError(f"An area needs at least one person, not {min_people}")
    unassigned_df = materialize(
        df.select(quote_identifiers([*levels, person_col])).distinct()
    )
    assignments_df = unassigned_df.select(quote_identifiers(levels)).distinct()
    for index, level in enumerate(levels):
        by_area = unassigned_df.filter(column(level).isNotNull()).groupBy(column(level))
        counts_df = by_area.agg(F.count_distinct(column(person_col)).alias("people"))
        area = column(level).cast("string").alias("area")
        assignment = F.struct(F.lit(level).alias("level"), area, "people").alias(
            f"{_PLACE}_{index}"
        )
        meets_threshold = F.col("people") >= min_people
        eligible_df = materialize(
            counts_df.filter(meets_threshold).select(column(level), assignment)
        )
        unassigned_df = lookup_join(unassigned_df, eligible_df, level, "left_anti")
        assignments_df = lookup_join(assignments_df, eligible_df, level)

    # Wrapping the codes in a struct makes the join null-safe.
    join_key = F.struct(*map(column, levels)).alias(_CODES)
    finest_assignment = F.coalesce(
        *(f"{_PLACE}_{index}" for index in range(len(levels)))
    ).alias(_PLACE)
    lookup_df = materialize(assignments_df.select(join_key, finest_assignment))
    assigned_df = lookup_join(df.select("*", join_key), lookup_df, _CODES).drop(
        *levels, person_col, _CODES
    )
    masked_cols = {
        name: F.when(
            F.col(_PLACE)["level"].isin(*levels[: levels.index(level) + 1]),
            column(name),
        )
        for name, level in (variable_levels or {}).items()
    }
    return assigned_df.withColumns(masked_cols).select("*", f"{_PLACE}.*").drop(_PLACE)
