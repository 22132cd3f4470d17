"""Helpers for aggregating at several levels of a hierarchy at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column

OVERALL_LEVEL = "all"


def explode_levels(
    df: DataFrame, levels: Sequence[str], *, overall: bool = False
) -> DataFrame:
    """Explode each row into one row per level with a non-null code, as ``level`` and ``area``.

    With ``overall``, each row is also emitted once with both level and area set to ``all``.
    """
    codes = {level: column(level) for level in levels}
    if overall:
        codes[OVERALL_LEVEL] = F.lit(OVERALL_LEVEL)
    level_structs = [
        F.struct(F.lit(level).alias("level"), code.alias("area"))
        for level, code in codes.items()
    ]
    return (
        df.select("*", F.inline(F.array(*level_structs)))
        .drop(*levels)
        .filter("area IS NOT NULL")
    )


def best_fit_lookup(lookup: DataFrame, origin: str, levels: Sequence[str]) -> DataFrame:
    """Map each ``origin`` to its most frequent code per level, breaking ties by the smallest code.

    An area that crosses a boundary is therefore counted once, on the side with the most rows.
    """
    exploded = explode_levels(lookup.filter(column(origin).isNotNull()), levels)
    code_counts = exploded.groupBy(column(origin), "level", "area").agg(
        F.count("*").alias("votes")
    )
    sort_key = F.struct(-F.col("votes"), "area")
    best_codes = [
        F.min(F.when(F.col("level") == level, sort_key))["area"].alias(level)
        for level in levels
    ]
    return code_counts.groupBy(column(origin)).agg(*best_codes)
