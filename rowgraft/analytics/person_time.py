"""Person-time under observation, used as the denominator of rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.keys import has_key
from rowgraft.functions.names import Names, quote_identifiers, normalize_names, column


def build_disjoint_spells(
    periods_df: DataFrame, person_cols: Names, start_col: str, end_col: str
) -> DataFrame:
    """Trim each person's periods into non-overlapping spells that cover the same days.

    Both bounds are inclusive. Periods that end before they start, or have a missing person key or
    date, are dropped. Periods with the same start date are first reduced to the longest, so the rows
    sorted per person are bounded by the number of calendar days, however many records they have.
    """
    person_keys = quote_identifiers(normalize_names(person_cols))
    start = column(start_col)
    end = column(end_col)
    valid_df = periods_df.filter(
        has_key(periods_df, normalize_names(person_cols)) & (start <= end)
    )
    longest_df = valid_df.groupBy(*person_keys, start).agg(F.max(end).alias(end_col))
    preceding_window = (
        Window.partitionBy(person_keys)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_start = F.greatest(start, F.date_add(F.max(end).over(preceding_window), 1))
    return longest_df.withColumn(start_col, trimmed_start).filter(start <= end)


def split_by_year(spells_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each spell into one row per calendar ``year``, clipped to it, with its ``days``."""
    start, end = column(start_col), column(end_col)
    exploded_df = spells_df.withColumn(
        "year", F.explode(F.sequence(F.year(start), F.year(end)))
    )
    clipped_bounds = {
        start_col: F.greatest(start, F.make_date("year", F.lit(1), F.lit(1))),
        end_col: F.least(end, F.make_date("year", F.lit(12), F.lit(31))),
    }
    return exploded_df.withColumns(clipped_bounds).withColumn(
        "days", F.date_diff(end, start) + 1
    )
