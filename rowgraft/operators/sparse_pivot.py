"""Per-area counts by category and period, for labels with too high a cardinality to be columns.

A wide pivot must collect its labels to the driver, and stores a cell for every label in every area.
Here each area gets a map of only its own labels, so the schema never depends on the data.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column, require_columns

LabelFunction = Callable[[Column, Column], Column]


def dashed_label(category: Column, period: Column) -> Column:
    """Concatenate the category and period verbatim with a dash. Null if either is null."""
    return F.concat(category.cast("string"), F.lit("-"), period.cast("string"))


def sparse_pivot(
    rows: DataFrame,
    key: str,
    *,
    category: str,
    period: str,
    counted: str,
    label: LabelFunction = dashed_label,
) -> DataFrame:
    """Return one row per ``key``, with a ``counts`` map by label in code-point order and a ``total``.

    Counts the non-null values of ``counted``, including duplicates. Rows with a null key or period
    are ignored. Labels with a zero count are omitted, so a map may be empty, and rows with a null
    label contribute only to the total. Rows are partially aggregated before the shuffle, so the
    cost of a hot area is bounded by its number of labels.
    """
    require_columns(rows, [key, category, period, counted], "The table to count")
    valid_df = rows.filter(column(key).isNotNull() & column(period).isNotNull())
    grouped = valid_df.groupBy(
        column(key), label(column(category), column(period)).alias("_label")
    )
    is_valid_entry = F.isnotnull("_label") & (F.col("_count") > 0)
    entries = F.collect_list(F.when(is_valid_entry, F.struct("_label", "_count")))
    return (
        grouped.agg(F.count(column(counted)).alias("_count"))
        .groupBy(column(key))
        .agg(
            F.map_from_entries(F.sort_array(entries)).alias("counts"),
            F.sum("_count").alias("total"),
        )
    )


def get_sparse_count(counts: Column, label: Column | str) -> Column:
    """Look up a label's count as in a wide pivot: 0 for a missing label, null for a missing area.

    The label can vary by record, so each record can look up its own street or month.
    """
    return F.when(
        counts.isNotNull(), F.coalesce(F.try_element_at(counts, F.lit(label)), F.lit(0))
    )
