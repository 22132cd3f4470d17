"""Exact global ranking without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.keys import has_key
from rowgraft.functions.names import column
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join
from rowgraft.session import get_shuffle_partitions

MAX_RANGES = 256


def add_quantile_bands(
    dataset: DataFrame, value_column: str, num_bands: int, below: str, band: str
) -> DataFrame:
    """Add ``below``, the count of rows with a strictly lower value, and a 1-based quantile ``band``.

    Equal values share a band. Both columns are null where the value is null.

    Rows are counted per value and the values are range-partitioned into roughly equal sizes. Each
    range computes its own cumulative sum, offset by the total of the preceding ranges.
    """
    by_value = dataset.filter(has_key(dataset, [value_column])).groupBy(
        column(value_column).alias("value")
    )
    counts = materialize(by_value.agg(F.count("*").alias("rows")))
    num_ranges = min(get_shuffle_partitions(dataset.sparkSession), MAX_RANGES)
    boundaries = counts.approxQuantile(
        "value", [(index + 1) / num_ranges for index in range(num_ranges)], 0.001
    )
    bucketed = counts.withColumn(
        "range", _bucket_index(F.col("value"), sorted(set(boundaries)))
    )

    range_totals = dict(bucketed.groupBy("range").sum("rows").collect())
    offsets = list(
        accumulate(
            (range_totals.get(index, 0) for index in range(num_ranges + 1)), initial=0
        )
    )
    running_total = F.sum("rows").over(Window.partitionBy("range").orderBy("value"))
    rows_below = F.get(F.lit(offsets), F.col("range")) + running_total - F.col("rows")
    ranked = bucketed.select(
        F.col("value").alias(value_column), rows_below.alias(below)
    )
    band_number = (
        F.call_function("div", num_bands * column(below), F.lit(max(offsets[-1], 1)))
        + 1
    )
    return lookup_join(
        dataset, ranked.withColumn(band, band_number.cast("int")), value_column
    )


def _bucket_index(value: Column, boundaries: list[float], offset: int = 0) -> Column:
    """Count the sorted boundaries below ``value``, using a nested binary search expression."""
    if not boundaries:
        return F.lit(offset)
    middle = len(boundaries) // 2
    return F.when(
        value <= boundaries[middle], _bucket_index(value, boundaries[:middle], offset)
    ).otherwise(_bucket_index(value, boundaries[middle + 1 :], offset + middle + 1))
