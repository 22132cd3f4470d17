"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column
from rowgraft.operators.levels import OVERALL_LEVEL, explode_levels
from rowgraft.operators.skew import approx_top_values

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def find_hot_keys(df: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Return ``key_value`` and ``estimated_rows`` for keys on roughly ``min_share`` of rows or more."""
    top_values_df = approx_top_values(df, column(key_col))
    hot_keys_df = top_values_df.filter(
        F.col("estimated_rows") >= min_share * F.col("total_rows")
    )
    return hot_keys_df.select(F.col("value").alias("key_value"), "estimated_rows")


def estimate_people_per_area(
    df: DataFrame, person_col: str, levels: Sequence[str]
) -> DataFrame:
    """Count ``records`` exactly and distinct ``people`` approximately, per area and overall.

    Sketches are built once at the finest grain, then merged for coarser areas.
    """
    sketches_df = df.groupBy(*map(column, levels)).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(column(person_col), HLL_PRECISION_BITS).alias("sketch"),
    )
    agg_exprs = [
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("people"),
    ]
    area_totals_df = (
        explode_levels(sketches_df, levels).groupBy("level", "area").agg(*agg_exprs)
    )
    return area_totals_df.union(
        sketches_df.select(F.lit(OVERALL_LEVEL), F.lit(OVERALL_LEVEL), *agg_exprs)
    )


def estimate_quantiles_by_group(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count of non-null ``readings`` and each named approximate quantile, per group."""
    estimates = F.percentile_approx(
        column(value_col), list(quantiles.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    non_null_df = df.filter(column(value_col).isNotNull())
    return non_null_df.groupBy(column(group_col)).agg(
        F.count("*").alias("readings"), *quantile_cols
    )
