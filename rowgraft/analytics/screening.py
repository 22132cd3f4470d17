"""Profile area variables over a dataset without joining them to individual records.

Records are counted per area, and each area's value is weighted by that count. The cost therefore
scales with the size of the sources, not with the number of records times the number of variables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.aggregates import weighted_sum_of_squares
from rowgraft.functions.names import column
from rowgraft.io.scratch import materialize
from rowgraft.operators.levels import OVERALL_LEVEL, explode_levels


def screen_variables(
    df: DataFrame,
    levels: Sequence[str],
    outcome_col: str,
    values_df: DataFrame,
    variables_df: DataFrame,
) -> DataFrame:
    """Compute each variable's completeness, summary statistics and correlation with the outcome.

    ``df`` has a boolean ``outcome_col`` and an area code for each of the ``levels``. ``values_df``
    has ``level``, ``area``, ``value`` and the columns of ``variables_df``, with at most one row per
    variable and area.
    """
    outcomes_df = df.select(*levels, column(outcome_col).alias("outcome"))
    by_area = explode_levels(outcomes_df, levels, overall=True).groupBy("level", "area")
    area_counts_df = by_area.agg(
        F.count("*").alias("records"),
        F.count("outcome").alias("known"),
        F.count_if("outcome").alias("positive"),
    )
    area_counts_df = materialize(area_counts_df)
    value = F.col("value")
    record_count = F.col("records")
    known_count = F.col("known")
    weighted_df = values_df.filter(value.isNotNull()).join(
        area_counts_df, ["level", "area"]
    )
    variance = F.try_divide(
        weighted_sum_of_squares(value, record_count), F.sum(record_count) - 1
    )
    profiles_df = weighted_df.groupBy(variables_df.columns).agg(
        F.sum(record_count).alias("filled"),
        (F.sum(value * record_count) / F.sum(record_count)).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sqrt(variance).alias("sd_value"),
        F.sum(known_count).alias("pairs"),
        _pearson_correlation(value, known_count, F.col("positive")).alias(
            "correlation"
        ),
    )
    all_profiles_df = variables_df.join(
        profiles_df, variables_df.columns, "left"
    ).fillna(0, ["filled", "pairs"])
    total_records = (
        area_counts_df.filter(F.col("level") == OVERALL_LEVEL)
        .agg(F.sum(record_count))
        .first()[0]
        or 0
    )
    missing_count = (total_records - F.col("filled")).alias("missing")
    stat_cols = profiles_df.drop(*variables_df.columns, "filled").columns
    return all_profiles_df.select(
        *variables_df.columns, "filled", missing_count, *stat_cols
    )


def _pearson_correlation(
    value: Column, known_count: Column, positive_count: Column
) -> Column:
    """Compute Pearson's r over records with a known outcome; null if either side is constant."""
    rate = F.try_divide(F.sum(positive_count), F.sum(known_count))
    co_moment = F.count("*") * (
        F.covar_pop(positive_count, value) - rate * F.covar_pop(known_count, value)
    )
    sum_squares_product = (
        weighted_sum_of_squares(value, known_count)
        * F.sum(known_count)
        * rate
        * (1 - rate)
    )
    paired_value = F.when(known_count > 0, value)
    return F.when(
        F.min(paired_value) < F.max(paired_value),
        F.try_divide(co_moment, F.sqrt(sum_squares_product)),
    )
