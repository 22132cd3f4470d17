"""Rates, rankings and outcomes of recorded crime.

``raw_*`` arguments have the schema of the raw police tables. ``yearly_df`` holds ``incidents`` per
``lsoa`` and ``year``. ``lsoa_df`` has one row per ``lsoa``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowgraft.functions.dates import (
    leading_year,
    month_start,
    format_month,
    calendar_months_between,
)
from rowgraft.functions.labels import period_label
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.levels import explode_levels
from rowgraft.operators.nearest import attach_nearest
from rowgraft.operators.pivot import count_by_label, count_by_year, normalize_incidents


def count_yearly_incidents(raw_df: DataFrame) -> DataFrame:
    """Count ``incidents`` that have a crime id per ``lsoa`` and ``year``, including duplicates."""
    return count_by_year(_parse_incidents(raw_df)).withColumnRenamed("area", "lsoa")


def count_incidents_by_type(raw_df: DataFrame) -> DataFrame:
    """Count incidents per LSOA, year and normalized type label, with the area's yearly total.

    The total includes incidents without a type, so it can exceed the sum over the labels.
    """
    counts_df = count_by_label(_parse_incidents(raw_df))
    area_total = F.sum("incidents").over(Window.partitionBy("area", "year"))
    return counts_df.select(
        F.col("area").alias("lsoa"),
        "year",
        "label",
        period_label(F.col("label"), F.col("year")).alias("period_label"),
        "incidents",
        "without_id",
        area_total.alias("area_total"),
    ).filter("label IS NOT NULL")


def compute_crime_rates_by_level(yearly_df: DataFrame, lsoa_df: DataFrame) -> DataFrame:
    """Compute yearly incidents per 1,000 ``residents`` for each LSOA, each ``lad`` and overall.

    Years in which an area has no incidents are zero-filled. LSOAs without residents are excluded
    from every level.
    """
    years = yearly_df.agg(F.collect_set("year")).scalar()
    populated_df = lsoa_df.filter("residents > 0")
    lsoa_years_df = populated_df.withColumn("year", F.explode(years))
    counts_df = lsoa_years_df.join(yearly_df, ["lsoa", "year"], "left").fillna(
        {"incidents": 0}
    )
    totals_df = (
        explode_levels(counts_df, ["lsoa", "lad"], overall=True)
        .groupBy("level", "area", "year")
        .agg(
            F.sum("incidents").alias("incidents"), F.sum("residents").alias("residents")
        )
    )
    return totals_df.withColumn("rate", 1000 * F.col("incidents") / F.col("residents"))


def get_top_crime_areas(
    yearly_df: DataFrame, lsoa_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the top LSOAs by incidents per ``lad`` and year, with their share of its total."""
    counts_df = yearly_df.filter("incidents > 0").join(
        lsoa_df.select("lsoa", "lad"), "lsoa"
    )
    totals_df = counts_df.groupBy("lad", "year").agg(
        F.sum("incidents").alias("district_total")
    )
    # Spark pushes the row_number limit down into each task, ahead of the shuffle.
    window = Window.partitionBy("lad", "year").orderBy(F.desc("incidents"), "lsoa")
    top_df = counts_df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
    share = (F.col("incidents") / F.col("district_total")).alias("district_share")
    joined_df = top_df.join(totals_df, ["lad", "year"])
    return joined_df.select("lad", "year", "place", "lsoa", "incidents", share)


def get_latest_outcomes(
    raw_street_df: DataFrame, raw_outcomes_df: DataFrame
) -> DataFrame:
    """Return each crime id's first month, its latest outcome, and the months between the two.

    Invalid months are ignored. Ties in the latest month go to the lexicographically first outcome.
    """
    day = month_start(F.col("month"))
    crimes_df = (
        _filter_with_crime_id(raw_street_df)
        .groupBy("crime_id")
        .agg(F.min(day).alias("first"))
    )
    # The minimum of this key picks the latest month, preferring non-null outcomes within it.
    sort_key = F.struct(-F.unix_date("day"), F.isnull("outcome"), "outcome", "day")
    dated_df = (
        _filter_with_crime_id(raw_outcomes_df)
        .withColumn("day", day)
        .filter("day IS NOT NULL")
    )
    outcomes_df = dated_df.groupBy("crime_id").agg(
        F.count("*").alias("outcome_rows"), F.min(sort_key).alias("latest")
    )
    return crimes_df.join(outcomes_df, "crime_id", "left").select(
        "crime_id",
        format_month(F.col("first")).alias("first_month"),
        F.coalesce("outcome_rows", F.lit(0)).alias("outcome_rows"),
        format_month(F.col("latest.day")).alias("latest_month"),
        F.col("latest.outcome").alias("latest_outcome"),
        calendar_months_between(F.col("first"), F.col("latest.day")).alias(
            "months_to_outcome"
        ),
    )


def find_duplicate_crime_ids(raw_df: DataFrame, category_col: str) -> DataFrame:
    """Return duplicated crime ids with their counts of rows and distinct months, areas and types."""
    crimes_df = _filter_with_crime_id(raw_df)
    duplicate_ids_df = (
        crimes_df.groupBy("crime_id").count().filter("count > 1").select("crime_id")
    )
    return (
        lookup_join(crimes_df, duplicate_ids_df, "crime_id", "left_semi")
        .groupBy("crime_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("month").alias("months"),
            F.count_distinct("lsoa").alias("areas"),
            F.count_distinct(category_col).alias("kinds"),
        )
    )


def count_searches_by_area(
    raw_searches_df: DataFrame, raw_street_df: DataFrame, radius_metres: float
) -> DataFrame:
    """Count searches per year and LSOA.

    A search takes the LSOA of the nearest incident within ``radius_metres``, or null if none exists.
    """
    year = leading_year(F.col("date")).alias("year")
    location_counts_df = raw_searches_df.groupBy("latitude", "longitude", year).agg(
        F.count("*").alias("searches"), F.count_if("outcome_to_search").alias("linked")
    )
    return (
        attach_nearest(location_counts_df, raw_street_df, "lsoa", radius_metres)
        .groupBy("lsoa", "year")
        .agg(F.sum("searches").alias("searches"), F.sum("linked").alias("linked"))
    )


def _parse_incidents(raw_df: DataFrame) -> DataFrame:
    return normalize_incidents(
        raw_df, area="lsoa", month="month", category="crime_type", counted="count"
    )


def _filter_with_crime_id(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumnRenamed("count", "crime_id").filter("crime_id IS NOT NULL")
