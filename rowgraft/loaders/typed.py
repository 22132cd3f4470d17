"""Cast raw police data to its declared types. Invalid values become null; no rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.dates import month_start, utc_time, written_day


def cast_incidents(raw_df: DataFrame) -> DataFrame:
    """Cast the raw street or outcome table. ``bad_month`` flags months that failed to parse."""
    month = month_start(F.col("month"))
    crime_type = (
        F.col("crime_type")
        if "crime_type" in raw_df.columns
        else F.lit(None).cast("string")
    )
    return raw_df.select(
        F.col("count").alias("id"),
        month.alias("month"),
        (F.col("month").isNotNull() & month.isNull()).alias("bad_month"),
        "longitude",
        "latitude",
        F.col("lsoa").alias("lsoa_code"),
        crime_type.alias("crime_type"),
        "outcome",
    )


def cast_stop_searches(raw_df: DataFrame) -> DataFrame:
    """Type the raw stop-and-search table, giving both the local day and the UTC instant."""
    return raw_df.select(
        F.col("type").alias("search_type"),
        written_day(F.col("date")).alias("search_day"),
        utc_time(F.col("date")).alias("search_utc"),
        "longitude",
        "latitude",
        F.col("age").alias("age_range"),
        "object_of_search",
        "outcome",
        F.col("outcome_to_search").alias("outcome_linked"),
        F.col("removal_of_inner_clothing").alias("clothing_removed"),
    )
