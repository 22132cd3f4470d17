"""Enrich each record with readings, joined on person identifier and the record's time window.

Rows tied on the selected date are counted and averaged. If no reading matches, or the record has
a null identifier or anchor date, all added columns are null, including the counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.functions import aggregates as agg
from rowgraft.functions.dates import month_start, format_month, shift_days
from rowgraft.functions.names import column
from rowgraft.functions.numbers import parse_number
from rowgraft.functions.order_statistics import (
    OrderStatistic,
    commonest,
    median,
    quantile,
    trimmed_mean,
)
from rowgraft.loaders.police import STREET
from rowgraft.operators.time_window import TimeWindow
from rowgraft.plans.config import run_configured
from rowgraft.plans.enrichment import Enrichment
from rowgraft.queries.common import BEFORE_INDEX_DATE, RECORD_PERIOD, by_area
from rowgraft.sources.base import Source
from rowgraft.sources.extract import SCHEMAS, Extract
from rowgraft.sources.timed import Events, PeriodSource, VisitSource, WindowSource

ANY_TIME = TimeWindow("any")
AFTER_INDEX_DATE = replace(BEFORE_INDEX_DATE, mode="after")
OUTSIDE_RECORD_PERIOD = replace(RECORD_PERIOD, mode="outside")
ALL_MODE_WINDOWS = (
    ANY_TIME,
    BEFORE_INDEX_DATE,
    AFTER_INDEX_DATE,
    RECORD_PERIOD,
    OUTSIDE_RECORD_PERIOD,
)

DELAY_DAYS = 30
LANDMARK_DELAYS = (-365, -30.7, 0, 30.7, 365)
HIGH_SYSTOLIC = 140
EXPOSURE_MONTHS = 12
TRIM_FRACTION = 0.1
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DISTINCT_COUNT_COLUMNS = {
    "distinct_systolic": "systolic",
    "distinct_sites": "site_code",
}

_SYSTOLIC_SLOPE = "regr_slope(systolic, unix_date(measured_on))"
EXACT_STATISTICS = {
    "readings": "count(*)",
    "median_systolic": median("systolic"),
    "commonest_systolic": commonest("systolic"),
    "slope": f"""CASE WHEN min(measured_on) = max(measured_on) THEN NULL
                      WHEN abs({_SYSTOLIC_SLOPE}) < 1e-9 THEN 0 ELSE {_SYSTOLIC_SLOPE} END""",
}

RAISED_PRESSURES = """
    SELECT identifier, measured_on, systolic, systolic - diastolic AS pulse_pressure
    FROM {measurements}
    WHERE systolic >= 140 OR diastolic >= 90"""


def timed_any(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the person's latest visit, with no date filter.

    This represents the person's current state, so all of their records get the same visit.
    """
    return _attach_systolic_visit(spark, sf_dir, ANY_TIME)


def timed_before(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the baseline: the latest visit strictly before the index date.

    Visits on the index date are excluded because they may already reflect the event under study.
    """
    return _attach_systolic_visit(spark, sf_dir, BEFORE_INDEX_DATE)


def timed_after(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the latest (not the earliest) visit more than 30 days after the index date.

    This is the long-term outcome. The delay excludes readings from the acute phase.
    """
    return _attach_systolic_visit(
        spark, sf_dir, replace(AFTER_INDEX_DATE, delay=DELAY_DAYS)
    )


def timed_between(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the latest visit in the record's period, with both bounds shifted 30 days later.

    The shift accounts for a lagged effect. Both bounds are inclusive, and a period that ends
    before it starts matches no visits.
    """
    return _attach_systolic_visit(
        spark, sf_dir, replace(RECORD_PERIOD, delay=DELAY_DAYS)
    )


def timed_outside(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the latest visit outside the record's period. The delay is ignored in this mode.

    This provides a comparison reading from when the person was not under observation.
    """
    return _attach_systolic_visit(
        spark, sf_dir, replace(OUTSIDE_RECORD_PERIOD, delay=DELAY_DAYS)
    )


def timed_composite_entity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the first visit after the index date, joining on both person and site.

    Sites may measure differently, so readings from other sites are excluded.
    """
    join_keys = ("identifier", "site_code")
    return _attach_systolic_visit(
        spark, sf_dir, AFTER_INDEX_DATE, first=True, entity=join_keys
    )


def timed_known_at_anchor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the point-in-time baseline as of the index date, excluding late-arriving rows.

    This prevents data leakage when training a model that makes predictions on that date.
    """
    return _attach_systolic_visit(
        spark, sf_dir, BEFORE_INDEX_DATE, received="received_at"
    )


def timed_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach both pressures and the weight from the latest visit on or before the index date.

    Weight is stored as text. All three variables come from the same date for consistency. A
    variable with no valid value on that date is null, not forward-filled from an earlier visit.
    """
    data = Extract(spark, sf_dir)
    readings = data.readings("systolic", "diastolic", "weight_kg")
    return _enrich_with_source(
        data, VisitSource("visit", readings, replace(BEFORE_INDEX_DATE, delay=1))
    )


def timed_last_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the last readings received before the index date, at second precision.

    This is the latest entry staff would have seen, which is not necessarily the latest measurement.
    """
    data = Extract(spark, sf_dir)
    arrivals = Events(
        data.table("measurements"), "identifier", "received_at", ["systolic"]
    )
    enriched_df = _enrich_with_source(
        data, VisitSource("arrival", arrivals, BEFORE_INDEX_DATE)
    )
    return enriched_df.withColumnRenamed("condition_date", "received_at")


def timed_first_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five rows per record, with the earliest matching visit for each time mode.

    These identify onsets, such as the first visit overall, the first in the period, and the first
    after the index date.
    """
    data = Extract(spark, sf_dir)
    readings = data.readings("systolic")
    sources = [
        VisitSource(window.mode, readings, window, first=True)
        for window in ALL_MODE_WINDOWS
    ]
    return _unpivot_by_mode(data.table("cohort"), sources)


def timed_delay_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per record and landmark date, with the latest visit before that date.

    This aligns irregular visits on a common time axis, from a year before the index date to a year
    after. ``cutoff`` is the landmark date.
    """
    data = Extract(spark, sf_dir)
    landmarks = [
        F.struct(
            F.lit(int(delay)).alias("delay_days"),
            shift_days(F.col("ref_date"), delay).alias("cutoff"),
        )
        for delay in LANDMARK_DELAYS
    ]
    landmarks_df = data.table("cohort").select(
        "record_id", "identifier", F.inline(F.array(*landmarks))
    )
    source = VisitSource(
        "visit", data.readings("systolic"), TimeWindow("before", "cutoff")
    )
    return (
        Enrichment(source.unprefixed(), on_missing="ignore")
        .apply(landmarks_df)
        .drop("identifier")
    )


def timed_custom_aggregate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach the counts, min, max and mean of all systolic readings in the record's period.

    The aggregates cover the whole period rather than one visit. Rows are weighted equally, and a
    reading contributes to every record whose period contains it.
    """
    data = Extract(spark, sf_dir)
    aggregates = {
        "readings": agg.count(),
        "visit_days": agg.active_days(),
        "high_readings": agg.count_if(F.col("systolic") >= HIGH_SYSTOLIC),
        "min_systolic": agg.minimum("systolic"),
        "max_systolic": agg.maximum("systolic"),
        "avg_systolic": agg.mean("systolic"),
    }
    return _enrich_with_source(
        data, PeriodSource("period", data.readings(), RECORD_PERIOD, aggregates)
    )


def timed_aggregate_by_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five rows per record, with the reading count and mean for each time mode.

    Use these to compare a person's readings before and after the index date, and inside and
    outside the period.
    """
    data = Extract(spark, sf_dir)
    readings = data.readings()
    aggregates = {"readings": agg.count(), "avg_systolic": agg.mean("systolic")}
    sources = [
        PeriodSource(window.mode, readings, window, aggregates)
        for window in ALL_MODE_WINDOWS
    ]
    return _unpivot_by_mode(data.table("cohort"), sources)


def timed_period_quantiles(
    spark: SparkSession,
    sf_dir: str,
    shares: Mapping[str, float] = QUARTILES,
    counted: Mapping[str, str] = DISTINCT_COUNT_COLUMNS,
) -> DataFrame:
    """Attach approximate systolic quantiles and distinct counts over the record's period.

    Unlike the mean, the median is robust to outliers such as 0 or 999. Results come from sketches:
    quantiles are within 1% in rank and counts within 5%. Both are exact for people with a typical
    number of readings.
    """
    data = Extract(spark, sf_dir)
    aggregates = {
        "readings": agg.count("systolic"),
        "quantiles": agg.quantiles("systolic", *shares.values()),
        **{
            name: agg.distinct_count(column(input_col))
            for name, input_col in counted.items()
        },
    }
    enriched_df = _enrich_with_source(
        data, PeriodSource("period", data.readings(), RECORD_PERIOD, aggregates)
    )
    quantile_cols = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(shares)
    )
    return enriched_df.select("record_id", "readings", *quantile_cols, *counted)


def timed_exact_statistics(
    spark: SparkSession,
    sf_dir: str,
    aggregates: Mapping[str, Column | str | OrderStatistic] = EXACT_STATISTICS,
    windows: Sequence[TimeWindow] = ALL_MODE_WINDOWS,
) -> DataFrame:
    """Return the exact median, most frequent value and trend per record and time mode.

    Published results must be exactly reproducible, which sketches do not guarantee. Readings with
    a null systolic value are excluded. Ties for the most frequent value resolve to the smallest.
    The trend is the least-squares slope per day: null with fewer than two distinct dates, and 0 if
    within rounding error of zero. Callers may pass any other Spark ``aggregates``, and ``windows``
    with distinct modes.
    """
    data = Extract(spark, sf_dir)
    measurements_df = data.table("measurements").dropna(subset="systolic")
    readings = Events(measurements_df, "identifier", "measured_on")
    sources = [
        WindowSource(window.mode, readings, window, aggregates) for window in windows
    ]
    return _unpivot_by_mode(data.table("cohort"), sources)


def timed_robust_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the readings in each record's period with statistics robust to data entry errors.

    Outliers such as 0 or 999 distort a mean, so the systolic mean is trimmed by 10% at each tail,
    and weights that parse as numbers are summarized by their exact quartiles. ``usual_site`` is the
    person's most frequent measurement site. No single task collects all of a period's readings,
    even for the catch-all identifier.
    """
    data = Extract(spark, sf_dir)
    aggregates = {
        "readings": "count(*)",
        "usual_site": commonest("site_code"),
        "trimmed_systolic": trimmed_mean("systolic", TRIM_FRACTION),
        **{
            f"weight_{name}": quantile("weight_kg", probability)
            for name, probability in QUARTILES.items()
        },
    }
    parsed_df = data.table("measurements").withColumn(
        "weight_kg", parse_number(F.col("weight_kg"))
    )
    readings = Events(parsed_df, "identifier", "measured_on")
    return _enrich_with_source(
        data, WindowSource("period", readings, RECORD_PERIOD, aggregates)
    )


def readings_by_arrival(data: Extract, records: DataFrame) -> DataFrame:
    """Aggregate readings by arrival time, returning one row per record and anchored time mode.

    Anchors are timestamps, so time of day matters: a morning reading precedes a noon anchor on the
    same day. Anchors are shifted 30 days later, except in ``outside`` mode.
    """
    arrivals = Events(data.table("measurements"), "identifier", "received_at")
    aggregates = {
        "readings": agg.count(),
        "first_at": agg.minimum("received_at"),
        "last_at": agg.maximum("received_at"),
        "avg_systolic": agg.mean("systolic"),
    }
    windows = [
        replace(window, delay=DELAY_DAYS)
        for window in ALL_MODE_WINDOWS
        if window.anchors
    ]
    sources = [
        PeriodSource(window.mode, arrivals, window, aggregates) for window in windows
    ]
    return _unpivot_by_mode(records, sources)


def timed_from_sql_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each record's first raised blood pressure after the index date in a config-driven run.

    The events are defined by a SQL query in the config, so a new study endpoint needs no code.
    """

    def build_table_config(table: str) -> dict:
        return {
            "path": str(Extract(spark, sf_dir).path(table)),
            "schema": SCHEMAS[table],
        }

    events = {
        "rows": {
            "query": RAISED_PRESSURES,
            "tables": {"measurements": build_table_config("measurements")},
        },
        "entity": "identifier",
        "date": "measured_on",
        "variables": ["systolic", "pulse_pressure"],
    }
    onset_options = {"mode": "after", "ref_date": "ref_date", "first": True}
    config = {
        "dataset": build_table_config("cohort"),
        "events": {"raised": events},
        "sources": [
            {"kind": "visit", "name": "raised", "events": "raised", **onset_options}
        ],
        "on_missing": "report",
        "separator": "_",
    }
    enriched_df = run_configured(spark, config)
    return enriched_df.select("record_id", enriched_df.colRegex("`raised_.*`"))


def timed_area_crime_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crimes in the record's LSOA over the 12 calendar months before its index month.

    Unlike a calendar-year count, this includes no data from after the index date. ``reports``
    counts all rows with a valid month, and ``incidents`` counts those that also have an ID.
    """
    data = Extract(spark, sf_dir)
    reports_df = data.police_rows(STREET).withColumn("day", month_start(F.col("month")))
    index_month = F.trunc("ref_date", "month")
    cohort_df = data.table("cohort").select(
        "record_id",
        "pc",
        F.add_months(index_month, -EXPOSURE_MONTHS).alias("begin_date"),
        shift_days(index_month, -1).alias("end_date"),
    )
    aggregates = {
        "reports": agg.count(),
        "incidents": agg.count("count"),
        "last_day": agg.maximum("day"),
    }
    exposure_source = PeriodSource(
        "crime", Events(reports_df, "lsoa", "day"), RECORD_PERIOD, aggregates
    )
    enriched_df = by_area(data, exposure_source, on_missing="ignore").apply(cohort_df)
    last_month = format_month(F.col("last_day")).alias("last_month")
    return enriched_df.select("record_id", "lsoa", "reports", "incidents", last_month)


def _attach_systolic_visit(
    spark: SparkSession,
    sf_dir: str,
    window: TimeWindow,
    first: bool = False,
    **event_options,
) -> DataFrame:
    data = Extract(spark, sf_dir)
    readings = data.readings("systolic", **event_options)
    return _enrich_with_source(
        data, VisitSource("visit", readings, window, first=first)
    )


def _enrich_with_source(data: Extract, source: Source) -> DataFrame:
    cohort_df = data.table("cohort").select("record_id", *source.keys)
    return (
        Enrichment(source.unprefixed(), on_missing="ignore")
        .apply(cohort_df)
        .drop(*source.keys)
    )


def _unpivot_by_mode(records: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Attach sources named after their modes in one run, then unpivot to one row per mode."""
    wide_df = Enrichment(sources, on_missing="ignore").apply(records)
    mode_structs = []
    for source in sources:
        prefix = f"{source.name}."
        source_cols = [name for name in wide_df.columns if name.startswith(prefix)]
        fields = [column(name).alias(name.removeprefix(prefix)) for name in source_cols]
        mode_structs.append(F.struct(F.lit(source.name).alias("mode"), *fields))
    return wide_df.select("record_id", F.inline(F.array(*mode_structs)))
