"""Predefined streaming jobs for study records, readings and police data.

Each takes a streaming DataFrame and an output folder, and returns a job that can be started,
stopped and restarted. Sources and crosswalks are static, except in the live job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.aggregates import count, mean
from rowgraft.functions.dates import leading_year
from rowgraft.io.batches import AppendTable
from rowgraft.io.editions import Edition, Editions
from rowgraft.io.formats import CSV
from rowgraft.io.location import PathLike
from rowgraft.io.store import TableSpec
from rowgraft.loaders.area_lookup import LOOKUP_TABLE, conform_area_lookup
from rowgraft.plans.enrichment import Enrichment, derive_keys
from rowgraft.queries.common import RECORD_PERIOD, by_area, core_area_sources
from rowgraft.queries.enrichment import MAX_DEPRIVED_DECILE
from rowgraft.sources.areas import StoredAreas
from rowgraft.sources.extract import Extract
from rowgraft.sources.keyed import TableSource
from rowgraft.sources.timed import VisitSource
from rowgraft.streaming.enrich import KeyValidator, enrich_stream
from rowgraft.streaming.job import StreamJob
from rowgraft.streaming.live import enrich_live_stream
from rowgraft.streaming.summaries import LatestVisits, RunningSummary

INCIDENT_TOTALS_TABLE = "compiled.crimes_street_totals"


def area_variables(data: Extract, records: DataFrame, output: PathLike) -> StreamJob:
    """Enrich records with area income, deprivation score and resident count, and append them.

    This makes records available for analysis during recruitment. Records with no matching area
    are kept with nulls.
    """
    enrichment = by_area(data, *core_area_sources(data), data.residents())
    return enrich_stream(records, enrichment, AppendTable(data.spark, output))


def publish_incident_totals(
    editions: Editions, lookup: DataFrame, street_crimes: DataFrame
) -> None:
    """Publish the area lookup and cumulative ``incidents`` per LSOA as a single edition.

    Only incidents with an ID are counted. New postal codes and police files arrive every few
    months; publishing them together keeps the crosswalk and source consistent for readers.
    """
    by_area = street_crimes.dropna(subset="lsoa").groupBy("lsoa")
    totals = by_area.agg(F.count("count").alias("incidents"))
    table_specs = {
        LOOKUP_TABLE: TableSpec(lambda: conform_area_lookup(lookup), "pc"),
        INCIDENT_TOTALS_TABLE: TableSpec(lambda: totals, "lsoa"),
    }
    with editions.publishing() as draft:
        draft.build(table_specs, independent=True)


def live_incident_totals(
    editions: Editions, records: DataFrame, output: PathLike
) -> StreamJob:
    """Append records enriched with LSOA incident totals from the ``edition`` current on arrival.

    This lets a long-running study resolve new postal codes without restarting the job. Records
    already written are not updated.
    """

    def build_enrichment(edition: Edition) -> Enrichment:
        totals = TableSource(
            "StreetTotals", "lsoa", edition.open(INCIDENT_TOTALS_TABLE), prefix=False
        )
        return Enrichment(
            totals, [StoredAreas(edition).hierarchy()], on_missing="report"
        )

    sink = AppendTable(records.sparkSession, output)
    return enrich_live_stream(records, editions, build_enrichment, sink)


def deprived_records_csv(
    data: Extract, records: DataFrame, output: PathLike
) -> StreamJob:
    """Append the records from the most deprived deciles to a folder of CSV files with headers.

    This supports CSV-only consumers without holding the full result in memory.
    """
    enrichment = by_area(
        data,
        data.deprivation().select(imd="imd_score", imd_decile="imd_decile"),
        transform=lambda df: df.filter(F.col("imd_decile") <= MAX_DEPRIVED_DECILE),
    )
    return enrich_stream(records, enrichment, AppendTable(data.spark, output, CSV))


def last_visit_in_period(
    data: Extract, records: DataFrame, output: PathLike
) -> StreamJob:
    """Append each record enriched with the diastolic pressure from the last visit in its period.

    Readings are aggregated into visits once, and each micro-batch is joined to the result.
    """
    source = VisitSource("visit", data.readings("diastolic"), RECORD_PERIOD)
    return enrich_stream(
        records, by_area(data, source), AppendTable(data.spark, output)
    )


def key_quarantine(data: Extract, records: DataFrame, output: PathLike) -> StreamJob:
    """Quarantine records that cannot be mapped to an LSOA. The job's result is per-site counts.

    The counts show which sites are sending invalid postal codes, in time to correct them.
    """
    return KeyValidator(
        output, data.hierarchy(), "pc", "lsoa", count_by="site_code"
    ).job(records)


def yearly_crime_counts(street_crimes: DataFrame, output: PathLike) -> StreamJob:
    """Maintain running counts of incidents with an ID, by LSOA, raw crime type and year.

    Police forces report some incidents months late. Late arrivals always count toward the year
    in which they occurred.
    """
    keys = ["lsoa", "crime_type", "year"]
    with_year = street_crimes.withColumn("year", leading_year(F.col("month"))).dropna(
        subset=keys
    )
    summary = RunningSummary(
        street_crimes.sparkSession, output, keys, {"incidents": count("count")}
    )
    return summary.job(with_year.select(*keys, "count"))


def latest_measures(readings: DataFrame, output: PathLike) -> StreamJob:
    """Maintain one row per person with systolic and diastolic pressure from their latest visit.

    The result is a keyed source of current values that avoids scanning the full history.
    """
    pressure_cols = ["systolic", "diastolic"]
    latest = LatestVisits(
        readings.sparkSession, output, "identifier", "measured_on", pressure_cols
    )
    return latest.job(readings.select("identifier", "measured_on", *pressure_cols))


def district_monthly_measures(
    data: Extract, readings: DataFrame, output: PathLike
) -> StreamJob:
    """Maintain monthly mean systolic pressure per district of residence.

    The stream is keyed only by identifier, so each micro-batch is mapped to districts via address
    and postal code. Unmatched people are grouped under a null district.
    """
    base_crosswalks = [data.hierarchy(), *data.registers(on_conflict="set_aside")]
    crosswalks = [crosswalk.for_batches() for crosswalk in base_crosswalks]
    month_start = F.trunc("measured_on", "month").alias("month_start")
    with_month = readings.select("identifier", month_start, "systolic").dropna(
        subset="month_start"
    )
    aggregates = {"readings": count(), "avg_systolic": mean("systolic")}
    summary = RunningSummary(data.spark, output, ["lad", "month_start"], aggregates)
    return summary.job(
        with_month, prepare=lambda batch: derive_keys(batch, "lad", crosswalks)
    )
