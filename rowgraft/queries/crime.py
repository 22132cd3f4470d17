"""Type casting, aggregation, ranking and outcome tracking for police data."""

from pyspark.sql import DataFrame, SparkSession

from rowgraft.analytics import crime
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.io.tables import save_output
from rowgraft.loaders.police import OUTCOMES, STOP_AND_SEARCH, STREET
from rowgraft.loaders.typed import cast_incidents, cast_stop_searches
from rowgraft.operators.combine import union_with_label
from rowgraft.queries.common import load_lsoa_deprivation, resolve_output_folder
from rowgraft.sources.extract import Extract

TOP_N_AREAS = 5
SEARCH_RADIUS_METRES = 500


def typed_incidents(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save street crimes and outcomes as separate tables with parsed dates, and return their union.

    Parsed dates let incidents be used as events in temporal joins. A malformed month becomes null
    and is flagged in ``bad_month``; no rows are dropped.
    """
    data = Extract(spark, sf_dir)
    folder = resolve_output_folder(spark, output, "typed-incidents")
    saved_tables = {
        family.marker: save_output(
            cast_incidents(data.police_rows(family)), folder / family.marker
        )
        for family in (STREET, OUTCOMES)
    }
    return union_with_label(saved_tables, "family")


def typed_stop_searches(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save stop-and-search records with a local date and a UTC timestamp.

    Both are parsed from a timestamp string with a UTC offset, and are null if the date is invalid.
    Use the local date for daily counts and the UTC timestamp for ordering across DST transitions.
    """
    typed_searches = cast_stop_searches(
        Extract(spark, sf_dir).police_rows(STOP_AND_SEARCH)
    )
    return save_output(
        typed_searches,
        resolve_output_folder(spark, output, "typed-searches") / "stop_searches",
    )


def crime_counts_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count street crimes by LSOA, year and normalised type label, reporting null IDs separately.

    The long format is easier to chart and filter than the wide source. ``without_id`` counts the
    reports that the wide source excludes, since some crime types never have an ID.
    """
    return crime.count_incidents_by_type(Extract(spark, sf_dir).police_rows(STREET))


def crime_rates_by_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute yearly street crimes per 1,000 residents by LSOA, by district and overall.

    Rates make areas of different sizes comparable. Only LSOAs with a known population are
    included, so yearly totals reconcile across all levels.
    """
    data = Extract(spark, sf_dir)
    yearly_counts = materialize(crime.count_yearly_incidents(data.police_rows(STREET)))
    return crime.compute_crime_rates_by_level(
        yearly_counts, load_lsoa_deprivation(data)
    )


def top_crime_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five LSOAs by street crime count for each district and year.

    ``district_share`` shows how concentrated a district's crime is. Ties are broken by ascending
    LSOA code.
    """
    data = Extract(spark, sf_dir)
    yearly_counts = crime.count_yearly_incidents(data.police_rows(STREET))
    return crime.get_top_crime_areas(
        yearly_counts, load_lsoa_deprivation(data), TOP_N_AREAS
    )


def crime_latest_outcome(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest outcome and the months to that outcome for each crime ID.

    The street files only record the status at the time of filing. Returns one row per crime ID,
    with ``outcome_rows`` set to 0 for crimes with no outcome.
    """
    data = Extract(spark, sf_dir)
    return crime.get_latest_outcomes(
        data.police_rows(STREET), data.police_rows(OUTCOMES)
    )


def repeated_crime_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ids that come more than once in a family, and so count more than once.

    The numbers of different months, areas and kinds tell a row that was delivered twice from an id
    that was used again.
    """
    data = Extract(spark, sf_dir)
    reports = {
        family.marker: crime.find_duplicate_crime_ids(
            data.police_rows(family), family.category
        )
        for family in (STREET, OUTCOMES)
    }
    return union_with_label(reports, "family")


def stop_search_area_source(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save yearly stop-and-search counts by the LSOA of the nearest incident within 500 m.

    The stop-and-search files have coordinates but no area code, so a join key must be derived to
    use them as a source. Unmatched searches are counted under a null ``lsoa``.
    """
    data = Extract(spark, sf_dir)
    searches = data.police_rows(STOP_AND_SEARCH)
    incidents = data.police_rows(STREET)
    counts = crime.count_searches_by_area(searches, incidents, SEARCH_RADIUS_METRES)
    return save_output(
        counts, resolve_output_folder(spark, output, "searches") / "searches_yearly"
    )
