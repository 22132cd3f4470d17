"""Compare each built-in job that has an exact expected result against its reference SQL query."""

import pytest

from rowgraft.queries import (
    areas,
    areas_sql,
    cohort,
    cohort_sql,
    crime,
    crime_sql,
    enrichment,
    enrichment_sql,
    keys,
    keys_sql,
    reports,
    reports_sql,
    timed,
    timed_sql,
)
from tests.comparing import assert_matches_sql
from tests.recording import recording

SQL_BY_JOB = {
    enrichment.enrich_all_sources: enrichment_sql.ALL_AREA_VARIABLES,
    enrichment.enrich_income: enrichment_sql.INCOME_OF_RECORDS,
    enrichment.enrich_deprivation: enrichment_sql.DEPRIVATION_OF_RECORDS,
    enrichment.enrich_crime: enrichment_sql.CRIME_OF_RECORDS,
    enrichment.enrich_census: enrichment_sql.CENSUS_OF_ADDRESSES,
    enrichment.enrich_strict: enrichment_sql.RECORDS_WITH_ALL_KEYS,
    enrichment.enrich_preview: enrichment_sql.FIRST_RECORDS_WITH_INCOME,
    enrichment.enrich_study_extract: enrichment_sql.ANALYSIS_TABLE,
    enrichment.enrich_post_transform: enrichment_sql.DEPRIVED_DOMAINS,
    enrichment.enrich_repaired_codes: enrichment_sql.RECORDS_WITH_REPAIRED_CODES,
    keys.derive_area_keys: keys_sql.AREA_KEYS_OF_RECORDS,
    keys.derive_keys_from_area: keys_sql.AREA_VARIABLES_OF_INCIDENTS,
    keys.derive_keys_multihop: keys_sql.INCOME_OF_READINGS,
    keys.map_hierarchy: keys_sql.HIERARCHY_MAPPINGS,
    keys.map_peer_identifiers: keys_sql.PEER_IDENTIFIERS,
    keys.lookup_keys: keys_sql.REQUESTED_CENSUS_ROWS,
    keys.distinct_lookup_keys: keys_sql.USABLE_POSTAL_CODES,
    keys.identifier_groups: keys_sql.IDENTIFIER_GROUPS,
    keys.shared_registry_histories: keys_sql.HISTORIES_OF_SHARED_NUMBERS,
    timed.timed_any: timed_sql.LATEST_VISIT,
    timed.timed_before: timed_sql.LAST_VISIT_BEFORE,
    timed.timed_after: timed_sql.LAST_VISIT_AFTER_DELAY,
    timed.timed_between: timed_sql.LAST_VISIT_IN_SHIFTED_PERIOD,
    timed.timed_outside: timed_sql.LAST_VISIT_OUTSIDE_PERIOD,
    timed.timed_first_presence: timed_sql.FIRST_VISIT_BY_MODE,
    timed.timed_measures: timed_sql.ALL_MEASURES_UP_TO_INDEX_DATE,
    timed.timed_delay_series: timed_sql.VISITS_AT_LANDMARKS,
    timed.timed_composite_entity: timed_sql.NEXT_VISIT_AT_OWN_SITE,
    timed.timed_custom_aggregate: timed_sql.READINGS_IN_PERIOD,
    timed.timed_aggregate_by_mode: timed_sql.READINGS_BY_MODE,
    timed.timed_exact_statistics: timed_sql.EXACT_STATISTICS_BY_MODE,
    timed.timed_robust_summary: timed_sql.ROBUST_SUMMARY_OF_PERIOD,
    timed.timed_known_at_anchor: timed_sql.BASELINE_AS_KNOWN,
    timed.timed_last_arrival: timed_sql.LAST_ARRIVAL,
    timed.timed_from_sql_source: timed_sql.FIRST_RAISED_PRESSURE,
    timed.timed_area_crime_exposure: timed_sql.CRIME_BEFORE_INDEX_MONTH,
    reports.missing_key_report: reports_sql.MISSING_KEYS,
    reports.duplicate_key_report: reports_sql.REQUESTED_DUPLICATES,
    reports.lookup_size_report: reports_sql.LOOKUP_SIZES,
    reports.crosswalk_conflict_report: reports_sql.CROSSWALK_CONFLICTS,
    reports.source_coverage_report: reports_sql.COVERAGE_BY_DISTRICT,
    reports.typed_measurements: reports_sql.CONVERTED_WEIGHTS,
    reports.header_check_report: reports_sql.HEADER_CHECKS,
    reports.data_dictionary: reports_sql.SHORT_NAMES,
    crime.typed_incidents: crime_sql.TYPED_INCIDENTS,
    crime.typed_stop_searches: crime_sql.TYPED_STOP_SEARCHES,
    crime.crime_counts_long: crime_sql.COUNTS_BY_LABEL,
    crime.crime_rates_by_level: crime_sql.RATES_BY_LEVEL,
    crime.top_crime_areas: crime_sql.TOP_AREAS,
    crime.crime_latest_outcome: crime_sql.LATEST_OUTCOMES,
    crime.repeated_crime_id_report: crime_sql.DUPLICATE_CRIME_IDS,
    crime.stop_search_area_source: crime_sql.SEARCHES_BY_NEAREST_AREA,
    cohort.cohort_by_deprivation_decile: cohort_sql.PROFILE_BY_DECILE,
    cohort.cohort_income_quintiles: cohort_sql.INCOME_QUINTILES,
    cohort.cohort_person_time_rates: cohort_sql.RATES_BY_DECILE_AND_YEAR,
    cohort.release_coarsened_extract: cohort_sql.COARSENED_RECORDS,
    cohort.cohort_raking_weights: cohort_sql.RAKING_WEIGHTS,
    cohort.screen_area_variables: cohort_sql.VARIABLE_PROFILES,
    areas.census_rollup: areas_sql.CENSUS_COUNTS_BY_LEVEL,
    areas.district_deprivation_summary: areas_sql.DEPRIVATION_BY_DISTRICT,
}

# Jobs that use a different code path when no table is small enough to broadcast.
JOBS_WITH_LARGE_JOINS = [
    enrichment.enrich_all_sources,
    enrichment.enrich_census,
    enrichment.enrich_deprivation,
    enrichment.enrich_income,
    enrichment.enrich_crime,
    enrichment.enrich_study_extract,
    keys.derive_keys_multihop,
    keys.map_peer_identifiers,
    keys.lookup_keys,
    keys.shared_registry_histories,
    timed.timed_first_presence,
    timed.timed_known_at_anchor,
    timed.timed_area_crime_exposure,
    timed.timed_exact_statistics,
    timed.timed_robust_summary,
    timed.timed_from_sql_source,
    reports.source_coverage_report,
    crime.repeated_crime_id_report,
    crime.stop_search_area_source,
    cohort.cohort_income_quintiles,
    cohort.cohort_person_time_rates,
    cohort.release_coarsened_extract,
    cohort.screen_area_variables,
    areas.census_rollup,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_sample_extract(spark, small_extract, job):
    with recording(spark) as metrics:
        assert_matches_sql(job(spark, small_extract), small_extract, SQL_BY_JOB[job])
    metrics.assert_scalable()


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_on_dirty_data(spark, untidy_extract, job):
    assert_matches_sql(job(spark, untidy_extract), untidy_extract, SQL_BY_JOB[job])


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("job", JOBS_WITH_LARGE_JOINS)
def test_job_matches_sql_without_broadcast_joins(spark, untidy_extract, job):
    with recording(spark) as metrics:
        assert_matches_sql(job(spark, untidy_extract), untidy_extract, SQL_BY_JOB[job])
    metrics.assert_scalable(may_broadcast=False)
