"""DuckDB reference queries for the exact (non-approximate) cohort analyses."""

from rowgraft.queries.common_sql import BASELINES, ENRICHED_COHORT, COHORT_WITH_AREAS

PROFILE_BY_DECILE = f"""
    SELECT imd_decile, count(*) AS records, count(DISTINCT identifier) AS people,
           avg(year(ref_date) - birth_year) AS mean_age, avg(total_income) AS mean_income,
           avg(readmitted::INTEGER) AS readmitted_share, avg(avg_systolic) AS mean_systolic
    FROM {ENRICHED_COHORT} JOIN (SELECT record_id, avg_systolic FROM {BASELINES}) USING (record_id)
    GROUP BY imd_decile"""

RATES_BY_DECILE_AND_YEAR = f"""
    WITH observed AS (
        SELECT DISTINCT identifier,
               unnest(generate_series(begin_date, end_date, INTERVAL 1 DAY))::DATE AS measured_on
        FROM cohort WHERE begin_date <= end_date),
    raised AS (
        SELECT DISTINCT identifier, measured_on, true AS is_raised
        FROM measurements WHERE systolic >= 140),
    homes AS (
        SELECT identifier, first(imd_decile ORDER BY record_id) AS imd_decile
        FROM {ENRICHED_COHORT} GROUP BY identifier)
    SELECT imd_decile, year(measured_on)::INTEGER AS year, count(DISTINCT identifier) AS people,
           count(*) AS person_days, count(is_raised) AS raised_days,
           365250 * raised_days / person_days AS rate
    FROM observed JOIN homes USING (identifier) LEFT JOIN raised USING (identifier, measured_on)
    GROUP BY 1, 2"""

_COARSENING_CTES = ", ".join(
    f"""tried_{step + 1} AS (
        SELECT * EXCLUDE (sharing) REPLACE (
            coalesce(place, if(sharing >= 10 AND {level} IS NOT NULL,
                {{'level': '{level}', 'area': {level}, 'people': sharing}}, NULL)) AS place)
        FROM (SELECT *, count(DISTINCT identifier) OVER alike AS sharing
              FROM tried_{step} WINDOW alike AS (PARTITION BY {level}, place IS NULL)))"""
    for step, level in enumerate(["oa", "lsoa", "msoa", "lad"])
)

COARSENED_RECORDS = f"""
    WITH tried_0 AS (
        SELECT *, NULL::STRUCT(level TEXT, area TEXT, people BIGINT) AS place
        FROM {ENRICHED_COHORT}), {_COARSENING_CTES}
    SELECT record_id, place.level, place.area, place.people,
           if(place.level IN ('oa', 'lsoa'), imd, NULL) AS imd,
           if(place.level <> 'lad', total_income, NULL) AS total_income
    FROM tried_4"""

INCOME_QUINTILES = f"""
    SELECT record_id, msoa, total_income,
           CASE WHEN total_income IS NOT NULL
                THEN rank() OVER (ORDER BY total_income NULLS LAST) - 1 END AS poorer_records,
           (1 + 5 * poorer_records // count(total_income) OVER ())::INTEGER AS quintile
    FROM {ENRICHED_COHORT}"""

_MARGINS = ["lad", "imd_decile", "age_band"] * 10
_RAKING_CTES = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (weight * {margin}_target / sum(weight) OVER (PARTITION BY {margin})
                          AS weight)
        FROM step_{step})""" for step, margin in enumerate(_MARGINS))

RAKING_WEIGHTS = f"""
    WITH areas AS (
        SELECT lsoa_code AS lsoa, lad_code, imd_decile,
               sum(pop_0_15 + pop_16_59 + pop_60_plus) OVER (PARTITION BY lad_code) AS lad_target,
               sum(pop_0_15 + pop_16_59 + pop_60_plus) OVER (PARTITION BY imd_decile)
                   AS imd_decile_target,
               [sum(pop_0_15) OVER (), sum(pop_16_59) OVER (), sum(pop_60_plus) OVER ()] AS by_band
        FROM deprivation
        WHERE imd_decile IS NOT NULL AND pop_0_15 > 0 AND pop_16_59 > 0 AND pop_60_plus > 0),
    aged AS (
        SELECT record_id, lsoa, year(ref_date) - birth_year AS age,
               1 + (age >= 16)::INTEGER + (age >= 60)::INTEGER AS band
        FROM {COHORT_WITH_AREAS} WHERE age IS NOT NULL),
    step_0 AS (
        SELECT record_id, lad_code AS lad, imd_decile, lad_target, imd_decile_target,
               ['0_15', '16_59', '60_plus'][band] AS age_band, by_band[band] AS age_band_target,
               1::DOUBLE AS weight
        FROM aged JOIN areas USING (lsoa)),
    {_RAKING_CTES}
    SELECT record_id, lad, imd_decile, age_band, weight FROM step_{len(_MARGINS)}"""

VARIABLE_PROFILES = f"""
    WITH placed AS {COHORT_WITH_AREAS},
    scores AS (
        SELECT lsoa_code, COLUMNS('_(score|rank|decile)$|^pop_')::DOUBLE FROM deprivation),
    named AS (
        SELECT readmitted, file_name, held_in, value FROM placed
        JOIN (UNPIVOT income_estimates ON income, upper_ci, lower_ci, ci
              INTO NAME held_in VALUE value) ON msoa_code = msoa
        UNION ALL SELECT readmitted, 'deprivation.csv', held_in, value FROM placed
        JOIN (UNPIVOT scores ON COLUMNS(* EXCLUDE (lsoa_code)) INTO NAME held_in VALUE value)
          ON lsoa_code = lsoa),
    attached AS (
        SELECT readmitted::INTEGER AS outcome, file_name, column_no, value
        FROM named JOIN file_headers USING (file_name, held_in)
        UNION ALL SELECT readmitted::INTEGER, file_name, column_no, cells[cell_no]
        FROM placed JOIN census_rows ON geography_code = oa JOIN file_headers USING (file_name)
        WHERE cell_no > 0)
    SELECT file_name, column_no, count(value) AS filled,
           (SELECT count(*) FROM cohort) - count(value) AS missing, avg(value) AS mean_value,
           min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS sd_value,
           count(value + outcome) AS pairs, nullif(corr(value, outcome), 'NaN') AS correlation
    FROM file_headers LEFT JOIN attached USING (file_name, column_no)
    WHERE cell_no > 0 OR regexp_matches(held_in, '_(score|rank|decile)$|^pop_|^income$|(^|_)ci$')
    GROUP BY file_name, column_no"""
