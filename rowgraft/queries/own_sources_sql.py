"""DuckDB reference queries for the jobs with user-defined sources."""

from rowgraft.queries.common_sql import (
    ENRICHED_COHORT,
    HIERARCHY,
    COHORT_WITH_AREAS,
    YEARLY_STREET_CRIME,
)

CRIME_IN_OWN_YEAR = f"""
    SELECT record_id, lsoa, year, incidents
    FROM (SELECT *, strftime(ref_date, '%Y') AS year FROM {COHORT_WITH_AREAS})
    LEFT JOIN {YEARLY_STREET_CRIME} USING (lsoa, year)"""

POSTAL_GEOGRAPHY = """
    WITH checked AS (
        SELECT record_id, pc,
               CASE WHEN regexp_full_match(pc, '[A-Z]{1,2}[0-9][0-9A-Z]?[0-9][A-Z]{2}')
                    THEN pc END AS code
        FROM cohort)
    SELECT record_id, pc, regexp_extract(code, '^[A-Z]+') AS postal_area, code[:-4] AS outward,
           code[:-4] || ' ' || code[-3] AS sector
    FROM checked"""

OUTCOME_COUNTS_OF_RECORDS = f"""
    SELECT record_id, lsoa, outcome_rows, crimes, forces
    FROM {COHORT_WITH_AREAS}
    LEFT JOIN (
        SELECT lsoa_code AS lsoa, count(*) AS outcome_rows, count(DISTINCT crime_id) AS crimes,
               count(DISTINCT reported_by) AS forces
        FROM crime_outcomes GROUP BY lsoa_code) USING (lsoa)"""

MAIN_SCORE_OF_RECORDS = f"SELECT record_id, pc, lsoa, imd FROM {ENRICHED_COHORT}"

CRIME_BY_STREET_AND_MONTH = f"""
    WITH cells AS (
        SELECT lsoa_code AS lsoa, location_text || '-' || crime_month AS label, count(crime_id) AS n
        FROM street_crimes WHERE crime_month IS NOT NULL GROUP BY ALL),
    areas AS (
        SELECT lsoa, sum(n)::BIGINT AS total,
               coalesce(list(label ORDER BY label) FILTER (label NOTNULL AND n > 0), []) AS labels,
               coalesce(list(n ORDER BY label) FILTER (label NOTNULL AND n > 0), []) AS counts
        FROM cells GROUP BY lsoa)
    SELECT address_id, lsoa, labels, counts, total
    FROM addresses LEFT JOIN {HIERARCHY} USING (pc) LEFT JOIN areas USING (lsoa)"""
