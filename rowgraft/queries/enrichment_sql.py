"""DuckDB reference queries for the area enrichment jobs."""

from rowgraft.queries.common_sql import (
    BASELINES,
    ENRICHED_COHORT,
    HIERARCHY,
    OUTCOME_INCIDENTS,
    COHORT_WITH_AREAS,
    STREET_INCIDENTS,
    TOTAL_INCOME,
    WIDE_INCOME,
    visits,
    yearly_cells_sql,
)


def _crime_arrays_sql(incidents: str, predicate: str) -> str:
    return f"""(
        WITH cells AS (SELECT * FROM {yearly_cells_sql(incidents)} WHERE {predicate}),
        grid AS (
            SELECT * FROM (SELECT DISTINCT lsoa FROM placed),
                          (SELECT DISTINCT is_total, column_name FROM cells))
        SELECT lsoa, list(amount ORDER BY is_total, column_name) AS cells
        FROM grid LEFT JOIN cells USING (lsoa, is_total, column_name) GROUP BY lsoa)"""


_CENSUS_ARRAYS = """(
    WITH grid AS (
        SELECT * FROM (SELECT DISTINCT oa FROM placed), file_headers WHERE cell_no > 0)
    SELECT oa, count(DISTINCT c.file_name) AS tables_matched,
           list(cells[cell_no] ORDER BY grid.file_name, cell_no) AS cells
    FROM grid LEFT JOIN census_rows c ON geography_code = oa AND c.file_name = grid.file_name
    GROUP BY oa)"""

ALL_AREA_VARIABLES = f"""
    WITH placed AS {COHORT_WITH_AREAS},
    income AS (
        SELECT record_id, list_value(*COLUMNS('^(net|total)_')) AS cells
        FROM placed LEFT JOIN {WIDE_INCOME} USING (msoa))
    SELECT record_id, p.oa, p.lsoa, p.msoa, income.cells AS income_cells,
           coalesce(o.cells, []) AS outcome_totals, coalesce(s.cells, []) AS street_totals,
           c.cells AS census_cells
    FROM placed p JOIN income USING (record_id)
    LEFT JOIN {_crime_arrays_sql(OUTCOME_INCIDENTS, "is_total")} o ON o.lsoa IS NOT DISTINCT FROM p.lsoa
    LEFT JOIN {_crime_arrays_sql(STREET_INCIDENTS, "is_total")} s ON s.lsoa IS NOT DISTINCT FROM p.lsoa
    JOIN {_CENSUS_ARRAYS} c ON c.oa IS NOT DISTINCT FROM p.oa"""

INCOME_OF_RECORDS = f"""
    SELECT record_id, pc, msoa, income.* EXCLUDE (msoa)
    FROM {COHORT_WITH_AREAS} LEFT JOIN {WIDE_INCOME} income USING (msoa)"""

DEPRIVATION_OF_RECORDS = f"""
    SELECT record_id, lsoa, deprivation.* EXCLUDE (lsoa_code, lsoa_name, lad_code, lad_name)
    FROM {COHORT_WITH_AREAS} LEFT JOIN deprivation ON lsoa_code = lsoa"""

CRIME_OF_RECORDS = f"""
    WITH placed AS {COHORT_WITH_AREAS}
    SELECT record_id, p.lsoa,
           coalesce(o.cells, []) AS outcome_cells, coalesce(s.cells, []) AS street_cells
    FROM placed p
    LEFT JOIN {_crime_arrays_sql(OUTCOME_INCIDENTS, "true")} o ON o.lsoa IS NOT DISTINCT FROM p.lsoa
    LEFT JOIN {_crime_arrays_sql(STREET_INCIDENTS, "true")} s ON s.lsoa IS NOT DISTINCT FROM p.lsoa"""

CENSUS_OF_ADDRESSES = f"""
    WITH placed AS (SELECT * FROM addresses LEFT JOIN {HIERARCHY} USING (pc))
    SELECT address_id, p.oa, tables_matched, cells AS census_cells
    FROM placed p JOIN {_CENSUS_ARRAYS} c ON c.oa IS NOT DISTINCT FROM p.oa"""

RECORDS_WITH_ALL_KEYS = f"""
    SELECT record_id, pc, lsoa, msoa, total_income, imd
    FROM {ENRICHED_COHORT} WHERE lsoa IS NOT NULL AND msoa IS NOT NULL"""

FIRST_RECORDS_WITH_INCOME = f"""
    SELECT record_id, lsoa, msoa, total_income, imd
    FROM (SELECT * FROM {ENRICHED_COHORT} ORDER BY record_id LIMIT 256)
    WHERE total_income IS NOT NULL"""

ANALYSIS_TABLE = f"""
    SELECT record_id, lsoa, msoa, total_income, imd,
           b.condition_date AS baseline_condition_date, b.amt_measures AS baseline_amt_measures,
           b.avg_systolic AS baseline_avg_systolic,
           f.condition_date AS followup_condition_date, f.amt_measures AS followup_amt_measures,
           f.avg_systolic AS followup_avg_systolic
    FROM {ENRICHED_COHORT}
    JOIN {BASELINES} b USING (record_id)
    JOIN {visits("m.measured_on > r.ref_date + 30", "min")} f USING (record_id)"""

DEPRIVED_DOMAINS = " UNION ALL ".join(
    f"""SELECT record_id, '{domain}' AS domain, lsoa, {domain}_decile AS decile,
               {domain}_score AS score, CAST(year(ref_date) - birth_year AS INTEGER) AS age
        FROM {ENRICHED_COHORT} WHERE {domain}_decile <= 3"""
    for domain in ("income", "health", "crime")
)

RECORDS_WITH_REPAIRED_CODES = rf"""
    WITH cleaned AS (
        SELECT record_id, pc AS typed, upper(regexp_replace(pc, '[\s\v\p{{Z}}]', '', 'g')) AS pc
        FROM cohort)
    SELECT record_id, pc, pc IS DISTINCT FROM typed AS repaired, lsoa, msoa, total_income,
           imd_score AS imd
    FROM cleaned
    LEFT JOIN {HIERARCHY} USING (pc)
    LEFT JOIN {TOTAL_INCOME} USING (msoa)
    LEFT JOIN deprivation ON lsoa_code = lsoa"""
