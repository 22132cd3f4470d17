"""DuckDB SQL fragments shared across the reference queries."""

from rowgraft.functions.labels import UNABBREVIATED_WORDS
from rowgraft.loaders.income import INCOME_FILES

HIERARCHY = """(
    SELECT replace(pcd7, ' ', '') AS pc,
           oa11cd AS oa, lsoa11cd AS lsoa, msoa11cd AS msoa, ladcd AS lad
    FROM area_lookup)"""

TOTAL_INCOME = """(
    SELECT msoa_code AS msoa, income AS total_income
    FROM income_estimates WHERE file_name = '1totalannualincome.csv')"""

COHORT_WITH_AREAS = f"(SELECT * FROM cohort LEFT JOIN {HIERARCHY} USING (pc))"

ENRICHED_COHORT = f"""(
    SELECT *, imd_score AS imd
    FROM {COHORT_WITH_AREAS}
    LEFT JOIN {TOTAL_INCOME} USING (msoa)
    LEFT JOIN deprivation ON lsoa_code = lsoa)"""

UNAMBIGUOUS_ADDRESSES = """(
    SELECT identifier, min(address_id) AS address_id
    FROM person_links GROUP BY identifier HAVING count(DISTINCT address_id) = 1)"""

_INCOME_MEASURES = ", ".join(
    f"max({column}) FILTER (file_name = '{file.name}') AS {measure}{suffix}"
    for measure, file in INCOME_FILES.items()
    for column, suffix in [
        ("income", ""),
        ("upper_ci", "_upper_ci"),
        ("lower_ci", "_lower_ci"),
        ("ci", "_ci"),
    ]
)
WIDE_INCOME = f"""(
    SELECT msoa_code AS msoa, {_INCOME_MEASURES}
    FROM income_estimates WHERE msoa_code IS NOT NULL GROUP BY msoa_code)"""

VALID_MONTH_PATTERN = "'[0-9]{4}-(0[1-9]|1[0-2])'"

PARSED_WEIGHT = r"""CASE WHEN regexp_full_match(trim(weight_kg, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                  THEN CAST(trim(weight_kg, ' ') AS DOUBLE) END"""


def year_sql(expr: str) -> str:
    """Build SQL that extracts the year (the leading digits before a dash), or null if absent."""
    return f"nullif(regexp_extract({expr}, '^([0-9]+)-', 1), '')"


def incidents_sql(table: str, month_column: str, category_column: str) -> str:
    """Build a subquery for the rows of a crime table with a non-null LSOA and year."""
    return f"""(
        SELECT lsoa_code AS lsoa, {year_sql(month_column)} AS year, {category_column} AS category, crime_id
        FROM {table} WHERE lsoa_code IS NOT NULL AND {year_sql(month_column)} IS NOT NULL)"""


STREET_INCIDENTS = incidents_sql("street_crimes", "crime_month", "crime_type")
OUTCOME_INCIDENTS = incidents_sql("crime_outcomes", "outcome_month", "outcome_type")

YEARLY_STREET_CRIME = f"""(
    SELECT lsoa, year, count(crime_id) AS incidents FROM {STREET_INCIDENTS} GROUP BY ALL)"""


def _capitalise_sql(expr: str) -> str:
    return rf"""list_reduce(
        list_transform(regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+'),
                       lambda run: upper(run[1]) || run[2:]),
        lambda so_far, run: so_far || run, '')"""


def _normalize_census_header_sql(expr: str) -> str:
    spaced_expr = f"lower({expr})"
    for word in UNABBREVIATED_WORDS:
        spaced_expr = f"replace({spaced_expr}, '{word}', '{' '.join(word)}')"
    return (
        f"replace(replace({_capitalise_sql(spaced_expr)}, 'Value', ''), 'Measures', '')"
    )


def label(expr: str) -> str:
    """Build SQL that converts a category to a CamelCase label."""
    return rf"regexp_replace({_normalize_census_header_sql(expr)}, '[^\p{{L}}\p{{N}}]', '', 'g')"


def short_name(expr: str, variant: str) -> str:
    """Build SQL that abbreviates a header to its initials using the ``plain`` or ``census`` rule."""
    capitalised_expr = (
        _normalize_census_header_sql(expr)
        if variant == "census"
        else _capitalise_sql(f"lower({expr})")
    )
    return rf"regexp_replace({capitalised_expr}, '[^\p{{Lu}}\p{{N}}]', '', 'g')"


def yearly_cells_sql(incidents: str) -> str:
    """Build a subquery for yearly crime counts in long format, filling missing counts with zero."""
    return f"""(
        WITH counted AS (
            SELECT lsoa, {label("category")} || '-' || year AS column_name, false AS is_total,
                   count(crime_id) AS amount
            FROM {incidents} WHERE category IS NOT NULL GROUP BY 1, 2
            UNION ALL
            SELECT lsoa, 'Total-' || year, true, count(crime_id) FROM {incidents} GROUP BY 1, 2),
        grid AS (
            SELECT * FROM (SELECT DISTINCT lsoa FROM counted),
                          (SELECT DISTINCT column_name, is_total FROM counted))
        SELECT lsoa, column_name, is_total, coalesce(amount, 0) AS amount
        FROM grid LEFT JOIN counted USING (lsoa, column_name, is_total))"""


def visits(condition: str, date_agg: str = "max", records: str = "cohort") -> str:
    """Build a subquery joining each record to its last (``max``) or first (``min``) matching visit.

    In ``condition``, records are aliased as ``r`` and measurements as ``m``.
    """
    return f"""(
        WITH qualifying AS (
            SELECT r.record_id, m.* FROM {records} r
            JOIN measurements m
              ON m.identifier = r.identifier AND m.measured_on IS NOT NULL AND ({condition})
            QUALIFY m.measured_on = {date_agg}(m.measured_on) OVER (PARTITION BY r.record_id)),
        chosen AS (
            SELECT record_id, measured_on AS condition_date, count(*) AS amt_measures,
                   avg(systolic) AS avg_systolic, avg(diastolic) AS avg_diastolic,
                   avg({PARSED_WEIGHT}) AS avg_weight_kg
            FROM qualifying GROUP BY ALL)
        SELECT * FROM {records} LEFT JOIN chosen USING (record_id))"""


BASELINES = visits("m.measured_on < r.ref_date")
LAST_VISITS_IN_PERIOD = visits("m.measured_on BETWEEN r.begin_date AND r.end_date")
