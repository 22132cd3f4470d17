"""DuckDB reference queries for the police data jobs."""

from rowgraft.queries.common_sql import (
    STREET_INCIDENTS,
    VALID_MONTH_PATTERN,
    YEARLY_STREET_CRIME,
    label,
    year_sql,
)

_STREET_AND_OUTCOME_ROWS = """(
    SELECT 'street' AS family, crime_id, crime_month AS written, longitude, latitude, lsoa_code,
           crime_type, last_outcome_category AS outcome, crime_type AS kind
    FROM street_crimes
    UNION ALL
    SELECT 'outcomes', crime_id, outcome_month, longitude, latitude, lsoa_code,
           NULL, outcome_type, outcome_type
    FROM crime_outcomes)"""

TYPED_INCIDENTS = f"""
    SELECT family, crime_id AS id,
           CASE WHEN regexp_full_match(written, {VALID_MONTH_PATTERN})
                THEN CAST(written || '-01' AS DATE) END AS month,
           written IS NOT NULL AND month IS NULL AS bad_month,
           longitude, latitude, lsoa_code, crime_type, outcome
    FROM {_STREET_AND_OUTCOME_ROWS}"""

TYPED_STOP_SEARCHES = r"""
    WITH shaped AS (
        SELECT *, CASE WHEN regexp_full_match(
                      search_date, '\d{4}-\d\d-\d\dT\d\d:[0-5]\d:[0-5]\d[+-]\d\d:[0-5]\d')
                       AND search_date[12:13] < '24' AND search_date[21:] <= '18:00'
                  THEN search_date END AS text
        FROM stop_searches)
    SELECT search_type, TRY_CAST(text[:10] AS DATE) AS search_day,
           TRY_CAST(text[:19] AS TIMESTAMP) - to_minutes(
               if(text[20] = '-', -1, 1) * (text[21:22]::INTEGER * 60 + text[24:25]::INTEGER)
           ) AS search_utc,
           longitude, latitude, age_range, object_of_search, outcome, outcome_linked,
           clothing_removed
    FROM shaped"""

COUNTS_BY_LABEL = f"""
    SELECT lsoa, year, label, label || '-' || year AS period_label, count(crime_id) AS incidents,
           count(*) - count(crime_id) AS without_id, totals.incidents AS area_total
    FROM (SELECT *, {label("category")} AS label FROM {STREET_INCIDENTS} WHERE category IS NOT NULL)
    JOIN {YEARLY_STREET_CRIME} totals USING (lsoa, year)
    GROUP BY lsoa, year, label, totals.incidents"""

RATES_BY_LEVEL = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, {area_expr} AS area, year,
               coalesce(sum(y.incidents), 0)::BIGINT AS incidents,
               sum(pop_total)::BIGINT AS residents,
               1000 * coalesce(sum(y.incidents), 0) / sum(pop_total) AS rate
        FROM (SELECT * FROM deprivation, (SELECT DISTINCT year FROM {STREET_INCIDENTS})) grid
        LEFT JOIN (SELECT *, lsoa AS lsoa_code FROM {YEARLY_STREET_CRIME}) y USING (lsoa_code, year)
        WHERE pop_total > 0 GROUP BY area, year"""
    for level, area_expr in [
        ("lsoa", "lsoa_code"),
        ("lad", "lad_code"),
        ("all", "'all'"),
    ]
)

TOP_AREAS = f"""
    SELECT lad_code AS lad, year,
           row_number() OVER (district ORDER BY incidents DESC, lsoa)::INTEGER AS place,
           lsoa, incidents, incidents / sum(incidents) OVER district AS district_share
    FROM {YEARLY_STREET_CRIME} JOIN deprivation ON lsoa_code = lsoa
    WHERE incidents > 0
    WINDOW district AS (PARTITION BY lad_code, year)
    QUALIFY place <= 5"""

LATEST_OUTCOMES = f"""
    WITH crimes AS (
        SELECT crime_id,
               min(crime_month) FILTER (regexp_full_match(crime_month, {VALID_MONTH_PATTERN}))
                   AS first_month
        FROM street_crimes WHERE crime_id IS NOT NULL GROUP BY crime_id),
    dated AS (
        SELECT *, max(outcome_month) OVER (PARTITION BY crime_id) AS latest_month
        FROM crime_outcomes WHERE regexp_full_match(outcome_month, {VALID_MONTH_PATTERN}))
    SELECT crime_id, first_month, count(outcome_month) AS outcome_rows, latest_month,
           min(outcome_type) FILTER (outcome_month = latest_month) AS latest_outcome,
           date_diff('month', (first_month || '-01')::DATE, (latest_month || '-01')::DATE)::INTEGER
               AS months_to_outcome
    FROM crimes LEFT JOIN dated USING (crime_id)
    GROUP BY crime_id, first_month, latest_month"""

DUPLICATE_CRIME_IDS = f"""
    SELECT family, crime_id, count(*) AS row_count, count(DISTINCT written) AS months,
           count(DISTINCT lsoa_code) AS areas, count(DISTINCT kind) AS kinds
    FROM {_STREET_AND_OUTCOME_ROWS} WHERE crime_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

SEARCHES_BY_NEAREST_AREA = f"""
    WITH points AS (
        SELECT DISTINCT latitude AS lat, longitude AS lon, lsoa_code FROM street_crimes
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND lsoa_code IS NOT NULL),
    spots AS (
        SELECT DISTINCT latitude, longitude FROM stop_searches
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
    pairs AS (
        SELECT *, 2 * 6371000 * asin(sqrt(least(1,
                      pow(sin(radians(lat - latitude) / 2), 2)
                      + cos(radians(latitude)) * cos(radians(lat))
                        * pow(sin(radians(lon - longitude) / 2), 2)))) AS metres
        FROM spots JOIN points ON lat BETWEEN latitude - 0.005 AND latitude + 0.005),
    nearest AS (
        SELECT latitude, longitude, first(lsoa_code ORDER BY metres, lsoa_code) AS lsoa
        FROM pairs WHERE metres <= 500 GROUP BY ALL)
    SELECT lsoa, {year_sql("search_date")} AS year, count(*) AS searches,
           count(*) FILTER (outcome_linked) AS linked
    FROM stop_searches LEFT JOIN nearest USING (latitude, longitude) GROUP BY ALL"""
