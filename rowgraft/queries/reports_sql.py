"""DuckDB reference queries for the data quality reports."""

from itertools import combinations, permutations

from rowgraft.loaders.area_lookup import AREA_LEVELS
from rowgraft.queries.common_sql import (
    HIERARCHY,
    COHORT_WITH_AREAS,
    PARSED_WEIGHT,
    short_name,
)
from rowgraft.sources.extract import PEER_IDENTIFIERS

_RETAINED_HEADERS = """(
    SELECT * FROM file_headers
    WHERE held_in IN ('geography_code', 'cells')
       OR file_name = 'deprivation.csv' AND held_in NOT IN ('lsoa_name', 'lad_code', 'lad_name'))"""

_CROSSWALKS = [
    ("area_lookup", HIERARCHY, [*combinations(AREA_LEVELS, 2)]),
    ("person_links", "person_links", [*permutations(PEER_IDENTIFIERS, 2)]),
    ("addresses", "addresses", [("address_id", "pc")]),
]

MISSING_KEYS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{key}' AS key_column,
               count(*) - count({key}) AS missing_rows, count(*) AS total_rows
        FROM {COHORT_WITH_AREAS}"""
    for source, keys in {
        "crosswalk": ["pc"],
        "census": ["oa"],
        "deprivation": ["lsoa"],
        "income": ["msoa"],
        "baseline": ["identifier", "ref_date"],
        "period": ["identifier", "begin_date", "end_date"],
    }.items()
    for key in keys
)

REQUESTED_DUPLICATES = """
    SELECT 'person_links' AS source, identifier, CAST(NULL AS DATE) AS key_date,
           source_rows, count(*) AS dataset_rows
    FROM (SELECT identifier, count(*) AS source_rows FROM person_links GROUP BY ALL)
    JOIN cohort USING (identifier)
    WHERE source_rows > 1 GROUP BY identifier, source_rows
    UNION ALL
    SELECT 'measurements', identifier, ref_date, source_rows, count(*)
    FROM (SELECT identifier, measured_on AS ref_date, count(*) AS source_rows
          FROM measurements GROUP BY ALL)
    JOIN cohort USING (identifier, ref_date)
    WHERE source_rows > 1 GROUP BY identifier, ref_date, source_rows"""

LOOKUP_SIZES = " UNION ALL ".join(
    f"""SELECT *, returned_rows > requested_rows AS too_many FROM (
            SELECT '{source}' AS source, (SELECT count({key}) FROM cohort) AS requested_rows,
                   count(*) AS returned_rows
            FROM {table} WHERE {key} IN (SELECT {key} FROM cohort))"""
    for source, table, key in [
        ("area_lookup", HIERARCHY, "pc"),
        ("person_links", "person_links", "identifier"),
        ("measurements", "measurements", "identifier"),
    ]
)

CROSSWALK_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS crosswalk, '{origin}' AS from_level, '{target}' AS to_level,
               {origin}::TEXT AS from_code, count(DISTINCT {target}) AS targets
        FROM {table} WHERE {origin} IS NOT NULL GROUP BY {origin} HAVING targets > 1"""
    for name, table, level_pairs in _CROSSWALKS
    for origin, target in level_pairs
)

COVERAGE_BY_DISTRICT = f"""
    WITH complete AS (
        SELECT geography_code FROM census_rows GROUP BY geography_code
        HAVING count(DISTINCT file_name) = (SELECT count(DISTINCT file_name) FROM census_rows))
    SELECT lad, count(*) AS records,
           count(*) FILTER (msoa IN (SELECT msoa_code FROM income_estimates)) AS with_income,
           count(*) FILTER (lsoa IN (SELECT lsoa_code FROM deprivation)) AS with_deprivation,
           count(*) FILTER (lsoa IN (SELECT lsoa_code FROM street_crimes)) AS with_street_crime,
           count(*) FILTER (oa IN (FROM complete)) AS with_full_census
    FROM {COHORT_WITH_AREAS} GROUP BY lad"""

CONVERTED_WEIGHTS = f"""
    SELECT identifier, measured_on, received_at, {PARSED_WEIGHT} AS weight,
           CASE WHEN coalesce(trim(weight_kg, ' '), '') = '' THEN 'missing'
                WHEN weight IS NULL THEN 'rejected' ELSE 'ok' END AS status,
           CASE WHEN status = 'rejected' THEN weight_kg END AS rejected_text
    FROM measurements"""

HEADER_CHECKS = " UNION ALL ".join(
    f"""SELECT file_name, '{variant}' AS variant, count(*) AS headers,
               count(DISTINCT name) AS distinct_names, max(length(name))::INTEGER AS longest,
               headers = distinct_names AND longest <= 60 AS accepted
        FROM (SELECT file_name, {short_name("header_text", variant)} AS name FROM {_RETAINED_HEADERS})
        GROUP BY file_name""" for variant in ("plain", "census")
)

SHORT_NAMES = f"""
    WITH named AS (
        SELECT *, file_name = 'deprivation.csv' AS is_deprivation,
               {short_name("header_text", "plain")} AS plain,
               {short_name("header_text", "census")} AS census
        FROM {_RETAINED_HEADERS})
    SELECT if(is_deprivation, 'indexmultipledeprivation', file_name[:-5]) AS table_name,
           column_no, header_text AS label,
           if(is_deprivation, if(plain = 'LC2011', 'lsoa', plain), if(census = 'GC', 'oa', census))
               AS short_name
    FROM named"""
