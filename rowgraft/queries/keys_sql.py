"""DuckDB reference queries for the key derivation and lookup jobs."""

from itertools import combinations

from rowgraft.loaders.area_lookup import AREA_LEVELS
from rowgraft.queries.common_sql import (
    HIERARCHY,
    COHORT_WITH_AREAS,
    UNAMBIGUOUS_ADDRESSES,
    TOTAL_INCOME,
)


def _unambiguous_mapping_sql(table: str, origin: str, target: str) -> str:
    return f"""(
        SELECT {origin}, min({target}) AS {target}
        FROM {table} GROUP BY {origin} HAVING count(DISTINCT {target}) = 1)"""


AREA_KEYS_OF_RECORDS = (
    f"SELECT record_id, pc, oa, lsoa, msoa, lad FROM {COHORT_WITH_AREAS}"
)

AREA_VARIABLES_OF_INCIDENTS = f"""
    SELECT crime_id, crime_month, lsoa, msoa, lad, imd_score AS imd, total_income
    FROM (SELECT crime_id, crime_month, lsoa_code AS lsoa FROM street_crimes)
    LEFT JOIN {_unambiguous_mapping_sql(HIERARCHY, "lsoa", "msoa")} USING (lsoa)
    LEFT JOIN {_unambiguous_mapping_sql(HIERARCHY, "lsoa", "lad")} USING (lsoa)
    LEFT JOIN {TOTAL_INCOME} USING (msoa)
    LEFT JOIN deprivation ON lsoa_code = lsoa"""

INCOME_OF_READINGS = f"""
    SELECT identifier, measured_on, systolic, address_id, pc, msoa, total_income
    FROM measurements
    LEFT JOIN {UNAMBIGUOUS_ADDRESSES} USING (identifier)
    LEFT JOIN addresses USING (address_id)
    LEFT JOIN {HIERARCHY} USING (pc)
    LEFT JOIN {TOTAL_INCOME} USING (msoa)"""

HIERARCHY_MAPPINGS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{finer}' AS from_level, '{coarser}' AS to_level,
               {finer} AS from_code, {coarser} AS to_code
        FROM {HIERARCHY} WHERE {finer} IS NOT NULL"""
    for finer, coarser in combinations(AREA_LEVELS, 2)
)

PEER_IDENTIFIERS = f"""
    SELECT record_id, cohort.identifier, registry_no, back.identifier AS back_identifier
    FROM cohort
    LEFT JOIN {_unambiguous_mapping_sql("person_links", "identifier", "registry_no")} USING (identifier)
    LEFT JOIN {_unambiguous_mapping_sql("person_links", "registry_no", "identifier")} back
        USING (registry_no)"""

REQUESTED_CENSUS_ROWS = f"""
    SELECT file_name[:-5] AS table_name, geography_code AS oa, cells
    FROM census_rows WHERE geography_code IN (SELECT oa FROM {COHORT_WITH_AREAS})"""

USABLE_POSTAL_CODES = "SELECT DISTINCT pc FROM cohort WHERE pc <> ''"

IDENTIFIER_GROUPS = """
    WITH RECURSIVE stars AS (
        SELECT identifier, min(identifier) OVER (PARTITION BY registry_no) AS centre
        FROM person_links WHERE identifier IS NOT NULL AND registry_no IS NOT NULL),
    links(one, other) AS (FROM stars UNION SELECT centre, identifier FROM stars),
    reached(identifier, origin) AS (
        SELECT identifier, identifier FROM person_links WHERE identifier IS NOT NULL
        UNION
        SELECT other, origin FROM reached JOIN links ON one = identifier WHERE other > origin)
    SELECT identifier, min(origin) AS group_identifier,
           count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY identifier"""

HISTORIES_OF_SHARED_NUMBERS = """
    WITH links AS (
        SELECT DISTINCT registry_no, identifier FROM person_links
        WHERE registry_no IS NOT NULL AND identifier IS NOT NULL),
    histories AS (
        SELECT identifier, count(*) AS readings, min(measured_on) AS first_on,
               max(measured_on) AS last_on, avg(systolic) AS avg_systolic
        FROM measurements WHERE measured_on IS NOT NULL GROUP BY identifier)
    FROM links LEFT JOIN histories USING (identifier)
    QUALIFY count(*) OVER (PARTITION BY registry_no) > 1"""
