"""DuckDB reference queries for the area summaries that have exact results."""

from rowgraft.queries.common_sql import HIERARCHY

CENSUS_COUNTS_BY_LEVEL = " UNION ALL ".join(
    f"""SELECT '{level}' AS level, area, file_name, cell_no, sum(cells[cell_no]) AS amount,
               count(cells[cell_no]) AS reporting_areas
        FROM (SELECT oa, {level} AS area FROM {HIERARCHY} WHERE {level} IS NOT NULL
              GROUP BY oa, {level}
              QUALIFY row_number() OVER (PARTITION BY oa ORDER BY count(*) DESC, {level}) = 1)
        JOIN census_rows ON geography_code = oa
        JOIN file_headers USING (file_name)
        WHERE cell_no > 0
          AND NOT contains(header_text, 'Mean ') AND NOT contains(header_text, 'Median ')
        GROUP BY area, file_name, cell_no"""
    for level in ("lsoa", "msoa", "lad")
)

DEPRIVATION_BY_DISTRICT = """
    SELECT lad_code AS lad, count(*) AS neighbourhoods, sum(pop_total)::BIGINT AS residents,
           sum(imd_score * pop_total) FILTER (pop_total > 0)
               / sum(pop_total) FILTER (pop_total > 0 AND imd_score IS NOT NULL) AS mean_imd,
           count(*) FILTER (imd_decile = 1) / nullif(count(imd_decile), 0) AS worst_decile_share,
           first(lsoa_code ORDER BY imd_score DESC, lsoa_code) FILTER (imd_score IS NOT NULL)
               AS worst_lsoa
    FROM deprivation GROUP BY lad_code"""
