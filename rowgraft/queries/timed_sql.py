"""Reference DuckDB SQL for the timed jobs, using a plain join of each record to its events."""

from rowgraft.queries.common_sql import (
    BASELINES,
    COHORT_WITH_AREAS,
    VALID_MONTH_PATTERN,
    PARSED_WEIGHT,
    visits,
)

_VISIT_COLUMNS = "condition_date, amt_measures, avg_systolic"

_PREDICATES_BY_MODE = {
    "any": "true",
    "before": "m.measured_on < r.ref_date",
    "after": "m.measured_on > r.ref_date",
    "between": "m.measured_on BETWEEN r.begin_date AND r.end_date",
    "outside": """r.begin_date IS NOT NULL AND r.end_date IS NOT NULL
                  AND (m.measured_on < r.begin_date OR m.measured_on > r.end_date)""",
}


def _systolic_visits_sql(condition: str, date_agg: str = "max") -> str:
    return f"SELECT record_id, {_VISIT_COLUMNS} FROM {visits(condition, date_agg)}"


LATEST_VISIT = _systolic_visits_sql(_PREDICATES_BY_MODE["any"])
LAST_VISIT_BEFORE = f"SELECT record_id, {_VISIT_COLUMNS} FROM {BASELINES}"
LAST_VISIT_AFTER_DELAY = _systolic_visits_sql("m.measured_on > r.ref_date + 30")
LAST_VISIT_IN_SHIFTED_PERIOD = _systolic_visits_sql(
    "m.measured_on BETWEEN r.begin_date + 30 AND r.end_date + 30"
)
LAST_VISIT_OUTSIDE_PERIOD = _systolic_visits_sql(_PREDICATES_BY_MODE["outside"])
NEXT_VISIT_AT_OWN_SITE = _systolic_visits_sql(
    "m.site_code = r.site_code AND m.measured_on > r.ref_date", "min"
)
BASELINE_AS_KNOWN = _systolic_visits_sql(
    "m.measured_on < r.ref_date AND m.received_at < r.ref_date"
)

ALL_MEASURES_UP_TO_INDEX_DATE = f"""
    SELECT record_id, {_VISIT_COLUMNS}, avg_diastolic, avg_weight_kg
    FROM {visits("m.measured_on <= r.ref_date")}"""

LAST_ARRIVAL = """
    WITH last AS (
        SELECT record_id, received_at, systolic FROM cohort r
        JOIN measurements m ON m.identifier = r.identifier AND m.received_at < r.ref_date
        QUALIFY received_at = max(received_at) OVER (PARTITION BY record_id))
    SELECT record_id, received_at, nullif(count(received_at), 0) AS amt_measures,
           avg(systolic) AS avg_systolic
    FROM cohort LEFT JOIN last USING (record_id) GROUP BY ALL"""

FIRST_VISIT_BY_MODE = " UNION ALL ".join(
    f"SELECT record_id, '{mode}' AS mode, {_VISIT_COLUMNS} FROM {visits(condition, 'min')}"
    for mode, condition in _PREDICATES_BY_MODE.items()
)

VISITS_AT_LANDMARKS = " UNION ALL ".join(
    f"""SELECT record_id, {days} AS delay_days, ref_date + ({days}) AS cutoff, {_VISIT_COLUMNS}
        FROM {visits(f"m.measured_on < r.ref_date + ({days})")}"""
    for days in (-365, -30, 0, 30, 365)
)

READINGS_IN_PERIOD = f"""
    WITH summed AS (
        SELECT record_id, count(*) AS readings, count(DISTINCT measured_on) AS visit_days,
               count(*) FILTER (systolic >= 140) AS high_readings, min(systolic) AS min_systolic,
               max(systolic) AS max_systolic, avg(systolic) AS avg_systolic
        FROM cohort r JOIN measurements m ON m.identifier = r.identifier AND {_PREDICATES_BY_MODE["between"]}
        GROUP BY record_id)
    SELECT record_id, summed.* EXCLUDE (record_id) FROM cohort LEFT JOIN summed USING (record_id)"""

READINGS_BY_MODE = " UNION ALL ".join(
    f"""SELECT record_id, '{mode}' AS mode, readings, avg_systolic
        FROM cohort LEFT JOIN (
            SELECT record_id, count(*) AS readings, avg(systolic) AS avg_systolic
            FROM cohort r JOIN measurements m
              ON m.identifier = r.identifier AND m.measured_on IS NOT NULL AND {condition}
            GROUP BY record_id) USING (record_id)"""
    for mode, condition in _PREDICATES_BY_MODE.items()
)

EXACT_STATISTICS_BY_MODE = " UNION ALL ".join(
    f"""SELECT record_id, '{mode}' AS mode, readings, median_systolic, commonest_systolic,
               CASE WHEN days > 1 THEN if(abs(trend) < 1e-9, 0, trend) END AS slope
        FROM cohort LEFT JOIN (
            SELECT record_id, count(*) AS readings, median(systolic) AS median_systolic,
                   first(systolic ORDER BY alike DESC, systolic) AS commonest_systolic,
                   count(DISTINCT day) AS days, regr_slope(systolic, day) AS trend
            FROM (SELECT record_id, systolic, measured_on - DATE '2016-01-01' AS day,
                         count(*) OVER (PARTITION BY record_id, systolic) AS alike
                  FROM cohort r JOIN measurements m
                    ON m.identifier = r.identifier AND m.measured_on IS NOT NULL
                   AND m.systolic IS NOT NULL AND {condition})
            GROUP BY record_id) USING (record_id)"""
    for mode, condition in _PREDICATES_BY_MODE.items()
)

ROBUST_SUMMARY_OF_PERIOD = f"""
    WITH paired AS (
        SELECT record_id, m.site_code, systolic, {PARSED_WEIGHT} AS weight,
               count(m.site_code) OVER (PARTITION BY record_id, m.site_code) AS at_site,
               row_number() OVER (PARTITION BY record_id ORDER BY systolic NULLS LAST) AS place,
               count(systolic) OVER (PARTITION BY record_id) AS known
        FROM cohort r
        JOIN measurements m ON m.identifier = r.identifier AND {_PREDICATES_BY_MODE["between"]}),
    summed AS (
        SELECT record_id, count(*) AS readings,
               first(site_code ORDER BY at_site DESC, site_code) AS usual_site,
               avg(systolic) FILTER (place > cut AND place <= known - cut) AS trimmed_systolic,
               quantile_cont(weight, 0.25) AS weight_p25, quantile_cont(weight, 0.5) AS weight_p50,
               quantile_cont(weight, 0.75) AS weight_p75
        FROM (SELECT *, known // 10 AS cut FROM paired) GROUP BY record_id)
    SELECT record_id, summed.* EXCLUDE (record_id) FROM cohort LEFT JOIN summed USING (record_id)"""

CRIME_BEFORE_INDEX_MONTH = f"""
    WITH placed AS {COHORT_WITH_AREAS},
    exposure AS (
        SELECT record_id, count(*) AS reports, count(crime_id) AS incidents,
               max(crime_month) AS last_month
        FROM placed JOIN street_crimes ON lsoa_code = lsoa
        WHERE regexp_full_match(crime_month, {VALID_MONTH_PATTERN})
          AND date_diff('month', TRY_CAST(crime_month || '-01' AS DATE), ref_date) BETWEEN 1 AND 12
        GROUP BY record_id)
    SELECT record_id, lsoa, reports, incidents, last_month
    FROM placed LEFT JOIN exposure USING (record_id)"""

FIRST_RAISED_PRESSURE = """
    WITH onset AS (
        SELECT record_id, measured_on, systolic, diastolic FROM cohort r
        JOIN measurements m ON m.identifier = r.identifier AND m.measured_on > r.ref_date
        WHERE systolic >= 140 OR diastolic >= 90
        QUALIFY measured_on = min(measured_on) OVER (PARTITION BY record_id))
    SELECT record_id, measured_on AS raised_condition_date,
           nullif(count(measured_on), 0) AS raised_amt_measures,
           avg(systolic) AS raised_avg_systolic,
           avg(systolic - diastolic) AS raised_avg_pulse_pressure
    FROM cohort LEFT JOIN onset USING (record_id) GROUP BY ALL"""
