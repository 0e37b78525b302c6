"""Quality gate, null rate and quarantine reason queries in DuckDB SQL."""

from aerolake.plans.loading.cleaning_sql import CLEANED_FLIGHTS_SQL
from aerolake.plans.shared_sql import CLEAN_FLIGHTS, count_where

GATE_REPORT_SQL = f"""
WITH failures AS (
    SELECT count(*) AS rows_checked, count(*) - count(DISTINCT [flight_id]) AS primary_key,
        {count_where("distance_miles IS NULL OR distance_miles < 0")} AS distance_non_negative,
        {count_where("flight_date IS NULL")} AS month_bounds,
        {count_where("flight_date IS NULL")} AS day_of_week_bounds,
        {count_where("crs_dep_time IS NULL")} AS scheduled_hour_bounds
    FROM {CLEAN_FLIGHTS})
SELECT name AS check_name, rows_checked, value AS failing_rows, value = 0 AS passed,
    max(value) OVER () = 0 AS gate_passed
FROM (UNPIVOT failures ON COLUMNS(* EXCLUDE rows_checked))
"""

NULL_RATES_SQL = f"""
WITH nulls AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({CLEANED_FLIGHTS_SQL}))
SELECT name AS column_name, row_count, row_count - value AS null_count,
    null_count / nullif(row_count, 0) AS null_ratio,
    coalesce(null_ratio > 0.05, false) AS exceeds_limit
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE row_count))
"""

QUARANTINE_REASONS_SQL = f"""
SELECT flight_id,
    CASE WHEN flight_id IS NULL THEN 'missing_id'
        WHEN count(*) OVER (PARTITION BY flight_id) > 1 THEN 'conflicting_id'
        WHEN coalesce(distance_miles, -1) < 0 THEN 'bad_distance'
        WHEN flight_date IS NULL THEN 'bad_date'
        WHEN crs_dep_time IS NULL THEN 'bad_departure_time'
        ELSE 'accepted' END AS verdict,
    copies
FROM (SELECT *, count(*) AS copies FROM {CLEAN_FLIGHTS} GROUP BY ALL)
"""
