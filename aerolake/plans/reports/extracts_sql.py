"""BI extracts in DuckDB SQL."""

from aerolake.plans.shared_sql import (
    CLEAN_FLIGHTS,
    FIRST_DISTANCE,
    HAS_ROUTE,
    LATE,
    ON_TIME,
    count_where,
    mean,
    share_pct,
)

EXEC_SUMMARY_SQL = f"""
SELECT count(*) AS total_flights,
    {count_where(f"cancelled_flag = 0 AND {ON_TIME}")} AS on_time_flights,
    {count_where(LATE)} AS delayed_flights,
    coalesce(sum(cancelled_flag), 0)::BIGINT AS cancelled_flights,
    {share_pct(f"cancelled_flag = 0 AND {ON_TIME}", half_even=True)} AS on_time_pct,
    {mean("100 * cancelled_flag::BIGINT", half_even=True)} AS cancellation_rate_pct,
    {mean("arr_delay_mins", half_even=True)} AS average_arrival_delay_mins,
    {mean("air_time_mins", half_even=True)} AS average_flight_duration_mins
FROM {CLEAN_FLIGHTS}
"""

AIRLINE_SCORECARD_SQL = f"""
SELECT airline_code, count(*) AS total_flights,
    {share_pct(ON_TIME, half_even=True)} AS on_time_pct,
    {mean("arr_delay_mins", half_even=True)} AS avg_delay_mins,
    {mean("100 * cancelled_flag::BIGINT", half_even=True)} AS cancellation_rate_pct,
    sum(carrier_delay_mins)::BIGINT AS total_carrier_delay_mins,
    coalesce(any_value(airlines.airline_name), airline_code) AS airline_name
FROM {CLEAN_FLIGHTS} LEFT JOIN airlines USING (airline_code)
WHERE airline_code IS NOT NULL GROUP BY 1
"""

ORIGIN_METRICS_SQL = f"""
SELECT origin_airport, count(*) AS total_departures,
    {mean("dep_delay_mins", half_even=True)} AS avg_departure_delay,
    {mean("taxi_out_mins", half_even=True)} AS avg_taxi_out_mins,
    {count_where("weather_delay_mins > 0")} AS weather_delay_incidents
FROM {CLEAN_FLIGHTS} WHERE origin_airport IS NOT NULL GROUP BY 1
"""

ROUTE_POPULARITY_SQL = f"""
SELECT origin_airport || '-' || destination_airport AS route_pair, count(*) AS scheduled_flights,
    {mean("arr_delay_mins", half_even=True)} AS avg_route_delay, {FIRST_DISTANCE} AS distance_miles
FROM {CLEAN_FLIGHTS} WHERE {HAS_ROUTE} GROUP BY 1
"""

EXTRACT_SIZES_SQL = f"""
SELECT 'exec_summary_kpi' AS extract_name, count(*) AS row_count, 8 AS column_count,
    coalesce(sum(total_flights), 0)::BIGINT AS flights_covered
FROM ({EXEC_SUMMARY_SQL})
UNION ALL SELECT 'airline_scorecard', count(*), 7, coalesce(sum(total_flights), 0)::BIGINT
FROM ({AIRLINE_SCORECARD_SQL})
UNION ALL SELECT 'airport_metrics', count(*), 5, coalesce(sum(total_departures), 0)::BIGINT
FROM ({ORIGIN_METRICS_SQL})
UNION ALL SELECT 'route_popularity', count(*), 4, coalesce(sum(scheduled_flights), 0)::BIGINT
FROM ({ROUTE_POPULARITY_SQL})
"""
