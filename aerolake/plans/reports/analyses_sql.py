"""Airline, airport, delay reason, route and weather analyses in DuckDB SQL."""

from aerolake.plans.shared_sql import (
    CANCELLATION_PCT,
    HAS_ROUTE,
    LATE,
    ON_TIME,
    WEATHER_REPORTS,
    FLIGHTS_WITH_TIMESTAMPS,
    count_where,
    mean,
    ratio,
    share_pct,
)

AIRLINE_RELIABILITY_SQL = f"""
SELECT airline_code, airline_name, count(*) AS total_flights, {share_pct(ON_TIME)} AS ontime_pct,
    {mean("arr_delay_mins")} AS avg_arrival_delay, sum(cancelled_flag)::BIGINT AS cancellations,
    {CANCELLATION_PCT} AS cancel_rate_pct,
    sum(late_aircraft_delay_mins)::BIGINT AS cumulative_late_aircraft_mins
FROM flights_raw JOIN airlines USING (airline_code) GROUP BY 1, 2
"""

AIRPORT_BOTTLENECKS_SQL = f"""
SELECT airport_code, airport_name, count(*) AS scheduled_departures,
    {mean("taxi_out_mins")} AS avg_tarmac_taxi_out,
    {count_where("dep_delay_mins >= 15")} AS delayed_departures,
    {share_pct("dep_delay_mins >= 15")} AS dep_delay_rate_pct,
    {mean("carrier_delay_mins")} AS avg_carrier_delay,
    {mean("weather_delay_mins")} AS avg_weather_delay
FROM flights_raw JOIN airports ON airport_code = origin_airport GROUP BY 1, 2
"""

DELAY_REASONS_SQL = f"""
SELECT delay_reason, count(*) AS incident_count,
    {ratio("100 * count(*)", "max(all_delayed)")} AS pct_of_delayed_flights,
    {mean("arr_delay_mins", 1)} AS avg_duration_mins,
    sum(arr_delay_mins)::BIGINT AS total_minutes_lost
FROM (SELECT *, count(*) OVER () AS all_delayed FROM flights_raw WHERE {LATE})
WHERE cancelled_flag = 0 GROUP BY 1
"""

REGULAR_ROUTES_SQL = f"""
SELECT origin_airport || ' -> ' || destination_airport AS route_pair, distance_miles,
    count(*) AS frequency, {mean("air_time_mins", 1)} AS avg_air_time,
    {mean("arr_delay_mins", 1)} AS avg_delay_mins, {share_pct(ON_TIME, 1)} AS ontime_pct
FROM flights_raw WHERE cancelled_flag = 0 AND {HAS_ROUTE}
GROUP BY origin_airport, destination_airport, distance_miles HAVING count(*) >= 15
"""

DELAYS_BY_REPORTED_WEATHER_SQL = f"""
SELECT weather_condition, count(*) AS total_flights, {share_pct(LATE)} AS delay_rate_pct,
    {mean("arr_delay_mins")} AS avg_delay_mins, sum(cancelled_flag)::BIGINT AS total_cancellations
FROM {FLIGHTS_WITH_TIMESTAMPS} JOIN {WEATHER_REPORTS}
    ON airport_code = origin_airport AND observation_time = date_trunc('hour', crs_dep_time)
GROUP BY 1 HAVING count(*) >= 10
"""
