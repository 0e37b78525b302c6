"""The operational KPIs in DuckDB SQL."""

from aerolake.plans.shared_sql import (
    CANCELLATION_PCT,
    FIRST_AIRCRAFT_RECORDS,
    HAS_ROUTE,
    LATE,
    ON_TIME,
    FLIGHTS_WITH_TIMESTAMPS,
    count_where,
    mean,
    ratio,
    share_pct,
)

BUSIEST_AIRPORTS_SQL = f"""
SELECT airport_code, airport_name, city, count(*) AS total_departures,
    {mean("dep_delay_mins")} AS avg_departure_delay
FROM flights_raw JOIN airports ON airport_code = origin_airport
GROUP BY 1, 2, 3 ORDER BY 4 DESC, 1 LIMIT 10
"""

AIRLINE_ON_TIME_SQL = f"""
SELECT airline_code, airline_name, count(*) AS total_flights,
    {count_where(ON_TIME)} AS ontime_flights, {share_pct(ON_TIME)} AS ontime_pct,
    {mean("arr_delay_mins")} AS avg_arrival_delay
FROM flights_raw JOIN airlines USING (airline_code) WHERE cancelled_flag = 0 GROUP BY 1, 2
"""

MONTHLY_DELAY_TREND_SQL = f"""
SELECT strftime(flight_date, '%Y-%m') AS year_month, count(*) AS total_flights,
    {count_where(LATE)} AS delayed_flights, {share_pct(LATE)} AS delay_rate_pct,
    {mean("arr_delay_mins")} AS avg_delay_mins
FROM flights_raw WHERE cancelled_flag = 0 GROUP BY 1
"""

AIRPORT_TWO_SIDED_DELAY_SQL = f"""
WITH operated AS (SELECT * FROM flights_raw WHERE cancelled_flag = 0)
SELECT airport_code, airport_name,
    (SELECT {mean("dep_delay_mins")} FROM operated WHERE origin_airport = airport_code)
        AS avg_dep_delay_mins,
    (SELECT {mean("arr_delay_mins")} FROM operated WHERE destination_airport = airport_code)
        AS avg_arr_delay_mins
FROM airports
"""

AIRLINE_CANCELLATIONS_SQL = f"""
SELECT airline_code, airline_name, count(*) AS total_flights,
    sum(cancelled_flag)::BIGINT AS total_cancellations,
    {CANCELLATION_PCT} AS cancellation_rate_pct,
    {count_where("cancellation_reason = 'Weather'")} AS weather_cancels,
    {count_where("cancellation_reason = 'Carrier'")} AS carrier_cancels,
    {count_where("cancellation_reason = 'NAS'")} AS nas_cancels
FROM flights_raw JOIN airlines USING (airline_code) GROUP BY 1, 2
"""

PEAK_HOURS_SQL = f"""
SELECT strftime(crs_dep_time, '%H') AS scheduled_hour, count(*) AS total_departures,
    {mean("taxi_out_mins")} AS avg_taxi_out_tarmac_mins,
    {share_pct("dep_delay_mins >= 15")} AS dep_delay_rate_pct
FROM {FLIGHTS_WITH_TIMESTAMPS} WHERE cancelled_flag = 0 GROUP BY 1
"""

DELAY_CATEGORIES_SQL = f"""
WITH categories(precedence, delay_category) AS (
    VALUES (1, 'Direct Weather Delay'), (2, 'Late Aircraft (Cascading)'),
        (3, 'Carrier Operations'), (4, 'NAS / ATC Bottleneck'), (5, 'On-Time / Minor'))
SELECT delay_category, count(*) AS flight_count, {mean("arr_delay_mins")} AS avg_minutes_delayed,
    sum(arr_delay_mins)::BIGINT AS total_cumulative_delay_mins
FROM flights_raw JOIN categories ON precedence = list_position(
    [weather_delay_mins > 0, late_aircraft_delay_mins > 0, carrier_delay_mins > 0,
        nas_delay_mins > 0, true], true)
WHERE cancelled_flag = 0 AND {LATE} GROUP BY 1
"""

LONGEST_ROUTES_SQL = f"""
SELECT origin_airport || ' -> ' || destination_airport AS route_pair,
    any_value(here.city || ' to ' || there.city) AS city_pair, distance_miles,
    {mean("air_time_mins", 1)} AS avg_air_time_mins, count(*) AS flights_operating
FROM flights_raw
JOIN airports here ON here.airport_code = origin_airport
JOIN airports there ON there.airport_code = destination_airport
GROUP BY origin_airport, destination_airport, distance_miles
ORDER BY distance_miles DESC NULLS LAST, origin_airport, destination_airport LIMIT 10
"""

ROUTE_SEAT_MILES_SQL = f"""
SELECT origin_airport || ' -> ' || destination_airport AS route_pair, count(*) AS total_flights,
    {mean("distance_miles::BIGINT * capacity", 0)} AS avg_available_seat_miles,
    {mean("arr_delay_mins", 1)} AS avg_delay_mins,
    {share_pct(ON_TIME, 1)} AS operational_reliability_pct
FROM flights_raw LEFT JOIN {FIRST_AIRCRAFT_RECORDS} USING (tail_number)
WHERE {HAS_ROUTE} GROUP BY origin_airport, destination_airport HAVING count(*) >= 10
ORDER BY 3 DESC NULLS LAST, origin_airport, destination_airport LIMIT 10
"""

WEEKDAY_DELAYS_SQL = f"""
SELECT dayname(flight_date) AS day_of_week, dayofweek(flight_date)::INT AS weekday_no,
    count(*) AS total_flights, {share_pct(LATE)} AS delay_pct,
    {mean("arr_delay_mins")} AS avg_arrival_delay_mins
FROM flights_raw WHERE cancelled_flag = 0 GROUP BY 1, 2
"""

_OPERATED_COUNT = count_where("cancelled_flag = 0")
_OPERATED_ON_TIME_COUNT = count_where(f"cancelled_flag = 0 AND {ON_TIME}")
_OFFICIAL_MEASURES = f"""count(*) AS total_flights,
    {ratio(f"100 * {_OPERATED_ON_TIME_COUNT}", _OPERATED_COUNT)} AS on_time_pct,
    {CANCELLATION_PCT} AS cancellation_rate_pct,
    {mean(f"CASE WHEN {LATE} THEN arr_delay_mins END")} AS average_delay_mins"""

OFFICIAL_KPIS_SQL = f"""
SELECT strftime(flight_date, '%Y-%m') AS reporting_period, {_OFFICIAL_MEASURES}
FROM flights_raw WHERE flight_date IS NOT NULL GROUP BY 1
UNION ALL
SELECT 'all', {_OFFICIAL_MEASURES} FROM flights_raw
"""
