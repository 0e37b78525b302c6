"""Dashboard metrics in DuckDB SQL."""

from aerolake.plans.shared_sql import (
    CLEAN_FLIGHTS,
    FLIGHTS_WITH_WEATHER,
    HAS_ROUTE,
    LATE,
    ON_TIME,
    WEATHER_REPORTS,
    count_where,
)

_DELAYED_COUNT = count_where(LATE)

EXECUTIVE_PANELS_SQL = f"""
WITH flights AS {CLEAN_FLIGHTS},
status AS (
    SELECT coalesce(sum(cancelled_flag), 0)::DOUBLE AS cancelled, {_DELAYED_COUNT}::DOUBLE AS delayed,
        count(*) - cancelled - delayed AS on_time
    FROM flights),
hours AS (
    SELECT scheduled_dep_hour::VARCHAR AS label, count(*)::DOUBLE AS flights,
        100 * {_DELAYED_COUNT} / count(*) AS delay_rate_pct, avg(arr_delay_mins) AS avg_delay_mins
    FROM flights WHERE scheduled_dep_hour IS NOT NULL GROUP BY 1),
months AS (
    SELECT month::VARCHAR AS label, count(*) AS flights, {_DELAYED_COUNT} AS delayed_flights
    FROM flights WHERE month IS NOT NULL GROUP BY 1),
causes AS (
    SELECT coalesce(sum(late_aircraft_delay_mins), 0) AS late_aircraft,
        coalesce(sum(carrier_delay_mins), 0) AS carrier,
        coalesce(sum(weather_delay_mins), 0) AS weather,
        coalesce(sum(nas_delay_mins), 0) AS nas
    FROM flights)
SELECT 'status' AS panel, name AS label, 'flights' AS measure, value AS amount
FROM (UNPIVOT status ON on_time, delayed, cancelled)
UNION ALL SELECT 'hour', label, name, value
FROM (UNPIVOT hours ON flights, delay_rate_pct, avg_delay_mins)
UNION ALL SELECT 'month', label, name, value FROM (UNPIVOT months ON flights, delayed_flights)
UNION ALL SELECT 'cause', name, 'minutes', value
FROM (UNPIVOT causes ON late_aircraft, carrier, weather, nas)
"""

AIRLINE_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY ontime_pct DESC, airline_code)::INT AS ontime_rank
FROM (
    SELECT airline_code, coalesce(any_value(airlines.airline_name), airline_code) AS airline_name,
        count(*) AS total_flights, 100 * {count_where(ON_TIME)} / count(*) AS ontime_pct,
        100 * avg(cancelled_flag) AS cancel_pct,
        avg(arr_delay_mins) FILTER (WHERE {LATE}) AS avg_delay_when_delayed
    FROM {CLEAN_FLIGHTS} LEFT JOIN airlines USING (airline_code)
    WHERE airline_code IS NOT NULL GROUP BY 1)
"""

BUSIEST_ORIGINS_SQL = f"""
SELECT *,
    row_number() OVER (ORDER BY avg_taxi_out_mins DESC NULLS LAST, origin_airport)::INT AS taxi_rank
FROM (
    SELECT origin_airport, count(*) AS flights,
        row_number() OVER (ORDER BY count(*) DESC, origin_airport)::INT AS volume_rank,
        avg(taxi_out_mins) AS avg_taxi_out_mins
    FROM {CLEAN_FLIGHTS} WHERE origin_airport IS NOT NULL GROUP BY 1)
WHERE volume_rank <= 10
"""

ROUTE_RANKINGS_SQL = f"""
WITH routes AS (
    SELECT origin_airport || ' -> ' || destination_airport AS route, count(*) AS flights,
        sum(arr_delay_mins)::DOUBLE / count(*) AS avg_delay
    FROM {CLEAN_FLIGHTS} WHERE {HAS_ROUTE} GROUP BY 1)
SELECT * FROM (
    SELECT 'busiest' AS ranking, row_number() OVER (ORDER BY flights DESC, route)::INT AS place, *
    FROM routes
    UNION ALL
    SELECT 'most_delayed', row_number() OVER (ORDER BY avg_delay DESC, route)::INT, *
    FROM routes WHERE flights >= 30)
WHERE place <= 10
"""

DELAYS_BY_CONDITION_SQL = f"""
SELECT weather_condition, count(*) AS flights, 100 * {_DELAYED_COUNT} / count(*) AS delay_rate_pct,
    avg(arr_delay_mins) AS avg_delay
FROM {FLIGHTS_WITH_WEATHER} GROUP BY 1 HAVING count(*) >= 20
"""

WIND_QUARTILES_SQL = f"""
SELECT CASE WHEN wind_speed <= 10 THEN 'Calm (0-10kt)' WHEN wind_speed <= 20 THEN 'Breezy (10-20kt)'
        WHEN wind_speed <= 30 THEN 'Windy (20-30kt)' ELSE 'Gale (>30kt)' END AS wind_bin,
    count(*) AS flights, min(arr_delay_mins)::DOUBLE AS min_delay,
    quantile_cont(arr_delay_mins, 0.25) AS q1_delay,
    quantile_cont(arr_delay_mins, 0.5) AS median_delay,
    quantile_cont(arr_delay_mins, 0.75) AS q3_delay, max(arr_delay_mins)::DOUBLE AS max_delay
FROM {FLIGHTS_WITH_WEATHER}
WHERE arr_delay_mins BETWEEN -30 AND 180 AND wind_speed > 0 AND wind_speed <= 50 GROUP BY 1
"""

TURNAROUND_WIND_RISK_SQL = f"""
SELECT CASE WHEN turnaround_buffer_mins < 35 THEN 'tight'
        WHEN turnaround_buffer_mins <= 50 THEN 'medium' ELSE 'ample' END AS turnaround_band,
    if(wind_speed > 22, 'strong', 'normal') AS wind_band, count(*) AS flights,
    {_DELAYED_COUNT} AS delayed_flights, 100 * {_DELAYED_COUNT} / count(*) AS delay_rate_pct,
    avg(arr_delay_mins) AS avg_delay
FROM {FLIGHTS_WITH_WEATHER}
WHERE cancelled_flag = 0 AND turnaround_buffer_mins IS NOT NULL GROUP BY 1, 2
"""

HUB_BUFFER_RESPONSE_SQL = f"""
WITH winds AS (
    SELECT airport_code AS station, observation_time, max(wind_speed) AS wind_speed
    FROM {WEATHER_REPORTS} WHERE observation_time IS NOT NULL GROUP BY ALL
)
SELECT airport_code, TRY_CAST(floor(turnaround_buffer_mins / 5) * 5 AS INT) AS buffer_mins,
    CASE WHEN crs_dep_time < observation_time + INTERVAL 181 MINUTE
        THEN TRY_CAST(floor(wind_speed / 5) * 5 AS INT) END AS wind_knots,
    count(*) AS flights, 100 * {_DELAYED_COUNT} / count(*) AS delay_rate_pct,
    avg(arr_delay_mins) AS avg_delay, avg(late_aircraft_delay_mins) AS avg_inherited_delay
FROM {CLEAN_FLIGHTS} JOIN airports ON airport_code = origin_airport
ASOF LEFT JOIN winds ON origin_airport = station AND crs_dep_time >= observation_time
WHERE hub_status = 'Hub' AND cancelled_flag = 0 AND turnaround_buffer_mins IS NOT NULL
GROUP BY 1, 2, 3
"""

FIRST_FLIGHTS_SQL = f"""
SELECT row_number() OVER (
        ORDER BY flight_id NULLS LAST, flight_date NULLS LAST, airline_code NULLS LAST,
            origin_airport NULLS LAST, destination_airport NULLS LAST, arr_delay_mins
    )::INT AS place,
    flight_id, flight_date, airline_code, origin_airport, destination_airport, arr_delay_mins,
    ({LATE})::INT AS is_delayed_15m
FROM {CLEAN_FLIGHTS} QUALIFY place <= 100
"""
