"""DuckDB reference SQL for the point-in-time features."""

from aerolake.plans.shared_sql import (
    CLEAN_FLIGHTS,
    HAS_ROUTE,
    WEATHER_REPORTS,
    WEATHER_DEDUP_ORDER,
    FLIGHTS_WITH_TIMESTAMPS,
)

RECENT_CARRIER_RATES_SQL = f"""
SELECT DISTINCT airline_code, flight_date, count(*) OVER recent AS prior_flights,
    count(*) FILTER (WHERE dep_delay_mins > 15) OVER recent AS prior_delayed,
    coalesce(prior_delayed / nullif(prior_flights, 0), 0.18) AS delay_rate_30d
FROM {CLEAN_FLIGHTS} WHERE airline_code IS NOT NULL AND flight_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY airline_code ORDER BY flight_date
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

PRIOR_ROUTE_RISK_SQL = f"""
SELECT flight_id, flight_date, airline_code, origin_airport, destination_airport,
    if(airline_code IS NOT NULL AND flight_date IS NOT NULL AND {HAS_ROUTE},
        count(*) OVER earlier, 0) AS prior_flights,
    if(prior_flights > 0, avg((dep_delay_mins >= 15)::INT) OVER earlier,
        coalesce(delay_rate_30d, 0.18)) AS prior_risk
FROM {CLEAN_FLIGHTS}
LEFT JOIN (SELECT airline_code, flight_date, delay_rate_30d FROM ({RECENT_CARRIER_RATES_SQL}))
    USING (airline_code, flight_date)
WINDOW earlier AS (
    PARTITION BY airline_code, origin_airport, destination_airport ORDER BY flight_date NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

TURNAROUND_BUFFERS_SQL = f"""
WITH legs AS (
    SELECT *, coalesce(actual_arr_time, crs_arr_time) AS arrival FROM {FLIGHTS_WITH_TIMESTAMPS}
    WHERE tail_number IS NOT NULL AND crs_dep_time IS NOT NULL),
inbound AS (
    SELECT tail_number, crs_dep_time, max(arrival) AS inbound_arrival FROM legs
    WHERE cancelled_flag = 0 AND arrival IS NOT NULL GROUP BY 1, 2)
SELECT flight_id, legs.tail_number, legs.crs_dep_time, inbound_arrival,
    if(inbound_arrival IS NULL, 600,
        least(600, greatest(15, floor(epoch(legs.crs_dep_time - inbound_arrival) / 60)))
    )::INT AS actual_buffer_mins,
    turnaround_buffer_mins AS planned_buffer_mins
FROM legs ASOF LEFT JOIN inbound
    ON legs.tail_number = inbound.tail_number AND legs.crs_dep_time > inbound.crs_dep_time
"""

WEATHER_AT_DEPARTURE_SQL = f"""
SELECT flight_id, origin_airport, crs_dep_time, observation_time,
    floor(epoch(crs_dep_time - observation_time) / 60)::BIGINT AS report_age_mins,
    temperature, wind_speed, visibility, precipitation, weather_condition
FROM {FLIGHTS_WITH_TIMESTAMPS} ASOF LEFT JOIN (
    SELECT * FROM {WEATHER_REPORTS} WHERE observation_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY airport_code, observation_time ORDER BY {WEATHER_DEDUP_ORDER}) = 1
) ON origin_airport = airport_code AND crs_dep_time >= observation_time
"""
