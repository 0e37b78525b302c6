"""DuckDB SQL for the staging views, the mart and their data quality tests."""

from aerolake.plans.shared_sql import WEATHER_REPORTS, FLIGHTS_WITH_TIMESTAMPS

STAGED_FLIGHTS_SQL = f"""
SELECT flight_id, flight_date, crs_dep_time AS scheduled_departure_time,
    crs_arr_time AS scheduled_arrival_time, actual_dep_time AS actual_departure_time,
    actual_arr_time AS actual_arrival_time, airline_code AS carrier_code, flight_number,
    tail_number AS aircraft_tail_number, origin_airport AS origin_airport_code,
    destination_airport AS dest_airport_code, distance_miles, air_time_mins AS air_time_minutes,
    ifnull(dep_delay_mins, 0) AS departure_delay_minutes,
    ifnull(arr_delay_mins, 0) AS arrival_delay_minutes, cancelled_flag AS is_cancelled,
    ifnull(cancellation_reason, 'None') AS cancellation_reason,
    turnaround_buffer_mins AS turnaround_buffer_minutes
FROM {FLIGHTS_WITH_TIMESTAMPS} WHERE flight_id IS NOT NULL
"""

# Cast via VARCHAR so doubles are rounded from their decimal form, not their binary approximation.
STAGED_WEATHER_SQL = f"""
SELECT airport_code, observation_time, date_trunc('hour', observation_time) AS weather_join_hour,
    TRY_CAST(temperature::VARCHAR AS DECIMAL(5, 2)) AS temp_fahrenheit,
    TRY_CAST(wind_speed::VARCHAR AS DECIMAL(5, 2)) AS wind_speed_knots,
    TRY_CAST(visibility::VARCHAR AS DECIMAL(5, 2)) AS visibility_miles,
    TRY_CAST(precipitation::VARCHAR AS DECIMAL(5, 2)) AS precip_inches,
    ifnull(weather_condition, 'Clear') AS weather_condition
FROM {WEATHER_REPORTS}
"""

FLIGHTS_MART_SQL = f"""
SELECT f.*, temp_fahrenheit AS origin_forecast_temp, wind_speed_knots AS origin_forecast_wind_speed,
    visibility_miles AS origin_forecast_visibility, weather_condition AS origin_weather_condition,
    (arrival_delay_minutes >= 15)::INT AS is_delayed_15m
FROM ({STAGED_FLIGHTS_SQL}) f LEFT JOIN ({STAGED_WEATHER_SQL})
    ON airport_code = origin_airport_code
    AND weather_join_hour = date_trunc('hour', scheduled_departure_time)
"""


def _build_model_test_sql(
    model: str, test_name: str, column: str, failure_condition: str
) -> str:
    return f"""
SELECT '{model}' AS model_name, '{test_name}' AS test_name, '{column}' AS column_name,
    count(*) AS failing_values, coalesce(sum(n), 0)::BIGINT AS failing_rows, count(*) = 0 AS passed
FROM (SELECT count(*) AS n FROM {model} GROUP BY {column} HAVING {failure_condition})
"""


MODEL_TEST_RESULTS_SQL = f"""
WITH stg_flights AS ({STAGED_FLIGHTS_SQL}), fact_flights AS ({FLIGHTS_MART_SQL})
{_build_model_test_sql("stg_flights", "unique", "flight_id", "count(flight_id) > 1")}
UNION ALL {_build_model_test_sql("stg_flights", "not_null", "flight_id", "flight_id IS NULL")}
UNION ALL {_build_model_test_sql("stg_flights", "accepted_values", "is_cancelled", "is_cancelled NOT IN (0, 1)")}
UNION ALL {_build_model_test_sql("fact_flights", "unique", "flight_id", "count(flight_id) > 1")}
UNION ALL {_build_model_test_sql("fact_flights", "not_null", "flight_id", "flight_id IS NULL")}
"""
