"""DuckDB reference SQL for the traffic, delay rate and weather features."""

from aerolake.plans.shared_sql import (
    CLEAN_FLIGHTS,
    FLIGHTS_WITH_WEATHER,
    HAS_ROUTE,
    HAZARDOUS,
)

TRAFFIC_AND_RATES_SQL = f"""
SELECT flight_id, flight_date, airline_code, origin_airport, destination_airport,
    scheduled_dep_hour,
    CASE WHEN origin_airport IS NOT NULL AND flight_date IS NOT NULL
            AND scheduled_dep_hour IS NOT NULL
        THEN count(*) OVER (PARTITION BY origin_airport, flight_date, scheduled_dep_hour)
    END AS origin_hourly_traffic,
    CASE WHEN airline_code IS NOT NULL
        THEN avg((dep_delay_mins > 15)::INT) OVER (PARTITION BY airline_code) ELSE 0.18
    END AS carrier_30day_delay_rate,
    CASE WHEN airline_code IS NOT NULL AND {HAS_ROUTE}
        THEN avg((dep_delay_mins >= 15)::INT)
            OVER (PARTITION BY airline_code, origin_airport, destination_airport)
        ELSE carrier_30day_delay_rate
    END AS carrier_route_historical_risk
FROM {CLEAN_FLIGHTS}
"""

WEATHER_FEATURES_SQL = f"""
SELECT flight_id, temperature AS forecast_temp, wind_speed AS forecast_wind_speed,
    visibility AS forecast_visibility, precipitation AS forecast_precip, weather_condition,
    {HAZARDOUS}::INT AS is_bad_weather,
    turnaround_buffer_mins / nullif(wind_speed + 1, 0) AS turnaround_wind_interaction
FROM {FLIGHTS_WITH_WEATHER}
"""
