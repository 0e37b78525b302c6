"""DuckDB reference SQL for the cleaned flights table."""

from aerolake.plans.shared_sql import FIRST_AIRCRAFT_RECORDS, FLIGHTS_WITH_WEATHER

CLEANED_FLIGHTS_SQL = f"""
SELECT f.* EXCLUDE (temperature, wind_speed, visibility, precipitation, weather_condition),
    year_built, capacity,
    CASE WHEN flight_date IS NOT NULL
        THEN TRY_CAST(greatest(year(flight_date) - coalesce(year_built, 2015), 0) AS INT)
    END AS aircraft_age,
    temperature, wind_speed, visibility, precipitation, weather_condition
FROM {FLIGHTS_WITH_WEATHER} f LEFT JOIN {FIRST_AIRCRAFT_RECORDS} USING (tail_number)
"""
