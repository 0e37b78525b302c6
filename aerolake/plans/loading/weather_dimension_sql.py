"""DuckDB SQL for the weather dimension."""

from aerolake.plans.shared_sql import WEATHER_DEDUP_ORDER, parse_timestamp_sql

_MEASURES = ("temperature", "wind_speed", "visibility", "precipitation", "snowfall")

WEATHER_DIMENSION_SQL = f"""
WITH reports AS (
    SELECT airport_code, utc_timestamp AS time_text, {parse_timestamp_sql("utc_timestamp")} AS observed,
        {", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _MEASURES)},
        weather_condition
    FROM weather_hourly SEMI JOIN airports USING (airport_code)
),
strongest AS (
    SELECT * FROM reports WHERE observed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_code, observed
        ORDER BY {WEATHER_DEDUP_ORDER}, snowfall DESC NULLS LAST) = 1
)
SELECT sha256(time_text || airport_code)[:40] AS weather_id, airport_code,
    observed AS utc_timestamp,
    {", ".join(f"TRY_CAST({name}::VARCHAR AS DECIMAL(5, 2)) AS {name}" for name in _MEASURES)},
    weather_condition
FROM strongest
"""
