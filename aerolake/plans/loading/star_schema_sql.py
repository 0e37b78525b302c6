"""DuckDB SQL for the row counts of the star schema load."""

from aerolake.plans.shared_sql import FLIGHTS_WITH_TIMESTAMPS


def _build_load_counts_sql(table: str, source: str, key: str, *required: str) -> str:
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in (key, *required))
    return f"""
SELECT '{table}' AS table_name, count(*) AS source_rows,
    count(DISTINCT {key}) FILTER (WHERE {is_complete}) AS loaded_rows,
    count(*) FILTER (WHERE NOT ({is_complete})) AS rejected_null_rows,
    source_rows - loaded_rows - rejected_null_rows AS rejected_duplicate_rows
FROM {source}
"""


_FACT_COUNTS_SQL = _build_load_counts_sql(
    "fact_flights",
    FLIGHTS_WITH_TIMESTAMPS,
    "flight_id",
    "flight_date",
    "crs_dep_time",
    "crs_arr_time",
    "airline_code",
    "origin_airport",
    "destination_airport",
)

LOAD_COUNTS_SQL = f"""
{_FACT_COUNTS_SQL}
UNION ALL {_build_load_counts_sql("dim_airlines", "airlines", "airline_code", "airline_name")}
UNION ALL {_build_load_counts_sql("dim_airports", "airports", "airport_code", "airport_name")}
UNION ALL {_build_load_counts_sql("dim_aircraft", "aircraft", "tail_number")}
UNION ALL SELECT unnest(['dim_weather_hourly', 'dim_calendar', 'dim_fuel_prices']), 0, 0, 0, 0
"""
