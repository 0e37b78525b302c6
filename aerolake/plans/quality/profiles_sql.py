"""Weather profile and exact baselines for the approximate profiles in DuckDB SQL."""

from aerolake.plans.shared_sql import HAS_ROUTE

WEATHER_PROFILE_SQL = "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean_value,
    stddev_samp({name}) AS std_value, min({name}) AS min_value,
    quantile_cont({name}, 0.25) AS q1_value, quantile_cont({name}, 0.5) AS median_value,
    quantile_cont({name}, 0.75) AS q3_value, max({name}) AS max_value
FROM weather_hourly WHERE isfinite({name})
""" for name in ("temperature", "wind_speed", "visibility", "precipitation", "snowfall")
)

SORTED_ROUTE_DELAYS_SQL = f"""
SELECT origin_airport, destination_airport, list_sort(list(arr_delay_mins)) AS delays
FROM flights_raw WHERE cancelled_flag = 0 AND arr_delay_mins IS NOT NULL AND {HAS_ROUTE}
GROUP BY 1, 2
"""

EXACT_DISTINCT_TAILS_SQL = """
SELECT airport_code, coalesce(month, 'all') AS reporting_period, count(*) AS flights,
    count(DISTINCT tail_number) AS distinct_tails
FROM (
    SELECT unnest(list_distinct([origin_airport, destination_airport])) AS airport_code,
        strftime(flight_date, '%Y-%m') AS month, tail_number
    FROM flights_raw WHERE tail_number IS NOT NULL AND flight_date IS NOT NULL)
GROUP BY airport_code, ROLLUP (month)
"""
