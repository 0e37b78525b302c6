"""DuckDB reference SQL for the daily airport time series."""

from aerolake.plans.shared_sql import CLEAN_FLIGHTS, LATE, count_where

DAILY_TOTALS_SQL = f"""
SELECT origin_airport, flight_date, count(*) AS total_flights,
    {count_where(LATE)} AS delayed_flights,
    {count_where("arr_delay_mins >= 45")} AS severe_delayed_flights,
    avg(arr_delay_mins) AS avg_delay_mins
FROM {CLEAN_FLIGHTS} WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2
"""

_LAGS = ", ".join(
    f"""lag(total_flights, {days}) OVER series AS lag_{days}_flights,
    lag(delayed_flights / total_flights, {days}) OVER series AS lag_{days}_delay_rate"""
    for days in (1, 2, 7)
)

DAILY_LAGS_SQL = f"""
SELECT *, (isodow(flight_date) - 1)::INT AS day_of_week, month(flight_date)::INT AS month,
    (isodow(flight_date) > 5)::INT AS is_weekend, {_LAGS}
FROM ({DAILY_TOTALS_SQL})
WINDOW series AS (PARTITION BY origin_airport ORDER BY flight_date)
QUALIFY row_number() OVER series > 7
"""
