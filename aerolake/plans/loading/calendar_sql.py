"""DuckDB reference SQL for the calendar dimension."""

from aerolake.functions.dates import HOLIDAYS

_HOLIDAY_ROWS = ", ".join(
    f"(DATE '{day}', $${name}$$)" for day, name in HOLIDAYS.items()
)

CALENDAR_SQL = f"""
WITH holidays(calendar_date, holiday_name) AS (VALUES {_HOLIDAY_ROWS}),
days AS (
    SELECT unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM flights_raw)
SELECT calendar_date, (isodow(calendar_date) - 1)::INT AS day_of_week,
    dayname(calendar_date) AS day_name, month(calendar_date)::INT AS month_number,
    monthname(calendar_date) AS month_name, quarter(calendar_date)::INT AS quarter,
    year(calendar_date)::INT AS year, isodow(calendar_date) > 5 AS is_weekend,
    holiday_name IS NOT NULL AS is_holiday, holiday_name
FROM days LEFT JOIN holidays USING (calendar_date)
"""
