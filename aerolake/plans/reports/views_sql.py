"""The named views in DuckDB SQL."""

from aerolake.plans.shared_sql import LATE, ON_TIME, count_where, mean, ratio

_OPERATED_ON_TIME_COUNT = count_where(f"cancelled_flag = 0 AND {ON_TIME}")
_DEPARTED_LATE_COUNT = count_where("dep_delay_mins >= 15")

AIRLINE_PERFORMANCE_SQL = f"""
SELECT airlines.airline_code, airline_name, alliance, count(flown.airline_code) AS total_flights,
    {ratio(f"100 * {_OPERATED_ON_TIME_COUNT}", "total_flights")} AS on_time_pct,
    {mean("if(cancelled_flag = 0, arr_delay_mins, NULL)")} AS avg_delay_mins,
    {ratio("100 * sum(cancelled_flag)", "total_flights")} AS cancellation_rate_pct
FROM airlines LEFT JOIN flights_raw flown USING (airline_code) GROUP BY 1, 2, 3
"""

AIRPORT_DEPARTURES_SQL = f"""
SELECT airport_code, airport_name, city, hub_status, count(origin_airport) AS scheduled_departures,
    {mean("taxi_out_mins", 1)} AS avg_taxi_out_tarmac,
    {ratio(f"100 * {_DEPARTED_LATE_COUNT}", "scheduled_departures")} AS departure_delay_rate_pct,
    sum(cancelled_flag)::BIGINT AS total_cancellations
FROM airports LEFT JOIN flights_raw ON origin_airport = airport_code GROUP BY 1, 2, 3, 4
"""


def build_delay_summary_sql(relation: str) -> str:
    """Build the daily delay summary query for a table or subquery."""
    return f"""
SELECT flight_date, origin_airport, airline_code, count(*) AS total_flights,
    {count_where(LATE)} AS delayed_flights,
    sum(carrier_delay_mins)::BIGINT AS total_carrier_delay,
    sum(weather_delay_mins)::BIGINT AS total_weather_delay,
    sum(nas_delay_mins)::BIGINT AS total_nas_delay,
    sum(late_aircraft_delay_mins)::BIGINT AS total_late_aircraft_delay
FROM {relation} WHERE cancelled_flag = 0 GROUP BY 1, 2, 3
"""


DELAY_SUMMARY_SQL = build_delay_summary_sql("flights_raw")
