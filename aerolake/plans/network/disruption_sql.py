"""Airport closure exposure and delay chain queries in DuckDB SQL."""

from aerolake.plans.shared_sql import CLEAN_FLIGHTS, FLIGHTS_WITH_TIMESTAMPS, ratio


def build_closure_exposure_sql(airport_filter: str, closure_hours: int) -> str:
    """Build the closure exposure query for the given airport filter and closure duration."""
    return f"""
WITH usable AS {CLEAN_FLIGHTS},
season AS (FROM usable WHERE month = 7 OR NOT EXISTS (FROM usable WHERE month = 7)),
closed AS (SELECT airport_code FROM airports WHERE {airport_filter}),
direct AS (
    FROM closed JOIN season ON airport_code IN (origin_airport, destination_airport)
    WHERE scheduled_dep_hour >= 14 AND scheduled_dep_hour < 14 + {closure_hours}),
later AS (
    SELECT airport_code, arr_delay_mins, list_contains(days_hit, flight_date) AS same_day
    FROM (SELECT airport_code, tail_number, list(flight_date) AS days_hit FROM direct GROUP BY 1, 2)
    JOIN season USING (tail_number)
    WHERE scheduled_dep_hour >= 14 + {closure_hours} AND origin_airport IS DISTINCT FROM airport_code
        AND destination_airport IS DISTINCT FROM airport_code),
totals AS (
    FROM closed
    LEFT JOIN (
        SELECT airport_code, count(*) AS hit, count(DISTINCT tail_number) AS tails,
            sum(greatest(arr_delay_mins, 0)) AS hit_mins
        FROM direct GROUP BY 1) USING (airport_code)
    LEFT JOIN (
        SELECT airport_code, count(*) AS any_day, count(*) FILTER (WHERE same_day) AS knock_on,
            sum(greatest(arr_delay_mins, 0)) FILTER (WHERE same_day) AS knock_on_mins
        FROM later GROUP BY 1) USING (airport_code))
SELECT airport_code, ifnull(hit, 0) AS direct_flights, ifnull(tails, 0) AS disrupted_tails,
    ifnull(knock_on, 0) AS secondary_flights, ifnull(any_day, 0) AS secondary_any_day,
    direct_flights + secondary_flights AS total_flights,
    ifnull(hit_mins, 0)::BIGINT AS direct_delay_mins,
    ifnull(knock_on_mins, 0)::BIGINT AS secondary_delay_mins,
    {ratio("total_flights", "direct_flights", half_even=True)} AS cascade_multiplier
FROM totals
"""


HUB_CLOSURE_EXPOSURE_SQL = build_closure_exposure_sql("hub_status = 'Hub'", 4)

DELAY_CHAINS_SQL = f"""
WITH legs AS (
    SELECT tail_number, flight_date, crs_dep_time, max(ifnull(arr_delay_mins, 0)) AS delay,
        max(ifnull(late_aircraft_delay_mins, 0)) AS inherited, min(origin_airport) AS origin
    FROM {FLIGHTS_WITH_TIMESTAMPS}
    WHERE cancelled_flag = 0 AND tail_number IS NOT NULL AND flight_date IS NOT NULL
        AND crs_dep_time IS NOT NULL
    GROUP BY 1, 2, 3),
linked AS (
    SELECT *, delay >= 15 AND inherited > 0 AND lag(delay, 1, 0)
        OVER (PARTITION BY tail_number, flight_date ORDER BY crs_dep_time) >= 15 AS continues
    FROM legs),
chained AS (
    SELECT *, count(*) FILTER (WHERE NOT continues)
        OVER (PARTITION BY tail_number, flight_date ORDER BY crs_dep_time) AS chain_no
    FROM linked)
SELECT tail_number, flight_date, min(crs_dep_time) AS root_dep_time,
    first(origin ORDER BY crs_dep_time) AS root_airport,
    first(delay ORDER BY crs_dep_time) AS root_delay_mins, count(*) AS legs,
    (sum(inherited) FILTER (WHERE continues))::BIGINT AS propagated_mins,
    sum(delay)::BIGINT AS total_delay_mins
FROM chained GROUP BY tail_number, flight_date, chain_no HAVING count(*) >= 2
"""
