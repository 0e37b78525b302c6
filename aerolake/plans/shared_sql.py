"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from aerolake.sources.schemas import FLIGHT_TIMES


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that strictly parses ``yyyy-MM-dd HH:mm:ss``, yielding NULL if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND {expr} NOT LIKE '0000%' THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"""


def ratio(
    numerator: str, denominator: str, scale: int = 2, *, half_even: bool = False
) -> str:
    """Return SQL for a rounded ratio, using integer arithmetic so that ties are exact."""
    scaled = f"(2 * abs(({numerator})::HUGEINT) * {10**scale} + ({denominator}))"
    quotient = f"{scaled} // nullif(2 * ({denominator}), 0)"
    if half_even:
        quotient += (
            f" - ({scaled} % nullif(4 * ({denominator}), 0) = 2 * ({denominator}))::INT"
        )
    return f"((sign({numerator}) * ({quotient}))::DOUBLE / {10**scale})"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows in a group matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def mean(expr: str, scale: int = 2, *, half_even: bool = False) -> str:
    """Return SQL for the rounded mean of an expression."""
    return ratio(f"sum({expr})", f"count({expr})", scale, half_even=half_even)


def share_pct(condition: str, scale: int = 2, *, half_even: bool = False) -> str:
    """Return SQL for the rounded percentage of rows in a group matching a condition."""
    return ratio(
        f"100 * {count_where(condition)}", "count(*)", scale, half_even=half_even
    )


LATE = "arr_delay_mins >= 15"
ON_TIME = "arr_delay_mins < 15"
HAS_ROUTE = "origin_airport IS NOT NULL AND destination_airport IS NOT NULL"
CANCELLATION_PCT = ratio("100 * sum(cancelled_flag)", "count(*)")

FIRST_DISTANCE = """first(distance_miles ORDER BY flight_id NULLS LAST, distance_miles)
    FILTER (WHERE distance_miles IS NOT NULL)"""

HAZARDOUS = """(wind_speed > 22 OR visibility < 2.5 OR precipitation > 0.2
    OR weather_condition IN ('Thunderstorm', 'Heavy Rain', 'Snowstorm', 'Fog'))"""

WEATHER_DEDUP_ORDER = """wind_speed DESC NULLS LAST, precipitation DESC NULLS LAST,
    temperature DESC NULLS LAST, visibility DESC NULLS LAST, weather_condition DESC NULLS LAST"""

FLIGHTS_WITH_TIMESTAMPS = f"""(
    SELECT * REPLACE ({", ".join(f"{parse_timestamp_sql(name)} AS {name}" for name in FLIGHT_TIMES)})
    FROM flights_raw)"""

CLEAN_FLIGHTS = f"""(
    SELECT * REPLACE (
            coalesce(dep_delay_mins, 0) AS dep_delay_mins,
            coalesce(arr_delay_mins, 0) AS arr_delay_mins,
            coalesce(carrier_delay_mins, 0) AS carrier_delay_mins,
            coalesce(weather_delay_mins, 0) AS weather_delay_mins,
            coalesce(nas_delay_mins, 0) AS nas_delay_mins,
            coalesce(late_aircraft_delay_mins, 0) AS late_aircraft_delay_mins,
            coalesce(cancellation_reason, 'None') AS cancellation_reason,
            coalesce(delay_reason, 'None') AS delay_reason),
        month(flight_date)::INT AS month,
        (isodow(flight_date) - 1)::INT AS day_of_week,
        hour(timed.crs_dep_time)::INT AS scheduled_dep_hour
    FROM {FLIGHTS_WITH_TIMESTAMPS} timed
    WHERE cancelled_flag = 1 OR air_time_mins >= 0)"""

WEATHER_REPORTS = f"""(
    SELECT airport_code, {parse_timestamp_sql("utc_timestamp")} AS observation_time,
        if(isnan(temperature), NULL, temperature) AS temperature,
        if(isnan(wind_speed), NULL, wind_speed) AS wind_speed,
        if(isnan(visibility), NULL, visibility) AS visibility,
        if(isnan(precipitation), NULL, precipitation) AS precipitation,
        weather_condition
    FROM weather_hourly)"""

FIRST_AIRCRAFT_RECORDS = """(
    SELECT * FROM aircraft
    QUALIFY row_number() OVER (PARTITION BY tail_number ORDER BY record_no) = 1)"""

FLIGHTS_WITH_WEATHER = f"""(
    SELECT f.*,
        coalesce(w.temperature, 60) AS temperature,
        coalesce(w.wind_speed, 8) AS wind_speed,
        coalesce(w.visibility, 10) AS visibility,
        coalesce(w.precipitation, 0) AS precipitation,
        coalesce(w.weather_condition, 'Clear') AS weather_condition
    FROM {CLEAN_FLIGHTS} f
    LEFT JOIN (
        SELECT * FROM {WEATHER_REPORTS}
        QUALIFY row_number() OVER (
            PARTITION BY airport_code, observation_time ORDER BY {WEATHER_DEDUP_ORDER}) = 1
    ) w ON w.airport_code = f.origin_airport
        AND w.observation_time = date_trunc('hour', f.crs_dep_time))"""
