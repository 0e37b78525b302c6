"""Route network edge query in DuckDB SQL."""

from aerolake.plans.shared_sql import CLEAN_FLIGHTS, FIRST_DISTANCE, HAS_ROUTE

ROUTE_EDGES_SQL = f"""
SELECT origin_airport, destination_airport, count(*) AS flight_count,
    avg(arr_delay_mins) AS avg_delay, {FIRST_DISTANCE} AS distance,
    here.latitude AS origin_latitude, here.longitude AS origin_longitude,
    there.latitude AS dest_latitude, there.longitude AS dest_longitude
FROM {CLEAN_FLIGHTS}
LEFT JOIN airports here ON here.airport_code = origin_airport
LEFT JOIN airports there ON there.airport_code = destination_airport
WHERE {HAS_ROUTE} GROUP BY ALL
"""
