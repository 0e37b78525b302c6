"""Referential integrity and join cardinality audits in DuckDB SQL."""

from aerolake.plans.shared_sql import (
    WEATHER_REPORTS,
    FLIGHTS_WITH_TIMESTAMPS,
    count_where,
)


def _build_orphans_sql(table: str, column: str, dim_table: str, dim_key: str) -> str:
    return f"""
SELECT '{table}' AS source_table, '{column}' AS source_column, {column} AS missing_value,
    count(*) AS orphan_rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {dim_key} FROM {dim_table})
GROUP BY {column}
"""


ORPHANED_CODES_SQL = f"""
{_build_orphans_sql("flights_raw", "airline_code", "airlines", "airline_code")}
UNION ALL {_build_orphans_sql("flights_raw", "origin_airport", "airports", "airport_code")}
UNION ALL {_build_orphans_sql("flights_raw", "destination_airport", "airports", "airport_code")}
UNION ALL {_build_orphans_sql("flights_raw", "tail_number", "aircraft", "tail_number")}
UNION ALL {_build_orphans_sql("weather_hourly", "airport_code", "airports", "airport_code")}
"""

WEATHER_COVERAGE_SQL = f"""
SELECT origin_airport, count(*) AS flights, {count_where("reports = 0")} AS flights_without_report,
    {count_where("reports = 1")} AS flights_with_one_report,
    {count_where("reports > 1")} AS flights_with_many_reports,
    sum(greatest(reports - 1, 0))::BIGINT AS extra_rows
FROM (
    SELECT origin_airport, count(airport_code) AS reports
    FROM (SELECT *, row_number() OVER () AS row_no FROM {FLIGHTS_WITH_TIMESTAMPS}) LEFT JOIN {WEATHER_REPORTS}
        ON airport_code = origin_airport
        AND date_trunc('hour', observation_time) = date_trunc('hour', crs_dep_time)
    GROUP BY row_no, origin_airport)
WHERE origin_airport IS NOT NULL GROUP BY 1
"""
