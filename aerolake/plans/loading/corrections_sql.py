"""DuckDB SQL for a full recompute of the corrected flights and their delay summary."""

from aerolake.plans.reports.views_sql import build_delay_summary_sql

CORRECTED_FLIGHTS_SQL = """
SELECT *, NULL::BIGINT AS update_id, 'kept' AS change_kind
FROM flights_raw f WHERE NOT EXISTS (FROM flight_updates u WHERE u.flight_id = f.flight_id)
UNION ALL
SELECT * EXCLUDE (update_id, issued_at), update_id,
    if(EXISTS (FROM flights_raw f WHERE f.flight_id = u.flight_id), 'updated', 'inserted')
FROM flight_updates u WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY issued_at DESC, update_id DESC) = 1
"""

CORRECTED_DELAY_SUMMARY_SQL = build_delay_summary_sql(f"({CORRECTED_FLIGHTS_SQL})")
