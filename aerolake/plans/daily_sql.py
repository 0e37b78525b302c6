"""DuckDB reference SQL for the expected output row count of each daily job stage."""

from aerolake.plans.quality.gate_sql import QUARANTINE_REASONS_SQL
from aerolake.plans.shared_sql import CLEAN_FLIGHTS, HAS_ROUTE

# Forecasting a hub requires 17 days with flights: seven for the lag features and ten for training.
STAGE_ROWS_SQL = f"""
WITH accepted AS (
    SELECT DISTINCT * FROM {CLEAN_FLIGHTS} WHERE flight_id IN (
        SELECT flight_id FROM ({QUARANTINE_REASONS_SQL}) WHERE verdict = 'accepted')),
flown AS (FROM accepted WHERE cancelled_flag = 0)
SELECT 'ingest' AS stage, 1 AS stage_no, count(*) AS output_rows FROM flights_raw
UNION ALL SELECT 'preprocess', 2, count(*) FROM {CLEAN_FLIGHTS}
UNION ALL SELECT 'validate', 3, count(*) FROM accepted
UNION ALL SELECT 'graph', 4, count(DISTINCT code)
    FROM (SELECT unnest([origin_airport, destination_airport]) AS code
        FROM accepted WHERE {HAS_ROUTE})
UNION ALL SELECT 'features', 5, count(*) FROM accepted
UNION ALL SELECT 'train', 6, count(*) FROM flown
UNION ALL SELECT 'explain', 7, 23 + count(DISTINCT airline_code) + count(DISTINCT origin_airport)
    + count(DISTINCT destination_airport) FROM flown
UNION ALL SELECT 'forecast', 8, 14 * count(*) FROM airports WHERE hub_status = 'Hub'
    AND (SELECT count(DISTINCT flight_date) FROM accepted WHERE origin_airport = airport_code) >= 17
UNION ALL SELECT 'export', 9, 1 + count(DISTINCT airline_code) + count(DISTINCT origin_airport)
    + count(DISTINCT origin_airport || '-' || destination_airport) FROM accepted
"""
