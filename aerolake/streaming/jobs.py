"""Streaming jobs. Each takes streaming DataFrames and maintains one warehouse table.

A job's final table does not depend on how its input was batched or ordered, and a restarted job
resumes from its checkpoint. With a trigger ``interval`` such as ``"1 minute"``, a job runs until
stopped. Without one, it processes the available files and terminates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.dates import MONTHLY, hour_start
from aerolake.functions.flights import arrived_late, is_cancelled, surge_alert
from aerolake.functions.numbers import rounded_pct
from aerolake.functions.parsing import parse_time
from aerolake.functions.weather import is_hazardous
from aerolake.models.scoring import Scorer
from aerolake.plans.forecasting.series import daily_totals
from aerolake.plans.loading.cleaning import clean_flights
from aerolake.plans.loading.corrections import version
from aerolake.sources.partitioned import PartitionedTable
from aerolake.sources.warehouse import Warehouse
from aerolake.streaming.runtime import (
    LiveTable,
    start_append_stream,
    deduplicate_stream,
    start_upsert_stream,
    deduplicate_locally,
)

AIRPORT_DAILY = "live/airport_daily"
HOURLY_TRAFFIC = "live/hourly_traffic"
FLIGHT_STATE = "live/flight_state"
WEATHER_ALERTS = "live/weather_alerts"
SCORED_REQUESTS = "live/request_answers"

# Salt buckets per (airport, hour) join key, to reduce skew. Changing this invalidates checkpoints.
_JOIN_SALTS = 8


def _select_departures(flights: DataFrame) -> DataFrame:
    departure_time = parse_time("crs_dep_time").alias("crs_dep_time")
    return flights.select("flight_id", "origin_airport", departure_time).dropna()


def track_airport_days(
    flights: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain daily flight counts, delays and surge alerts per origin airport."""
    delay_rate = rounded_pct(
        F.col("delayed_flights"), F.col("total_flights"), 1, half_even=True
    )
    daily_metrics = daily_totals(clean_flights(flights)).withColumns(
        {"delay_rate_pct": delay_rate, "surge_alert": surge_alert(delay_rate)}
    )
    table = PartitionedTable(warehouse, AIRPORT_DAILY, "flight_date")
    return start_upsert_stream(
        daily_metrics, table, ["origin_airport", "flight_date"], interval
    )


def track_hourly_traffic(
    flights: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> LiveTable:
    """Maintain distinct flight counts per origin airport and scheduled departure hour."""
    key_cols = ["origin_airport", "hour_start"]
    departures = _select_departures(flights).select(
        "flight_id",
        "origin_airport",
        hour_start(F.col("crs_dep_time")).alias("hour_start"),
    )
    hourly_counts = (
        deduplicate_stream(departures)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("departures"))
    )
    table = PartitionedTable(warehouse, HOURLY_TRAFFIC, "hour_start")
    return start_upsert_stream(hourly_counts, table, key_cols, interval)


def track_flight_state(
    updates: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    period_format: str = MONTHLY,
) -> LiveTable:
    """Maintain the latest version, status and version count of each corrected flight.

    Each micro-batch reads and rewrites only the partitions that any version of its flights maps
    to. Use daily partitions for very large tables.
    """
    status = F.when(is_cancelled(), "cancelled").when(arrived_late(), "delayed")
    valid_updates = updates.filter(F.col("flight_id").isNotNull()).select(
        "flight_id",
        "update_id",
        "issued_at",
        "flight_date",
        "origin_airport",
        "tail_number",
        "arr_delay_mins",
        status.otherwise("on_time").alias("flight_status"),
    )
    states = (
        deduplicate_stream(valid_updates, ["update_id"])
        .groupBy("flight_id")
        .agg(
            F.max_by(F.struct(*valid_updates.columns[1:]), version()).alias("current"),
            F.count("*").alias("versions"),
            # Wrap the date in a struct so that collect_set retains null dates.
            F.collect_set(F.struct("flight_date")).alias("days"),
        )
        .select("flight_id", "current.*", "versions", "days")
    )
    table = PartitionedTable(warehouse, FLIGHT_STATE, "flight_date", period_format)
    return start_upsert_stream(states, table, ["flight_id"], interval, days_held="days")


def alert_on_bad_weather(
    flights: DataFrame,
    weather: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Append an alert when a departure matches a hazardous weather report on airport and hour.

    Either side may arrive first. Reports are deduplicated before the join to avoid fan-out.
    Departures are fully deduplicated only after the join, where few rows remain to keep in state.
    """
    departures = deduplicate_locally(_select_departures(flights)).withColumns(
        {
            "hour": hour_start(F.col("crs_dep_time")),
            "salt": F.pmod(F.hash("flight_id"), F.lit(_JOIN_SALTS)),
        }
    )
    hazard_reports = weather.filter(is_hazardous()).select(
        F.col("airport_code").alias("origin_airport"),
        parse_time("utc_timestamp").alias("observation_time"),
    )
    salted_reports = deduplicate_stream(hazard_reports.dropna()).select(
        "*",
        hour_start(F.col("observation_time")).alias("hour"),
        F.explode(F.lit(list(range(_JOIN_SALTS)))).alias("salt"),
    )
    alerts = departures.join(salted_reports, ["origin_airport", "hour", "salt"]).select(
        "flight_id", "origin_airport", "crs_dep_time", "observation_time"
    )
    return start_append_stream(
        alerts.dropDuplicates(), warehouse, WEATHER_ALERTS, interval
    )


def score_request_stream(
    requests: DataFrame,
    scorer: Scorer,
    warehouse: Warehouse,
    interval: str | None = None,
) -> LiveTable:
    """Score requests for planned flights as they arrive, deduplicating retries by request ID."""
    predictions = scorer.score(
        deduplicate_stream(requests, ["request_id"]), "request_id", "requested_at"
    )
    return start_append_stream(
        predictions.drop("delay_probability_pct"), warehouse, SCORED_REQUESTS, interval
    )
