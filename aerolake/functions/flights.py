"""Business rules for flight status, validity, delays and routes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive thresholds, in minutes, for delayed and severely delayed flights.
DELAY_MINUTES = 15
SEVERE_DELAY_MINUTES = 45

# Inclusive alert thresholds for an airport's daily percentage of delayed flights.
HIGH_SURGE_PCT = 28
MODERATE_SURGE_PCT = 18
HIGH_SURGE = "HIGH SURGE ALERT"
MODERATE_SURGE = "MODERATE"
NO_SURGE = "NORMAL"

# Placeholder reason for a flight that was not cancelled or not delayed.
NO_REASON = "None"

ROUTE = ("origin_airport", "destination_airport")

# Each cause has a ``<cause>_delay_mins`` column holding its share of the arrival delay.
DELAY_CAUSES = ("carrier", "weather", "nas", "late_aircraft")


def is_operated() -> Column:
    """Return whether the flight is explicitly flagged as not cancelled."""
    return F.col("cancelled_flag") == 0


def is_cancelled() -> Column:
    """Return whether the flight is explicitly flagged as cancelled."""
    return F.col("cancelled_flag") == 1


def is_valid_flight() -> Column:
    """Return whether the flight is cancelled or has a non-negative air time."""
    return is_cancelled() | (F.col("air_time_mins") >= 0)


def arrived_late(minutes: int = DELAY_MINUTES) -> Column:
    """Return whether the arrival delay is at least ``minutes``."""
    return F.col("arr_delay_mins") >= minutes


def arrived_on_time() -> Column:
    """Return whether the arrival delay is below ``DELAY_MINUTES``, including early arrivals."""
    return F.col("arr_delay_mins") < DELAY_MINUTES


def departed_late() -> Column:
    """Return whether the departure delay is at least ``DELAY_MINUTES``."""
    return F.col("dep_delay_mins") >= DELAY_MINUTES


def departed_after_grace_period() -> Column:
    """Return whether the departure delay strictly exceeds 15 minutes, for airline delay rates."""
    return F.col("dep_delay_mins") > DELAY_MINUTES


def is_hub() -> Column:
    """Return whether the airport is listed as a hub."""
    return F.col("hub_status") == "Hub"


def has_route() -> Column:
    """Return whether both origin and destination are non-null."""
    return (
        F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
    )


def route_label(separator: str = " -> ") -> Column:
    """Concatenate origin and destination, returning null if either is null."""
    return F.concat("origin_airport", F.lit(separator), "destination_airport")


def route_airports() -> Column:
    """Return an array of the route's distinct non-null airports, or null if there are none."""
    origin, destination = map(F.col, ROUTE)
    known_airport = F.coalesce(origin, destination)
    return F.when(origin != destination, F.array(origin, destination)).when(
        known_airport.isNotNull(), F.array(known_airport)
    )


def first_distance() -> Column:
    """Return a group's first non-null distance, ordered by ``flight_id`` with nulls last."""
    sort_key = F.struct(F.col("flight_id").isNull(), "flight_id", "distance_miles")
    return F.min(F.when(F.col("distance_miles").isNotNull(), sort_key))[
        "distance_miles"
    ]


def surge_alert(delay_rate_pct: Column) -> Column:
    """Return the alert level for a daily percentage of delayed flights."""
    return (
        F.when(delay_rate_pct >= HIGH_SURGE_PCT, HIGH_SURGE)
        .when(delay_rate_pct >= MODERATE_SURGE_PCT, MODERATE_SURGE)
        .otherwise(NO_SURGE)
    )
