"""The feature matrix: calendar, traffic, weather, network and interaction features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import is_holiday, is_weekend
from aerolake.functions.flights import (
    ROUTE,
    arrived_late,
    departed_after_grace_period,
    departed_late,
)
from aerolake.functions.numbers import flag
from aerolake.functions.weather import is_hazardous
from aerolake.models.inputs import DELAY_TARGET, LABEL, MODEL_INPUTS
from aerolake.operators.joins import join_lookup, materialize_and_check_size
from aerolake.plans.loading.cleaning import (
    read_clean_flights,
    read_flights_with_weather,
    get_or_build_cleaned_flights,
)
from aerolake.plans.network.graph import AIRPORT_METRICS, airport_metrics
from aerolake.sources.tables import InputData
from aerolake.sources.warehouse import Warehouse

FLIGHT_FEATURES = "flight_features"

CARRIER_ROUTE = ("airline_code", *ROUTE)
FLIGHT_IDENTITY = ("flight_id", "flight_date", *CARRIER_ROUTE)

# Defaults for airlines with no history and airports missing from the route network.
DEFAULT_DELAY_RATE = 0.18
NETWORK_FEATURE_DEFAULTS = {
    "origin_betweenness_centrality": 0.01,
    "origin_pagerank": 0.05,
    "origin_node_degree": 100,
    "dest_betweenness_centrality": 0.01,
    "dest_pagerank": 0.05,
}

# First and last hour (inclusive) of the afternoon departure peak.
AFTERNOON_BANK = (15, 19)

# Observed weather is a proxy for the forecast that would have been available before departure.
_FORECAST_COLUMNS = {
    "forecast_temp": "temperature",
    "forecast_wind_speed": "wind_speed",
    "forecast_visibility": "visibility",
    "forecast_precip": "precipitation",
}

_DEPARTURE_SLOT = ("origin_airport", "flight_date", "scheduled_dep_hour")


def with_traffic_and_rates(flights: DataFrame) -> DataFrame:
    """Add the origin's hourly departure count and the airline's overall and per-route delay rates.

    Despite their names, both rates cover the whole table, including the flight's own outcome
    (target leakage). See ``aerolake.plans.features.history`` for point-in-time versions.
    """
    # Compute all three aggregates in one pass. The broadcast limit applies to their combined size.
    grouping_sets = [list(_DEPARTURE_SLOT), ["airline_code"], list(CARRIER_ROUTE)]
    aggregates, is_small = materialize_and_check_size(
        flights.groupingSets(
            grouping_sets, *dict.fromkeys([*_DEPARTURE_SLOT, *CARRIER_ROUTE])
        ).agg(
            F.count("*").alias("origin_hourly_traffic"),
            F.avg(flag(departed_after_grace_period())).alias("overall"),
            F.avg(flag(departed_late())).alias("on_route"),
            (F.grouping("flight_date") == 0).alias("is_slot"),
            (F.grouping("destination_airport") == 0).alias("is_route"),
        )
    )
    aggregates = F.broadcast(aggregates) if is_small else aggregates
    traffic = aggregates.filter("is_slot").select(
        *_DEPARTURE_SLOT, "origin_hourly_traffic"
    )
    carrier_rates = aggregates.filter("NOT is_slot AND NOT is_route").select(
        "airline_code", "overall"
    )
    route_rates = aggregates.filter("is_route").select(*CARRIER_ROUTE, "on_route")
    joined = join_lookup(flights, traffic, _DEPARTURE_SLOT)
    joined = join_lookup(joined, carrier_rates, "airline_code")
    joined = join_lookup(joined, route_rates, CARRIER_ROUTE)
    overall_rate = F.coalesce("overall", F.lit(DEFAULT_DELAY_RATE))
    return joined.select(
        *flights.columns,
        "origin_hourly_traffic",
        overall_rate.alias("carrier_30day_delay_rate"),
        F.coalesce("on_route", overall_rate).alias("carrier_route_historical_risk"),
    )


def with_weather_features(flights: DataFrame) -> DataFrame:
    """Add the weather features, the bad-weather flag and the turnaround-to-wind ratio."""
    turnaround_wind_ratio = F.try_divide(
        "turnaround_buffer_mins", F.col("wind_speed") + 1
    )
    return flights.select(
        "*",
        *[
            F.col(observed).alias(forecast)
            for forecast, observed in _FORECAST_COLUMNS.items()
        ],
        flag(is_hazardous()).alias("is_bad_weather"),
        turnaround_wind_ratio.alias("turnaround_wind_interaction"),
    )


def with_network_features(flights: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add route network centrality metrics for the origin and destination airports."""
    origins = metrics.select(
        F.col("airport_code").alias("origin_airport"),
        F.col("betweenness_centrality").alias("origin_betweenness_centrality"),
        F.col("pagerank").alias("origin_pagerank"),
        F.col("total_node_degree").alias("origin_node_degree"),
    )
    destinations = metrics.select(
        F.col("airport_code").alias("destination_airport"),
        F.col("betweenness_centrality").alias("dest_betweenness_centrality"),
        F.col("pagerank").alias("dest_pagerank"),
    )
    centrality = F.col("origin_pagerank") * F.col("dest_pagerank") * 1000
    return (
        join_lookup(
            join_lookup(flights, origins, "origin_airport"),
            destinations,
            "destination_airport",
        )
        .select(*flights.columns, *NETWORK_FEATURE_DEFAULTS)
        .fillna(NETWORK_FEATURE_DEFAULTS)
        .withColumn("route_network_centrality_index", centrality)
    )


def flight_features(cleaned_flights: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add all model features and the delay label to the cleaned flights."""
    features = with_network_features(
        with_weather_features(with_traffic_and_rates(cleaned_flights)), metrics
    )
    return features.withColumns(
        {
            "is_weekend": flag(is_weekend(F.col("flight_date"))),
            "is_holiday": flag(is_holiday(F.col("flight_date"))),
            "is_peak_afternoon_bank": flag(
                F.col("scheduled_dep_hour").between(*AFTERNOON_BANK)
            ),
            "congestion_weather_index": F.col("origin_hourly_traffic")
            * F.col("is_bad_weather"),
            LABEL: flag(arrived_late()),
        }
    )


def _features_from_stored_tables(warehouse: Warehouse, data: InputData) -> DataFrame:
    cleaned_flights = get_or_build_cleaned_flights(warehouse, data)
    metrics = warehouse.read_or_build(
        AIRPORT_METRICS, lambda: airport_metrics(cleaned_flights)
    )
    return flight_features(cleaned_flights, metrics)


def load_or_build_features(warehouse: Warehouse, data: InputData) -> DataFrame:
    """Read the feature table from the warehouse, building it first if it does not exist."""
    return warehouse.read_or_build(
        FLIGHT_FEATURES, lambda: _features_from_stored_tables(warehouse, data)
    )


def build_flight_features(
    spark: SparkSession, data: InputData, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the cleaned flights with all features, and return the model inputs and targets."""
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    features = warehouse.write(
        FLIGHT_FEATURES, _features_from_stored_tables(warehouse, data)
    )
    return features.select(
        "flight_id", "flight_date", "cancelled_flag", *MODEL_INPUTS, DELAY_TARGET, LABEL
    )


def features_traffic_and_rates(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the origin's hourly traffic and the airline's full-period delay rates per flight."""
    return with_traffic_and_rates(read_clean_flights(spark, data)).select(
        *FLIGHT_IDENTITY,
        "scheduled_dep_hour",
        "origin_hourly_traffic",
        "carrier_30day_delay_rate",
        "carrier_route_historical_risk",
    )


def features_weather(spark: SparkSession, data: InputData) -> DataFrame:
    """Return the weather features, bad-weather flag and turnaround-to-wind ratio per flight."""
    return with_weather_features(read_flights_with_weather(spark, data)).select(
        "flight_id",
        *_FORECAST_COLUMNS,
        "weather_condition",
        "is_bad_weather",
        "turnaround_wind_interaction",
    )
