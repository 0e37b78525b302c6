"""Clean and enrich raw flights into the table that the feature, network and BI jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import hour_start
from aerolake.functions.flights import DELAY_CAUSES, NO_REASON, is_valid_flight
from aerolake.functions.numbers import nan_to_null
from aerolake.functions.parsing import parse_time
from aerolake.functions.weather import FAIR_WEATHER
from aerolake.operators.joins import join_lookup
from aerolake.sources.schemas import FLIGHT_TIMES
from aerolake.sources.tables import InputData, read_table
from aerolake.sources.warehouse import Warehouse

CLEANED_FLIGHTS = "flights_cleaned"

# Fallback for aircraft with no build year in the registry.
DEFAULT_YEAR_BUILT = 2015

_DELAY_COLUMNS = tuple(
    f"{prefix}_delay_mins" for prefix in ("dep", "arr", *DELAY_CAUSES)
)

# Deduplication keeps the greatest report per station and timestamp, compared in this column order.
_REPORT_PRECEDENCE = ("wind_speed", "precipitation", "temperature", "visibility")


def clean_flights(flights: DataFrame) -> DataFrame:
    """Filter to valid flights, parse timestamps, fill null delays and reasons, and add date parts.

    Missing delay columns are added and filled with zeros.
    """
    missing_delay_cols = {
        name: F.lit(0) for name in _DELAY_COLUMNS if name not in flights.columns
    }
    return (
        flights.filter(is_valid_flight())
        .withColumns(
            missing_delay_cols | {name: parse_time(name) for name in FLIGHT_TIMES}
        )
        .fillna(0, list(_DELAY_COLUMNS))
        .fillna(NO_REASON, ["cancellation_reason", "delay_reason"])
        .withColumns(
            {
                "month": F.month("flight_date"),
                "day_of_week": F.weekday("flight_date"),
                "scheduled_dep_hour": F.hour("crs_dep_time"),
            }
        )
    )


def _has_cleaned_flights(data: InputData) -> bool:
    return isinstance(data, Mapping) and CLEANED_FLIGHTS in data


def read_clean_flights(spark: SparkSession, data: InputData) -> DataFrame:
    """Read and clean the raw flights on the fly. Columns the caller does not use are pruned.

    If ``data`` is a mapping of DataFrames that includes the cleaned table, return that unchanged.
    """
    if _has_cleaned_flights(data):
        return data[CLEANED_FLIGHTS]
    return clean_flights(read_table(spark, data, "flights_raw"))


def deduplicate_aircraft(aircraft: DataFrame) -> DataFrame:
    """Return the build year and capacity from the first registry record for each tail number."""
    return aircraft.groupBy("tail_number").agg(
        *[
            F.min_by(name, "record_no").alias(name)
            for name in ("year_built", "capacity")
        ]
    )


def with_aircraft(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add ``year_built``, ``capacity`` and ``aircraft_age``, clamping negative ages to zero."""
    age = F.try_subtract(
        F.year("flight_date"), F.coalesce("year_built", F.lit(DEFAULT_YEAR_BUILT))
    )
    return join_lookup(flights, deduplicate_aircraft(aircraft), "tail_number").select(
        *flights.columns,
        "year_built",
        "capacity",
        F.when(age < 0, 0).otherwise(age).alias("aircraft_age"),
    )


def clean_weather_reports(weather: DataFrame) -> DataFrame:
    """Select the station, ``observation_time`` and measures in precedence order, with NaN as null."""
    return weather.select(
        "airport_code",
        parse_time("utc_timestamp").alias("observation_time"),
        *[nan_to_null(F.col(name)).alias(name) for name in _REPORT_PRECEDENCE],
        "weather_condition",
    )


def with_departure_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the origin's weather at the start of the departure hour, defaulting to fair weather.

    Reports are first deduplicated by station and timestamp to avoid join fan-out.
    """
    reports = (
        clean_weather_reports(weather)
        .groupBy("airport_code", "observation_time")
        .agg(F.max(F.struct(*_REPORT_PRECEDENCE, "weather_condition")).alias("report"))
    )
    join_condition = (F.col("origin_airport") == F.col("airport_code")) & (
        hour_start(F.col("crs_dep_time")) == F.col("observation_time")
    )
    measures = [
        F.coalesce(f"report.{name}", F.lit(default)).alias(name)
        for name, default in FAIR_WEATHER.items()
    ]
    return join_lookup(flights, reports, join_condition).select(
        *flights.columns, *measures
    )


def enrich_flights(
    flights: DataFrame, aircraft: DataFrame, weather: DataFrame
) -> DataFrame:
    """Clean the raw flights and add aircraft attributes and departure weather."""
    return with_departure_weather(
        with_aircraft(clean_flights(flights), aircraft), weather
    )


def read_flights_with_weather(spark: SparkSession, data: InputData) -> DataFrame:
    """Return cleaned flights with departure weather, computed on the fly unless given in ``data``."""
    if _has_cleaned_flights(data):
        return data[CLEANED_FLIGHTS]
    weather = read_table(spark, data, "weather_hourly")
    return with_departure_weather(read_clean_flights(spark, data), weather)


def read_enriched_flights(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute the cleaned flights table on the fly from the source tables."""
    table_names = ("flights_raw", "aircraft", "weather_hourly")
    return enrich_flights(*[read_table(spark, data, name) for name in table_names])


def get_or_build_cleaned_flights(warehouse: Warehouse, data: InputData) -> DataFrame:
    """Read the cleaned table from the warehouse, building it first if it does not exist."""
    return warehouse.read_or_build(
        CLEANED_FLIGHTS, lambda: read_enriched_flights(warehouse.spark, data)
    )


def preprocess_flights(
    spark: SparkSession, data: InputData, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the raw flights, add aircraft age and origin weather, and write the result."""
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    return warehouse.write(CLEANED_FLIGHTS, read_enriched_flights(spark, data))
