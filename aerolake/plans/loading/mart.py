"""Build the two staging views and the flights mart, and run their data quality tests."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import hour_start
from aerolake.functions.flights import DELAY_MINUTES, NO_REASON
from aerolake.functions.numbers import flag, sum_or_zero
from aerolake.functions.parsing import parse_time
from aerolake.functions.weather import FAIR_WEATHER
from aerolake.models.inputs import LABEL
from aerolake.operators.reshape import explode_rows, union_all
from aerolake.sources.tables import InputData, publish_view, read_table
from aerolake.sources.warehouse import Warehouse

FLIGHTS_MART = "mart/fact_flights"
MART_TEST_RESULTS = "mart/test_results"

logger = logging.getLogger(__name__)


def stage_flights(spark: SparkSession, data: InputData) -> DataFrame:
    """Publish ``stg_flights``: flights with a non-null ID, using warehouse column names and types."""
    staged = (
        read_table(spark, data, "flights_raw")
        .filter(F.col("flight_id").isNotNull())
        .fillna(
            {"dep_delay_mins": 0, "arr_delay_mins": 0, "cancellation_reason": NO_REASON}
        )
        .select(
            "flight_id",
            "flight_date",
            parse_time("crs_dep_time").alias("scheduled_departure_time"),
            parse_time("crs_arr_time").alias("scheduled_arrival_time"),
            parse_time("actual_dep_time").alias("actual_departure_time"),
            parse_time("actual_arr_time").alias("actual_arrival_time"),
            F.col("airline_code").alias("carrier_code"),
            "flight_number",
            F.col("tail_number").alias("aircraft_tail_number"),
            F.col("origin_airport").alias("origin_airport_code"),
            F.col("destination_airport").alias("dest_airport_code"),
            "distance_miles",
            F.col("air_time_mins").alias("air_time_minutes"),
            F.col("dep_delay_mins").alias("departure_delay_minutes"),
            F.col("arr_delay_mins").alias("arrival_delay_minutes"),
            F.col("cancelled_flag").alias("is_cancelled"),
            "cancellation_reason",
            F.col("turnaround_buffer_mins").alias("turnaround_buffer_minutes"),
        )
    )
    return publish_view("stg_flights", staged)


def stage_weather(spark: SparkSession, data: InputData) -> DataFrame:
    """Publish ``stg_weather``: all reports with observation time, join hour and decimal measures.

    Values that overflow the decimal type, such as 9999.9 from a failed sensor, become null.
    """
    measures = {
        "temp_fahrenheit": "temperature",
        "wind_speed_knots": "wind_speed",
        "visibility_miles": "visibility",
        "precip_inches": "precipitation",
    }
    observation_time = parse_time("utc_timestamp")
    staged = (
        read_table(spark, data, "weather_hourly")
        .fillna(FAIR_WEATHER["weather_condition"], ["weather_condition"])
        .select(
            "airport_code",
            observation_time.alias("observation_time"),
            hour_start(observation_time).alias("weather_join_hour"),
            *[
                F.col(raw_name).try_cast("decimal(5,2)").alias(name)
                for name, raw_name in measures.items()
            ],
            "weather_condition",
        )
    )
    return publish_view("stg_weather", staged)


def build_mart_rows(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Join staged flights to origin weather for the departure hour and add the delay label.

    Multiple reports in the same hour fan out the join, which the ``unique`` test detects.
    """
    join_condition = (F.col("origin_airport_code") == F.col("airport_code")) & (
        hour_start(F.col("scheduled_departure_time")) == F.col("weather_join_hour")
    )
    return flights.join(weather, join_condition, "left").select(
        *flights.columns,
        F.col("temp_fahrenheit").alias("origin_forecast_temp"),
        F.col("wind_speed_knots").alias("origin_forecast_wind_speed"),
        F.col("visibility_miles").alias("origin_forecast_visibility"),
        F.col("weather_condition").alias("origin_weather_condition"),
        flag(F.col("arrival_delay_minutes") >= DELAY_MINUTES).alias(LABEL),
    )


def _run_column_tests(
    model: str, df: DataFrame, column: str, tests: dict[str, Column]
) -> DataFrame:
    """Run column tests, each defined as a failure condition on a ``value`` and its ``count``."""
    value_counts = df.groupBy(F.col(column).alias("value")).count()
    return value_counts.agg(
        explode_rows(
            {
                "model_name": model,
                "test_name": test_name,
                "column_name": column,
                "failing_values": F.count_if(failure_condition),
                "failing_rows": sum_or_zero(F.when(failure_condition, F.col("count"))),
                "passed": F.count_if(failure_condition) == 0,
            }
            for test_name, failure_condition in tests.items()
        )
    )


def run_model_tests(staged_flights: DataFrame, mart: DataFrame) -> DataFrame:
    """Return one row per test: unique, non-null IDs in both models and ``is_cancelled`` in (0, 1)."""
    value = F.col("value")
    key_tests = {
        "unique": value.isNotNull() & (F.col("count") > 1),
        "not_null": value.isNull(),
    }
    flag_tests = {"accepted_values": ~value.isin(0, 1)}
    return union_all(
        [
            _run_column_tests("stg_flights", staged_flights, "flight_id", key_tests),
            _run_column_tests(
                "stg_flights", staged_flights, "is_cancelled", flag_tests
            ),
            _run_column_tests("fact_flights", mart, "flight_id", key_tests),
        ]
    )


def dry_run_mart_tests(spark: SparkSession, data: InputData) -> DataFrame:
    """Run the tests on the staged flights and the mart without writing any tables."""
    flights = stage_flights(spark, data)
    return run_model_tests(
        flights, build_mart_rows(flights, stage_weather(spark, data))
    )


def build_flights_mart(
    spark: SparkSession, data: InputData, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the staging views, write the mart and its test results, and log any failures."""
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    flights = stage_flights(spark, data)
    mart = warehouse.write(
        FLIGHTS_MART, build_mart_rows(flights, stage_weather(spark, data))
    )
    results = warehouse.write(MART_TEST_RESULTS, run_model_tests(flights, mart))
    for failure in results.filter(~F.col("passed")).collect():
        logger.warning(
            "Test %s of %s.%s fails for %d rows.",
            failure.test_name,
            failure.model_name,
            failure.column_name,
            failure.failing_rows,
        )
    return mart
