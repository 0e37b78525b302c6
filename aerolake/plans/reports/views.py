"""Named views that analysts query with ``spark.sql``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.flights import (
    DELAY_CAUSES,
    arrived_late,
    arrived_on_time,
    departed_late,
    is_operated,
)
from aerolake.functions.numbers import rounded_mean, rounded_pct, rounded_share_pct
from aerolake.sources.tables import InputData, publish_view, read_table


def view_airline_performance(spark: SparkSession, data: InputData) -> DataFrame:
    """Publish ``vw_airline_performance``: on-time performance and cancellations per airline.

    Cancelled flights count as not on time. Airlines with no flights get a zero count and null
    metrics.
    """
    performance = (
        read_table(spark, data, "flights_raw")
        .groupBy("airline_code")
        .agg(
            F.count("*").alias("total_flights"),
            rounded_share_pct(is_operated() & arrived_on_time()).alias("on_time_pct"),
            rounded_mean(F.when(is_operated(), F.col("arr_delay_mins"))).alias(
                "avg_delay_mins"
            ),
            rounded_pct(F.sum("cancelled_flag"), F.count("*")).alias(
                "cancellation_rate_pct"
            ),
        )
    )
    view = (
        read_table(spark, data, "airlines")
        .select("airline_code", "airline_name", "alliance")
        .join(performance, "airline_code", "left")
        .fillna({"total_flights": 0})
    )
    return publish_view("vw_airline_performance", view)


def view_airport_metrics(spark: SparkSession, data: InputData) -> DataFrame:
    """Publish ``vw_airport_metrics``: departures, taxi-out time, delays and cancellations.

    Airports with no departures get a zero count and null metrics.
    """
    departures = (
        read_table(spark, data, "flights_raw")
        .groupBy(F.col("origin_airport").alias("airport_code"))
        .agg(
            F.count("*").alias("scheduled_departures"),
            rounded_mean("taxi_out_mins", 1).alias("avg_taxi_out_tarmac"),
            rounded_share_pct(departed_late()).alias("departure_delay_rate_pct"),
            F.sum("cancelled_flag").alias("total_cancellations"),
        )
    )
    view = (
        read_table(spark, data, "airports")
        .select("airport_code", "airport_name", "city", "hub_status")
        .join(departures, "airport_code", "left")
        .fillna({"scheduled_departures": 0})
    )
    return publish_view("vw_airport_metrics", view)


def delay_summary(flights: DataFrame) -> DataFrame:
    """Aggregate operated flights by date, origin and airline.

    Returns total and delayed flight counts, and delay minutes by cause.
    """
    return (
        flights.filter(is_operated())
        .groupBy("flight_date", "origin_airport", "airline_code")
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(arrived_late()).alias("delayed_flights"),
            *[
                F.sum(f"{cause}_delay_mins").alias(f"total_{cause}_delay")
                for cause in DELAY_CAUSES
            ],
        )
    )


def view_delay_summary(spark: SparkSession, data: InputData) -> DataFrame:
    """Publish ``vw_delay_summary``: delay minutes by cause, per day, origin and airline."""
    flights = read_table(spark, data, "flights_raw")
    return publish_view("vw_delay_summary", delay_summary(flights))
