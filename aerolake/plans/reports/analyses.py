"""Analyses of the raw flights by airline, airport, delay reason, route and weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.flights import (
    ROUTE,
    arrived_late,
    arrived_on_time,
    departed_late,
    has_route,
    is_operated,
    route_label,
)
from aerolake.functions.numbers import (
    rounded_mean,
    rounded_pct,
    rounded_ratio,
    rounded_share_pct,
)
from aerolake.functions.parsing import parse_hour, parse_time
from aerolake.sources.tables import InputData, read_table


def airline_analysis(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute on-time rate, cancellations and late-aircraft delay minutes per known airline.

    Rates are over all scheduled flights, so a cancellation without delay minutes counts as on time.
    """
    reliability = (
        read_table(spark, data, "flights_raw")
        .groupBy("airline_code")
        .agg(
            F.count("*").alias("total_flights"),
            rounded_share_pct(arrived_on_time()).alias("ontime_pct"),
            rounded_mean("arr_delay_mins").alias("avg_arrival_delay"),
            F.sum("cancelled_flag").alias("cancellations"),
            rounded_pct(F.sum("cancelled_flag"), F.count("*")).alias("cancel_rate_pct"),
            F.sum("late_aircraft_delay_mins").alias("cumulative_late_aircraft_mins"),
        )
    )
    return (
        read_table(spark, data, "airlines")
        .select("airline_code", "airline_name")
        .join(reliability, "airline_code")
        .orderBy(F.desc("ontime_pct"), "airline_code")
    )


def airport_analysis(spark: SparkSession, data: InputData) -> DataFrame:
    """Summarize taxi-out time, delayed departures and delay causes per known airport."""
    departures = (
        read_table(spark, data, "flights_raw")
        .groupBy(F.col("origin_airport").alias("airport_code"))
        .agg(
            F.count("*").alias("scheduled_departures"),
            rounded_mean("taxi_out_mins").alias("avg_tarmac_taxi_out"),
            F.count_if(departed_late()).alias("delayed_departures"),
            rounded_share_pct(departed_late()).alias("dep_delay_rate_pct"),
            rounded_mean("carrier_delay_mins").alias("avg_carrier_delay"),
            rounded_mean("weather_delay_mins").alias("avg_weather_delay"),
        )
    )
    return (
        read_table(spark, data, "airports")
        .select("airport_code", "airport_name")
        .join(departures, "airport_code")
        .orderBy(F.desc("scheduled_departures"), "airport_code")
    )


def delay_reason_analysis(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute the count, percentage and delay minutes of delayed operated flights per reason.

    The denominator includes delayed flights that were cancelled, so percentages can sum to under 100.
    """
    delayed_flights = read_table(spark, data, "flights_raw").filter(arrived_late())
    total_delayed = delayed_flights.agg(F.count("*")).scalar()
    return (
        delayed_flights.filter(is_operated())
        .groupBy("delay_reason")
        .agg(
            F.count("*").alias("incident_count"),
            F.sum("arr_delay_mins").alias("minutes"),
        )
        .select(
            "delay_reason",
            "incident_count",
            rounded_pct(F.col("incident_count"), total_delayed).alias(
                "pct_of_delayed_flights"
            ),
            rounded_ratio(F.col("minutes"), F.col("incident_count"), 1).alias(
                "avg_duration_mins"
            ),
            F.col("minutes").alias("total_minutes_lost"),
        )
        .orderBy(F.desc("total_minutes_lost"), "delay_reason")
    )


def route_analysis(
    spark: SparkSession, data: InputData, *, min_flights: int = 15
) -> DataFrame:
    """Compute frequency, air time, delay and on-time rate for frequent (route, distance) pairs."""
    aggregations = {
        "frequency": F.count("*"),
        "avg_air_time": rounded_mean("air_time_mins", 1),
        "avg_delay_mins": rounded_mean("arr_delay_mins", 1),
        "ontime_pct": rounded_share_pct(arrived_on_time(), 1),
    }
    return (
        read_table(spark, data, "flights_raw")
        .filter(is_operated() & has_route())
        .groupBy(*ROUTE, "distance_miles")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .filter(F.col("frequency") >= min_flights)
        .select(route_label().alias("route_pair"), "distance_miles", *aggregations)
        .orderBy(F.desc("frequency"), "route_pair", "distance_miles")
    )


def weather_analysis(
    spark: SparkSession, data: InputData, *, min_flights: int = 10
) -> DataFrame:
    """Aggregate delays and cancellations by weather condition at the start of the departure hour.

    A flight counts once per matching report and is excluded if there is none. To avoid join fan-out,
    both sides are pre-aggregated by airport and hour, and totals are weighted by the report count.
    """
    departures = (
        read_table(spark, data, "flights_raw")
        .groupBy(
            F.col("origin_airport").alias("airport_code"),
            parse_hour("crs_dep_time").alias("hour"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if(arrived_late()).alias("delayed"),
            F.count("arr_delay_mins").alias("timed"),
            F.sum("arr_delay_mins").alias("minutes"),
            F.sum("cancelled_flag").alias("cancelled"),
        )
    )
    report_counts = (
        read_table(spark, data, "weather_hourly")
        .groupBy(
            "airport_code",
            parse_time("utc_timestamp").alias("hour"),
            "weather_condition",
        )
        .agg(F.count("*").alias("reports"))
    )
    (
        flight_count,
        delayed_count,
        non_null_delay_count,
        total_delay_mins,
        cancelled_count,
    ) = (
        F.sum(F.col(name) * F.col("reports"))
        for name in ("flights", "delayed", "timed", "minutes", "cancelled")
    )
    return (
        departures.join(report_counts, ["airport_code", "hour"])
        .groupBy("weather_condition")
        .agg(
            flight_count.alias("total_flights"),
            rounded_pct(delayed_count, flight_count).alias("delay_rate_pct"),
            rounded_ratio(total_delay_mins, non_null_delay_count).alias(
                "avg_delay_mins"
            ),
            cancelled_count.alias("total_cancellations"),
        )
        .filter(F.col("total_flights") >= min_flights)
        .orderBy(F.desc("delay_rate_pct"), "weather_condition")
    )
