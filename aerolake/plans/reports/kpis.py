"""Operational KPIs computed from the raw flights.

Rows are not deduplicated. Flights are aggregated before dimension names are joined, so each
report only shuffles aggregated rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import month_start, year_month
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
    sum_or_zero,
)
from aerolake.functions.parsing import hour_text, parse_time
from aerolake.operators.joins import join_lookup
from aerolake.operators.reshape import expand_for_rollup
from aerolake.plans.loading.cleaning import deduplicate_aircraft
from aerolake.sources.tables import InputData, read_table

# In priority order: a delayed flight is assigned the first category with positive delay minutes.
DELAY_CATEGORIES = {
    "weather_delay_mins": "Direct Weather Delay",
    "late_aircraft_delay_mins": "Late Aircraft (Cascading)",
    "carrier_delay_mins": "Carrier Operations",
    "nas_delay_mins": "NAS / ATC Bottleneck",
}
UNEXPLAINED_DELAY = "On-Time / Minor"


def _read_operated_flights(spark: SparkSession, data: InputData) -> DataFrame:
    return read_table(spark, data, "flights_raw").filter(is_operated())


def kpi_busiest_airports(
    spark: SparkSession, data: InputData, *, count: int = 10
) -> DataFrame:
    """Return the top ``count`` known airports by departures, with their mean departure delay."""
    departures = (
        read_table(spark, data, "flights_raw")
        .groupBy(F.col("origin_airport").alias("airport_code"))
        .agg(
            F.count("*").alias("total_departures"),
            rounded_mean("dep_delay_mins").alias("avg_departure_delay"),
        )
    )
    return (
        read_table(spark, data, "airports")
        .select("airport_code", "airport_name", "city")
        .join(departures, "airport_code")
        .orderBy(F.desc("total_departures"), "airport_code")
        .limit(count)
    )


def kpi_airline_on_time(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute the on-time rate and mean arrival delay of operated flights per known airline."""
    on_time_stats = (
        _read_operated_flights(spark, data)
        .groupBy("airline_code")
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(arrived_on_time()).alias("ontime_flights"),
            rounded_share_pct(arrived_on_time()).alias("ontime_pct"),
            rounded_mean("arr_delay_mins").alias("avg_arrival_delay"),
        )
    )
    return (
        read_table(spark, data, "airlines")
        .select("airline_code", "airline_name")
        .join(on_time_stats, "airline_code")
        .orderBy(F.desc("ontime_pct"), "airline_code")
    )


def kpi_monthly_delay_trend(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute monthly operated flight count, delay rate and mean delay. Null dates form one row."""
    return (
        _read_operated_flights(spark, data)
        .groupBy(month_start("flight_date").alias("year_month"))
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if(arrived_late()).alias("delayed_flights"),
            rounded_share_pct(arrived_late()).alias("delay_rate_pct"),
            rounded_mean("arr_delay_mins").alias("avg_delay_mins"),
        )
        .withColumn("year_month", year_month("year_month"))
        .orderBy(F.asc_nulls_last("year_month"))
    )


def kpi_airport_two_sided_delay(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute each airport's mean outbound departure delay and mean inbound arrival delay.

    Departures and arrivals are aggregated separately. Joining both to the airport first would
    produce a Cartesian product of its departures and arrivals.
    """
    flights = _read_operated_flights(spark, data)
    departures = flights.groupBy(F.col("origin_airport").alias("airport_code")).agg(
        rounded_mean("dep_delay_mins").alias("avg_dep_delay_mins")
    )
    arrivals = flights.groupBy(F.col("destination_airport").alias("airport_code")).agg(
        rounded_mean("arr_delay_mins").alias("avg_arr_delay_mins")
    )
    return (
        read_table(spark, data, "airports")
        .select("airport_code", "airport_name")
        .join(departures, "airport_code", "left")
        .join(arrivals, "airport_code", "left")
        .orderBy(F.desc("avg_arr_delay_mins"), "airport_code")
    )


def kpi_airline_cancellations(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute each known airline's cancellation rate and counts for the three main reasons."""
    reason_counts = [
        F.count_if(F.col("cancellation_reason") == reason).alias(
            f"{reason.lower()}_cancels"
        )
        for reason in ("Weather", "Carrier", "NAS")
    ]
    cancellations = (
        read_table(spark, data, "flights_raw")
        .groupBy("airline_code")
        .agg(
            F.count("*").alias("total_flights"),
            F.sum("cancelled_flag").alias("total_cancellations"),
            rounded_pct(F.sum("cancelled_flag"), F.count("*")).alias(
                "cancellation_rate_pct"
            ),
            *reason_counts,
        )
    )
    return (
        read_table(spark, data, "airlines")
        .select("airline_code", "airline_name")
        .join(cancellations, "airline_code")
        .orderBy(F.desc("cancellation_rate_pct"), "airline_code")
    )


def kpi_peak_hours(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute operated departures, taxi-out time and departure delay rate per scheduled hour."""
    # Pre-aggregate by the date-hour string so each distinct value is parsed only once.
    hourly_totals = (
        _read_operated_flights(spark, data)
        .groupBy(hour_text("crs_dep_time").alias("hour_text"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(departed_late()).alias("late"),
            F.count("taxi_out_mins").alias("timed"),
            F.sum("taxi_out_mins").alias("minutes"),
        )
        .withColumn("time_text", F.concat("hour_text", F.lit(":00:00")))
    )
    return (
        hourly_totals.groupBy(F.hour(parse_time("time_text")).alias("scheduled_hour"))
        .agg(
            F.sum("flights").alias("total_departures"),
            rounded_ratio(F.sum("minutes"), F.sum("timed")).alias(
                "avg_taxi_out_tarmac_mins"
            ),
            rounded_pct(F.sum("late"), F.sum("flights")).alias("dep_delay_rate_pct"),
        )
        .withColumn(
            "scheduled_hour", F.lpad(F.col("scheduled_hour").cast("string"), 2, "0")
        )
        .orderBy(F.desc("total_departures"), "scheduled_hour")
    )


def kpi_delay_categories(spark: SparkSession, data: InputData) -> DataFrame:
    """Aggregate delayed flights and delay minutes, attributing each flight to one cause category."""
    cases = [
        F.when(F.col(column) > 0, category)
        for column, category in DELAY_CATEGORIES.items()
    ]
    return (
        _read_operated_flights(spark, data)
        .filter(arrived_late())
        .groupBy(F.coalesce(*cases, F.lit(UNEXPLAINED_DELAY)).alias("delay_category"))
        .agg(
            F.count("*").alias("flight_count"),
            rounded_mean("arr_delay_mins").alias("avg_minutes_delayed"),
            F.sum("arr_delay_mins").alias("total_cumulative_delay_mins"),
        )
        .orderBy(F.desc("total_cumulative_delay_mins"), "delay_category")
    )


def kpi_longest_routes(
    spark: SparkSession, data: InputData, *, count: int = 10
) -> DataFrame:
    """Return the longest routes between known airports, one row per route and reported distance."""
    cities = read_table(spark, data, "airports").select("airport_code", "city")
    return (
        read_table(spark, data, "flights_raw")
        .groupBy(*ROUTE, "distance_miles")
        .agg(
            rounded_mean("air_time_mins", 1).alias("avg_air_time_mins"),
            F.count("*").alias("flights_operating"),
        )
        .join(cities.toDF("origin_airport", "from_city"), "origin_airport")
        .join(cities.toDF("destination_airport", "to_city"), "destination_airport")
        .orderBy(F.desc_nulls_last("distance_miles"), *ROUTE)
        .limit(count)
        .select(
            route_label().alias("route_pair"),
            F.concat("from_city", F.lit(" to "), "to_city").alias("city_pair"),
            "distance_miles",
            "avg_air_time_mins",
            "flights_operating",
        )
    )


def kpi_route_seat_miles(
    spark: SparkSession, data: InputData, *, count: int = 10, min_flights: int = 10
) -> DataFrame:
    """Return the top frequent routes by seat-miles per flight, with mean delay and on-time rate."""
    aircraft = deduplicate_aircraft(read_table(spark, data, "aircraft"))
    flights = read_table(spark, data, "flights_raw").filter(has_route())
    seat_miles = F.col("distance_miles").cast("bigint") * F.col("capacity")
    return (
        join_lookup(flights, aircraft, "tail_number")
        .groupBy(*ROUTE)
        .agg(
            route_label().alias("route_pair"),
            F.count("*").alias("total_flights"),
            rounded_mean(seat_miles, 0).alias("avg_available_seat_miles"),
            rounded_mean("arr_delay_mins", 1).alias("avg_delay_mins"),
            rounded_share_pct(arrived_on_time(), 1).alias(
                "operational_reliability_pct"
            ),
        )
        .filter(F.col("total_flights") >= min_flights)
        .orderBy(F.desc_nulls_last("avg_available_seat_miles"), *ROUTE)
        .limit(count)
        .drop(*ROUTE)
    )


def kpi_weekday_delays(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute delay rate and mean arrival delay of operated flights per weekday (Sunday = 0)."""
    return (
        _read_operated_flights(spark, data)
        .groupBy((F.dayofweek("flight_date") - 1).alias("weekday_no"))
        .agg(
            F.date_format(F.min("flight_date"), "EEEE").alias("day_of_week"),
            F.count("*").alias("total_flights"),
            rounded_share_pct(arrived_late()).alias("delay_pct"),
            rounded_mean("arr_delay_mins").alias("avg_arrival_delay_mins"),
        )
        .select(
            "day_of_week",
            "weekday_no",
            "total_flights",
            "delay_pct",
            "avg_arrival_delay_mins",
        )
        .orderBy(F.asc_nulls_last("weekday_no"))
    )


def official_kpis(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute the headline KPIs by their formal definitions, per month and for ``all`` flights.

    The denominators are operated flights for on-time rate, scheduled flights for cancellation rate,
    and delayed flights for average delay. Other reports use broader denominators; these are the
    authoritative values.
    """
    monthly_totals = (
        read_table(spark, data, "flights_raw")
        .groupBy(month_start("flight_date").alias("month"))
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if(is_operated()).alias("operated"),
            F.count_if(is_operated() & arrived_on_time()).alias("on_time"),
            F.sum("cancelled_flag").alias("cancelled"),
            F.count_if(arrived_late()).alias("delayed"),
            F.sum(F.when(arrived_late(), F.col("arr_delay_mins"))).alias("delay_mins"),
        )
    )
    return (
        expand_for_rollup(monthly_totals, "month")
        .groupBy(
            F.coalesce(year_month("month"), F.lit("all")).alias("reporting_period")
        )
        .agg(
            sum_or_zero("scheduled").alias("total_flights"),
            rounded_pct(F.sum("on_time"), F.sum("operated")).alias("on_time_pct"),
            rounded_pct(F.sum("cancelled"), F.sum("scheduled")).alias(
                "cancellation_rate_pct"
            ),
            rounded_ratio(F.sum("delay_mins"), F.sum("delayed")).alias(
                "average_delay_mins"
            ),
        )
        .orderBy("reporting_period")
    )
