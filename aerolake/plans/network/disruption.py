"""Measure how airport closures and delayed legs propagate to an aircraft's later flights."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.dates import month_start
from aerolake.functions.flights import arrived_late, is_hub, is_operated, route_airports
from aerolake.functions.numbers import rounded_ratio, sum_or_zero
from aerolake.functions.parsing import parse_time
from aerolake.plans.loading.cleaning import read_clean_flights
from aerolake.sources.tables import InputData, read_table

# Assumed start hour and month of a closure. July is chosen for its summer storms.
CLOSURE_START_HOUR = 14
CLOSURE_MONTH = 7

_ROTATION_KEY = ["tail_number", "flight_date"]


def compute_closure_exposure(
    flights: DataFrame, airports: DataFrame, hours: int
) -> DataFrame:
    """Count, per airport, flights in the closure window and later flights by the same aircraft.

    Later flights elsewhere are derived by subtracting those to or from the airport from the
    aircraft's total. This joins only per-aircraft daily totals, avoiding a flight-level self-join.
    """
    hour = F.col("scheduled_dep_hour")
    legs = flights.filter(hour >= CLOSURE_START_HOUR).select(
        *_ROTATION_KEY,
        route_airports().alias("airports"),
        (hour >= CLOSURE_START_HOUR + hours).alias("is_later"),
        F.greatest("arr_delay_mins", F.lit(0)).alias("lost"),
    )
    is_later = F.col("is_later")
    delay_mins = F.col("lost")

    airport_totals = (
        legs.withColumn("airport_code", F.explode("airports"))
        .join(airports, "airport_code", "left_semi")
        .groupBy("airport_code", *_ROTATION_KEY)
        .agg(
            F.count_if(~is_later).alias("direct"),
            sum_or_zero(F.when(~is_later, delay_mins)).alias("direct_mins"),
            F.count_if(is_later).alias("later_here"),
            sum_or_zero(F.when(is_later, delay_mins)).alias("later_here_mins"),
        )
    )
    later_by_day = (
        legs.filter(is_later & F.col("tail_number").isNotNull())
        .groupBy(*_ROTATION_KEY)
        .agg(F.count("*").alias("later"), F.sum(delay_mins).alias("later_mins"))
    )
    later_by_tail = later_by_day.groupBy("tail_number").agg(
        F.sum("later").alias("later")
    )

    is_disrupted = F.col("direct") > 0
    flights_elsewhere = F.col("later") - F.col("later_here")
    delay_mins_elsewhere = F.col("later_mins") - F.col("later_here_mins")
    disrupted_tails = (
        airport_totals.join(later_by_day, _ROTATION_KEY, "left")
        .groupBy("airport_code", "tail_number")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("direct", "direct_mins", "later_here")
            ],
            F.sum(F.when(is_disrupted, flights_elsewhere)).alias("secondary"),
            F.sum(F.when(is_disrupted, delay_mins_elsewhere)).alias("secondary_mins"),
        )
        .filter(is_disrupted)
        .join(later_by_tail, "tail_number", "left")
    )
    direct_count = sum_or_zero("direct")
    secondary_count = sum_or_zero("secondary")
    return (
        disrupted_tails.unionByName(airports, allowMissingColumns=True)
        .groupBy("airport_code")
        .agg(
            direct_count.alias("direct_flights"),
            F.count("tail_number").alias("disrupted_tails"),
            secondary_count.alias("secondary_flights"),
            sum_or_zero(flights_elsewhere).alias("secondary_any_day"),
            (direct_count + secondary_count).alias("total_flights"),
            sum_or_zero("direct_mins").alias("direct_delay_mins"),
            sum_or_zero("secondary_mins").alias("secondary_delay_mins"),
            rounded_ratio(
                direct_count + secondary_count, direct_count, half_even=True
            ).alias("cascade_multiplier"),
        )
    )


def _filter_to_closure_month(flights: DataFrame) -> DataFrame:
    """Keep flights in the closure month, or all if it has none. Date ranges allow filter pushdown."""
    day = F.col("flight_date")
    month_bounds = flights.filter(F.month(day) == CLOSURE_MONTH).select(
        month_start(day), F.last_day(day)
    )
    date_filters = [
        day.between(start, end)
        for start, end in sorted(month_bounds.distinct().collect())
    ]
    return flights.filter(reduce(or_, date_filters)) if date_filters else flights


def hub_closure_exposure(
    spark: SparkSession, data: InputData, *, hub: str | None = None, hours: int = 4
) -> DataFrame:
    """Compute exposure to a daily afternoon closure in July, for one airport or each hub separately.

    Secondary flights are a disrupted aircraft's later flights between other airports on the same
    day; ``secondary_any_day`` drops the same-day condition. All metrics come from actual flights.
    Falls back to all months if there are no July flights.
    """
    if hours < 1:
        raise ValueError("A closure lasts at least one hour.")
    is_closed = is_hub() if hub is None else F.col("airport_code") == hub
    closed_airports = (
        read_table(spark, data, "airports").filter(is_closed).select("airport_code")
    )
    return compute_closure_exposure(
        _filter_to_closure_month(read_clean_flights(spark, data)),
        closed_airports,
        hours,
    )


def delay_cascade_chains(spark: SparkSession, data: InputData) -> DataFrame:
    """Find chains of consecutive delayed legs per aircraft and day, attributed to their root leg.

    A delayed leg continues a chain if the previous leg was also delayed and it reports a late
    aircraft delay. Duplicate reports of a leg are merged first, so each window partition contains
    one aircraft's distinct departure times for one day.
    """
    legs = (
        read_table(spark, data, "flights_raw")
        .filter(is_operated())
        .withColumn("departure", parse_time("crs_dep_time"))
        .dropna(subset=[*_ROTATION_KEY, "departure"])
        .fillna(0, ["arr_delay_mins", "late_aircraft_delay_mins"])
        .groupBy(*_ROTATION_KEY, "departure")
        .agg(
            F.max("arr_delay_mins").alias("arr_delay_mins"),
            F.max("late_aircraft_delay_mins").alias("inherited_mins"),
            F.min("origin_airport").alias("origin_airport"),
        )
    )
    rotation_window = Window.partitionBy(*_ROTATION_KEY).orderBy("departure")
    continues_chain = F.lag(arrived_late(), default=False).over(rotation_window) & (
        F.col("inherited_mins") > 0
    )
    is_root = F.col("is_root")
    return (
        legs.withColumn("is_root", ~continues_chain)
        .filter(arrived_late())
        .withColumn(
            "root_dep_time",
            F.max(F.when(is_root, F.col("departure"))).over(rotation_window),
        )
        .groupBy(*_ROTATION_KEY, "root_dep_time")
        .agg(
            F.max(F.when(is_root, F.col("origin_airport"))).alias("root_airport"),
            F.max(F.when(is_root, F.col("arr_delay_mins"))).alias("root_delay_mins"),
            F.count("*").alias("legs"),
            F.sum(F.when(~is_root, F.col("inherited_mins"))).alias("propagated_mins"),
            F.sum("arr_delay_mins").alias("total_delay_mins"),
        )
        .filter(F.col("legs") > 1)
    )
