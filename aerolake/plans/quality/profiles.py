"""Raw table profiling: exact column statistics, and sketches for high-cardinality groupings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import month_start, year_month
from aerolake.functions.flights import ROUTE, has_route, is_operated, route_airports
from aerolake.functions.numbers import finite_or_null
from aerolake.operators.profiling import numeric_profile
from aerolake.sources.tables import InputData, read_table

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_FIVE_NUMBER_SUMMARY = {
    f"{name}_value": p for name, p in {"min": 0.0, **_QUARTILES, "max": 1.0}.items()
}

# The relative rank error is at most 1/accuracy, well within the documented 1% bound.
_ROUTE_ACCURACY = 500

# 2^14 HLL registers: a standard error of 0.8%, and near-exact counts up to about 1,500 aircraft.
_TAIL_SKETCH_BITS = 14


def profile_weather(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute count, mean, stddev and exact quartiles of each weather measure's finite values."""
    weather = read_table(spark, data, "weather_hourly")
    measure_cols = [name for name, data_type in weather.dtypes if data_type == "double"]
    finite_df = weather.select(
        *[finite_or_null(F.col(name)).alias(name) for name in measure_cols]
    )
    return numeric_profile(finite_df, _FIVE_NUMBER_SUMMARY, interpolate=True).drop(
        "null_count"
    )


def approx_flight_profile(spark: SparkSession, data: InputData) -> DataFrame:
    """Compute counts, mean, stddev, min, max and quartiles per integer column of the raw flights.

    Quartiles use the nearest value at or below the target rank. Integer minutes and miles have low
    cardinality, so counting values is both faster and more accurate than a quantile sketch.
    """
    flights = read_table(spark, data, "flights_raw")
    numeric_df = flights.select(
        *[name for name, data_type in flights.dtypes if data_type == "int"]
    )
    return numeric_profile(numeric_df, _FIVE_NUMBER_SUMMARY, interpolate=False)


def approx_route_delay_quartiles(spark: SparkSession, data: InputData) -> DataFrame:
    """Summarize arrival delay per route: exact min and max, and quartiles within 1% rank error."""
    quartiles = F.percentile_approx(
        "arr_delay_mins", list(_QUARTILES.values()), _ROUTE_ACCURACY
    )
    return (
        read_table(spark, data, "flights_raw")
        .filter(is_operated() & has_route() & F.col("arr_delay_mins").isNotNull())
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("flights"),
            F.min("arr_delay_mins").alias("min_delay"),
            *[
                quartiles[index].alias(f"{name}_delay")
                for index, name in enumerate(_QUARTILES)
            ],
            F.max("arr_delay_mins").alias("max_delay"),
        )
    )


def approx_distinct_tails(spark: SparkSession, data: InputData) -> DataFrame:
    """Estimate the distinct aircraft count for each airport, per month and over ``all`` months.

    One HyperLogLog sketch is built per airport and month, and those sketches are merged for ``all``.
    """
    monthly_sketches = (
        read_table(spark, data, "flights_raw")
        .dropna(subset=["tail_number", "flight_date"])
        .select(
            month_start("flight_date").alias("month"),
            # Hash first: the sketch skips empty strings, which must count as a tail number.
            F.xxhash64("tail_number").alias("tail"),
            F.explode(route_airports()).alias("airport_code"),
        )
        .groupBy("airport_code", "month")
        .agg(
            F.count("*").alias("flights"),
            F.hll_sketch_agg("tail", _TAIL_SKETCH_BITS).alias("tails"),
        )
    )
    merged_sketch = F.hll_union_agg("tails")
    # Union the sketch with itself to make the estimate independent of input order.
    estimate = F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch))
    periods = F.explode(F.array(year_month("month"), F.lit("all")))
    return (
        monthly_sketches.withColumn("reporting_period", periods)
        .groupBy("airport_code", "reporting_period")
        .agg(F.sum("flights").alias("flights"), estimate.alias("distinct_tails"))
    )
