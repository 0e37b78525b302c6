"""Referential integrity and join cardinality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numbers import sum_or_zero
from aerolake.functions.parsing import parse_hour
from aerolake.operators.reshape import union_all
from aerolake.sources.tables import InputData, read_table

# Maps each table's foreign key columns to the (dimension table, key column) they reference.
FOREIGN_KEYS = {
    "flights_raw": {
        "airline_code": ("airlines", "airline_code"),
        "origin_airport": ("airports", "airport_code"),
        "destination_airport": ("airports", "airport_code"),
        "tail_number": ("aircraft", "tail_number"),
    },
    "weather_hourly": {"airport_code": ("airports", "airport_code")},
}


def foreign_key_orphans(spark: SparkSession, data: InputData) -> DataFrame:
    """Return each foreign key value missing from its dimension table, with its row count.

    Each table is scanned once for all its foreign keys, and only distinct values are looked up.
    """

    def find_orphans(table: str) -> DataFrame:
        foreign_keys = FOREIGN_KEYS[table]
        key_counts = (
            read_table(spark, data, table)
            .unpivot([], list(foreign_keys), "source_column", "missing_value")
            .dropna()
            .groupBy("source_column", "missing_value")
            .agg(F.count("*").alias("orphan_rows"))
        )
        dim_keys = union_all(
            read_table(spark, data, dim_table).select(
                F.lit(column).alias("source_column"),
                F.col(dim_key).alias("missing_value"),
            )
            for column, (dim_table, dim_key) in foreign_keys.items()
        )
        # Spark would push an anti join below the aggregate and sort all rows of a key in one task.
        lookup = dim_keys.distinct().withColumn("is_listed", F.lit(True))
        orphans = key_counts.join(lookup, dim_keys.columns, "left").filter(
            F.col("is_listed").isNull()
        )
        return orphans.select(F.lit(table).alias("source_table"), *key_counts.columns)

    return union_all(map(find_orphans, FOREIGN_KEYS))


def weather_join_audit(spark: SparkSession, data: InputData) -> DataFrame:
    """Count flights per origin with zero, one or multiple weather reports in the departure hour."""
    departures = (
        read_table(spark, data, "flights_raw")
        .filter(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport", parse_hour("crs_dep_time").alias("hour"))
        .agg(F.count("*").alias("departures"))
    )
    report_counts = (
        read_table(spark, data, "weather_hourly")
        .groupBy(
            F.col("airport_code").alias("origin_airport"),
            parse_hour("utc_timestamp").alias("hour"),
        )
        .agg(F.count("*").alias("reports"))
    )
    flights = F.col("departures")
    reports = F.col("reports")
    return (
        departures.join(report_counts, ["origin_airport", "hour"], "left")
        .groupBy("origin_airport")
        .agg(
            F.sum(flights).alias("flights"),
            sum_or_zero(F.when(reports.isNull(), flights)).alias(
                "flights_without_report"
            ),
            sum_or_zero(F.when(reports == 1, flights)).alias("flights_with_one_report"),
            sum_or_zero(F.when(reports > 1, flights)).alias(
                "flights_with_many_reports"
            ),
            sum_or_zero(flights * (reports - 1)).alias("extra_rows"),
        )
    )
