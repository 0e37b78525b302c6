"""The calendar dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import holiday_name, is_holiday, is_weekend
from aerolake.plans.loading.star_schema import DATABASE, DIM_CALENDAR, recreate_table
from aerolake.sources.tables import InputData, read_table
from aerolake.sources.warehouse import Warehouse


def build_calendar(
    spark: SparkSession,
    data: InputData,
    *,
    warehouse_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Populate ``dim_calendar`` for the full flight date range, including days with no flights."""
    day = F.col("calendar_date")
    date_range = F.sequence(F.min("flight_date"), F.max("flight_date"))
    calendar = (
        read_table(spark, data, "flights_raw")
        .agg(F.explode(date_range).alias("calendar_date"))
        .select(
            day,
            F.weekday(day).alias("day_of_week"),
            F.date_format(day, "EEEE").alias("day_name"),
            F.month(day).alias("month_number"),
            F.date_format(day, "MMMM").alias("month_name"),
            F.quarter(day).alias("quarter"),
            F.year(day).alias("year"),
            is_weekend(day).alias("is_weekend"),
            is_holiday(day).alias("is_holiday"),
            holiday_name(day).alias("holiday_name"),
        )
    )
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    return recreate_table(warehouse, database, DIM_CALENDAR, calendar)
