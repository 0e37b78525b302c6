"""Load the star schema's weather dimension, with one report per known airport and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numbers import flag, nan_to_null
from aerolake.functions.parsing import parse_time
from aerolake.operators.joins import join_lookup
from aerolake.plans.loading.star_schema import (
    DATABASE,
    DIM_WEATHER,
    DUPLICATE_KEY,
    MISSING_VALUE,
    recreate_table,
)
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import InputData, read_table
from aerolake.sources.warehouse import Warehouse

REJECTED_REPORTS = "star/rejected_weather"
UNKNOWN_AIRPORT = "unknown_airport"

# A valid timestamp has only one string representation, so the raw string is safe to use in the key.
_KEY = ["airport_code", "utc_timestamp"]
_ID_LENGTH = 40

# When reports share a key, keep the one that sorts highest on these columns.
_DEDUP_ORDER_COLUMNS = (
    "wind_speed",
    "precipitation",
    "temperature",
    "visibility",
    "weather_condition",
    "snowfall",
)


def validate_weather_reports(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Return distinct reports with ``is_loaded``, a reject count (``copies``) and a ``reason``."""
    known_airports = airports.select(
        "airport_code", F.lit(True).alias("is_listed")
    ).distinct()
    reason = (
        F.when(
            F.col("airport_code").isNull() | parse_time("utc_timestamp").isNull(),
            MISSING_VALUE,
        )
        .when(F.col("is_listed").isNull(), UNKNOWN_AIRPORT)
        .otherwise(DUPLICATE_KEY)
    )
    dtypes = dict(weather.dtypes)
    sort_columns = [
        nan_to_null(F.col(name)) if dtypes[name] == "double" else name
        for name in _DEDUP_ORDER_COLUMNS
    ]
    # The full row is the final tiebreaker, for reports that differ only in NaN versus null.
    sort_key = F.struct(*sort_columns, F.struct(*weather.columns))
    reports = join_lookup(
        weather.groupBy(*weather.columns).count(), known_airports, "airport_code"
    )
    reports = reports.withColumns({"reason": reason, "strength": sort_key})
    candidates_by_key = reports.filter(F.col("reason") == DUPLICATE_KEY).groupBy(*_KEY)
    is_loaded = F.col("strength").eqNullSafe(F.col("strongest"))
    return join_lookup(
        reports, candidates_by_key.agg(F.max("strength").alias("strongest")), _KEY
    ).select(
        *weather.columns,
        is_loaded.alias("is_loaded"),
        (F.col("count") - flag(is_loaded)).alias("copies"),
        "reason",
    )


def load_weather_dimension(
    spark: SparkSession,
    data: InputData,
    *,
    warehouse_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Reload the weather dimension, writing constraint violations to a rejects table.

    Measures that cannot be cast to their target type become null; the report is still loaded.
    """
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    weather, airports = (
        read_table(spark, data, name) for name in ("weather_hourly", "airports")
    )
    validated_df = materialize(validate_weather_reports(weather, airports))
    warehouse.write(
        REJECTED_REPORTS, validated_df.filter(F.col("copies") > 0).drop("is_loaded")
    )
    key_columns = {
        "weather_id": F.sha2(F.concat("utc_timestamp", "airport_code"), 256).substr(
            1, _ID_LENGTH
        ),
        "utc_timestamp": parse_time("utc_timestamp"),
    }
    typed_columns = [
        F.col(name).try_cast(data_type).alias(name)
        for name, data_type in DIM_WEATHER.columns.items()
    ]
    dimension_df = (
        validated_df.filter("is_loaded").withColumns(key_columns).select(*typed_columns)
    )
    return recreate_table(warehouse, database, DIM_WEATHER, dimension_df)
