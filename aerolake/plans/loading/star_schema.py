"""Load the star schema (a flights fact table and six dimensions) into the Spark catalog.

Spark does not enforce constraints, so they are checked at load time. Rows with a null key, a null
required value or a duplicate key are written to a rejects table instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import partition_period
from aerolake.functions.numbers import sum_or_zero
from aerolake.functions.parsing import parse_time
from aerolake.operators.execution import run_concurrently
from aerolake.operators.records import distinct_records
from aerolake.operators.reshape import union_all
from aerolake.sources import files
from aerolake.sources.schemas import FLIGHT_TIMES, INPUT_TABLES, TYPED_FLIGHTS
from aerolake.sources.tables import InputData, create_empty_df, publish_view, read_table
from aerolake.sources.warehouse import Warehouse

DATABASE = "aerolake"
REJECTED_ROWS = "star/rejected_rows"
LOAD_REPORT = "star/load_report"
MISSING_VALUE = "missing_value"
DUPLICATE_KEY = "duplicate_key"

_WEATHER_MEASURES = (
    "temperature",
    "wind_speed",
    "visibility",
    "precipitation",
    "snowfall",
)


@dataclass(frozen=True)
class StarTable:
    """A star schema table, keyed on its first column. Tables without a source are created empty."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    source: str | None = None

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))


FACT_FLIGHTS = StarTable(
    "fact_flights",
    TYPED_FLIGHTS,
    required=(
        "flight_date",
        "crs_dep_time",
        "crs_arr_time",
        "airline_code",
        "origin_airport",
        "destination_airport",
    ),
    source="flights_raw",
)

DIM_CALENDAR = StarTable(
    "dim_calendar",
    {
        "calendar_date": "date",
        "day_of_week": "int",
        "day_name": "string",
        "month_number": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
        "holiday_name": "string",
    },
)

DIM_WEATHER = StarTable(
    "dim_weather_hourly",
    {
        "weather_id": "string",
        **INPUT_TABLES["weather_hourly"],
        "utc_timestamp": "timestamp_ntz",
    }
    | dict.fromkeys(_WEATHER_MEASURES, "decimal(5,2)"),
    required=("airport_code", "utc_timestamp"),
)

STAR_TABLES = (
    StarTable(
        "dim_airlines", INPUT_TABLES["airlines"], ("airline_name",), source="airlines"
    ),
    StarTable(
        "dim_airports",
        INPUT_TABLES["airports"]
        | dict.fromkeys(("latitude", "longitude"), "decimal(9,6)"),
        required=("airport_name",),
        source="airports",
    ),
    StarTable(
        "dim_aircraft",
        {
            name: data_type
            for name, data_type in INPUT_TABLES["aircraft"].items()
            if name != "record_no"
        },
        source="aircraft",
    ),
    DIM_WEATHER,
    DIM_CALENDAR,
    StarTable(
        "dim_fuel_prices",
        {
            "year_month": "string",
            "region": "string",
            "jet_fuel_price_per_gal": "decimal(6,3)",
        },
    ),
    FACT_FLIGHTS,
)


def enforce_constraints(
    table: StarTable, source_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the source into valid rows (one per key) and rejected rows serialized as JSON.

    Deduplication keeps the smallest row, compared column by column. For aircraft, this is the
    first record in the registry.
    """
    df = source_df.withColumns(
        {name: parse_time(name) for name in FLIGHT_TIMES if name in source_df.columns}
    )
    is_complete = reduce(and_, map(F.isnotnull, (table.key, *table.required)))
    distinct_df = distinct_records(df.filter(is_complete), table.key)
    valid_df = distinct_df.filter("is_first").select(
        *[
            F.col(name).try_cast(data_type).alias(name)
            for name, data_type in table.columns.items()
        ]
    )
    incomplete_df = df.filter(~is_complete).withColumns(
        {"reason": F.lit(MISSING_VALUE), "copies": F.lit(1)}
    )
    duplicates_df = distinct_df.select(
        *df.columns,
        F.lit(DUPLICATE_KEY).alias("reason"),
        (F.col("copies") - F.col("is_first").cast("int")).alias("copies"),
    ).filter(F.col("copies") > 0)
    rejected_df = incomplete_df.unionByName(duplicates_df).select(
        F.lit(table.name).alias("table_name"),
        "reason",
        "copies",
        F.to_json(F.struct(*df.columns)).alias("record"),
    )
    return valid_df, rejected_df


def recreate_table(
    warehouse: Warehouse, database: str, table: StarTable, df: DataFrame
) -> DataFrame:
    """Drop a catalog table and recreate it in the warehouse from ``df``."""
    partition_columns = []
    if table is FACT_FLIGHTS:
        # Instead of indexes, use partition pruning on date and row-group statistics on the sort key.
        partition_columns = ["flight_month"]
        df = (
            df.withColumn("flight_month", partition_period("flight_date"))
            .hint("rebalance", *partition_columns)
            .sortWithinPartitions(
                *partition_columns, "origin_airport", "airline_code", "flight_date"
            )
        )
    spark = warehouse.spark
    qualified_name = f"{database}.{table.name}"
    database_dir = files.qualify_path(spark, warehouse.path("star"))
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
        [database, database_dir],
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [qualified_name])
    df.write.saveAsTable(
        qualified_name,
        "parquet",
        "overwrite",
        partition_columns,
        path=f"{database_dir}/{table.name}",
    )
    return spark.table(qualified_name)


def register_star_schema_views(warehouse: Warehouse) -> None:
    """Register the stored tables as views, for sessions whose catalog does not contain them."""
    for table in STAR_TABLES:
        publish_view(table.name, warehouse.read(f"star/{table.name}"))


def load_star_schema(
    spark: SparkSession,
    data: InputData,
    *,
    warehouse_dir: str | None = None,
    database: str = DATABASE,
) -> DataFrame:
    """Recreate and load all seven tables in ``database``, and return a row count reconciliation."""
    warehouse = Warehouse.open(spark, data, warehouse_dir)

    def load_table(table: StarTable) -> DataFrame | None:
        valid_df = create_empty_df(spark, table.columns)
        rejected_df = None
        if table.source:
            valid_df, rejected_df = enforce_constraints(
                table, read_table(spark, data, table.source)
            )
        recreate_table(warehouse, database, table, valid_df)
        return rejected_df

    rejected_dfs = [
        df for df in run_concurrently(spark, load_table, STAR_TABLES) if df is not None
    ]
    all_rejected_df = warehouse.write(REJECTED_ROWS, union_all(rejected_dfs))
    return warehouse.write(
        LOAD_REPORT, _build_load_report(spark, data, database, all_rejected_df)
    )


def _build_load_report(
    spark: SparkSession, data: InputData, database: str, rejected_df: DataFrame
) -> DataFrame:
    """Count source, loaded and rejected rows independently so the totals can be reconciled."""

    def count_rows(table: StarTable, reason: str, df: DataFrame) -> DataFrame:
        labels = F.lit(table.name).alias("table_name"), F.lit(reason).alias("reason")
        return df.agg(*labels, F.count("*").alias("copies"))

    count_dfs = [rejected_df.drop("record")]
    for table in STAR_TABLES:
        count_dfs.append(
            count_rows(table, "loaded", spark.table(f"{database}.{table.name}"))
        )
        if table.source:
            count_dfs.append(
                count_rows(table, "source", read_table(spark, data, table.source))
            )
    columns_by_reason = {
        "source": "source_rows",
        "loaded": "loaded_rows",
        MISSING_VALUE: "rejected_null_rows",
        DUPLICATE_KEY: "rejected_duplicate_rows",
    }
    totals = [
        sum_or_zero(F.when(F.col("reason") == reason, F.col("copies"))).alias(column)
        for reason, column in columns_by_reason.items()
    ]
    return union_all(count_dfs).groupBy("table_name").agg(*totals)
