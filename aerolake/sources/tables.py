"""Readers for the jobs' input tables.

Input is either a directory or a mapping of table names to DataFrames, such as catalog tables or one
month of flights. In a directory, each table is the file or subdirectory ``<name>.parquet``, falling
back to ``<name>.csv``.
"""

import hashlib
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources import csv, files
from aerolake.sources.schemas import INPUT_TABLES, to_ddl

InputData = str | Mapping[str, DataFrame]


def read_table(spark: SparkSession, data: InputData, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns and invalid values are null."""
    columns = INPUT_TABLES[name]
    if isinstance(data, Mapping):
        return _conform_to_schema(data[name], columns)
    path = _resolve_table_path(spark, data, name)
    if path.endswith(".csv"):
        return _parse_text_columns(csv.read_as_text(spark, path), columns)
    return spark.read.schema(to_ddl(columns)).parquet(path)


def find_missing_columns(spark: SparkSession, data: InputData, name: str) -> list[str]:
    """Return the declared columns that are missing from an input table."""
    if isinstance(data, Mapping):
        df = data[name]
    elif (path := _resolve_table_path(spark, data, name)).endswith(".csv"):
        df = csv.read_as_text(spark, path)
    else:
        df = spark.read.parquet(path)
    return [column for column in INPUT_TABLES[name] if column not in df.columns]


def compute_input_version(spark: SparkSession, data: InputData) -> str:
    """Return a fingerprint that changes when an input table is added, replaced or appended to.

    DataFrame inputs get a new version on every call, since changes to their underlying data
    cannot be detected.
    """
    if isinstance(data, Mapping):
        return uuid4().hex
    path_stats = [
        files.get_path_stats(spark, _resolve_table_path(spark, data, name))
        for name in INPUT_TABLES
    ]
    return hashlib.sha256(repr((str(data), path_stats)).encode()).hexdigest()[:16]


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return _conform_to_schema(spark.range(0), columns)


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    parquet_path, csv_path = (
        files.join(input_dir, f"{name}.{ext}") for ext in ("parquet", "csv")
    )
    only_csv = not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
    return csv_path if only_csv else parquet_path


def _conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    existing_cols = set(df.columns)
    exprs = {
        name: F.col(name) if name in existing_cols else F.lit(None) for name in columns
    }
    return df.select(
        *[exprs[name].try_cast(dtype).alias(name) for name, dtype in columns.items()]
    )


def _parse_text_columns(raw_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    # Tools that represent missing values as NaN write integer columns as floats, e.g. 12.0.
    exprs = {
        name: F.regexp_replace(name, r"\.0+\z", "")
        for name in raw_df.columns
        if columns.get(name) in ("int", "bigint")
    }
    if "record_no" in columns and "record_no" not in raw_df.columns:
        # In an aircraft registry file, line order defines record order.
        exprs["record_no"] = F.monotonically_increasing_id()
    return _conform_to_schema(raw_df.withColumns(exprs), columns)
