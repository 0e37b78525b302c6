"""Ingest delivered CSV files, tolerating malformed lines.

A delivery is a directory of files with one flight per line. A large file may arrive in parts under
a ``file_name=<name>`` directory. Files are read as plain text, so Spark can split them across tasks
and an unclosed quote cannot corrupt the parsing of subsequent lines.
"""

import logging
import re
from collections.abc import Mapping
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numbers import sum_or_zero
from aerolake.functions.parsing import parse_date, parse_int, parse_time
from aerolake.operators.execution import run_concurrently
from aerolake.sources import csv, files
from aerolake.sources.schemas import TYPED_FLIGHTS, to_ddl
from aerolake.sources.warehouse import Warehouse

DELIVERED_FILES = "delivered_files"
DELIVERED_FLIGHTS = "delivered_flights"
EXCLUDED_LINES = "delivered_lines_set_aside"

# Malformed records are rejected. Empty lines and headers are only skipped.
REJECT_REASONS = ("bad_quoting", "field_count")

# A field is either quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear in time and avoid stack overflows.
_CSV_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'

_PARSERS_BY_TYPE = {"date": parse_date, "timestamp_ntz": parse_time, "int": parse_int}

# Dynamic partition overwrite skips partitions that receive no rows, so each file read gets a
# placeholder row with this flag in the flights and excluded-lines tables. Readers filter it out.
_PLACEHOLDER = "is_placeholder"

# Success markers and checksum files that Hadoop writes alongside the data.
_MARKER_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]+\.crc)\Z")

logger = logging.getLogger(__name__)


def read_delivery(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for each line of a delivery's readable files."""
    lines = spark.read.text(delivery_dir, lineSep="\n", recursiveFileLookup=True)
    text = F.col("value")
    without_line_end = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines.select(
        _extract_file_name("_metadata.file_path"), without_line_end.alias("line_text")
    )


def list_delivery_files(lines: DataFrame, delivery_dir: str) -> DataFrame:
    """List each ``file_name`` in a delivery, with ``is_read`` marking the inputs of ``lines``."""
    spark = lines.sparkSession
    urls = [
        url
        for url in files.list_files_recursive(spark, delivery_dir)
        if not _MARKER_FILE_PATTERN.search(url)
    ]
    input_paths = {urlparse(url).path for url in lines.inputFiles()}
    read_flags = [urlparse(url).path in input_paths for url in urls]
    if unread_urls := [url for url, is_read in zip(urls, read_flags) if not is_read]:
        logger.warning(
            "Not read, because a name starts with _ or a dot: %s",
            ", ".join(unread_urls),
        )
    file_listing = pa.table(
        [urls, read_flags], schema=pa.schema({"url": "string", "is_read": "bool"})
    )
    return spark.createDataFrame(file_listing).select(
        _extract_file_name("url"), "is_read"
    )


def _extract_file_name(url: str) -> Column:
    partition_value = F.regexp_extract(url, r"/file_name=([^/]+)/[^/]+\z", 1)
    # Partition values are escaped once more than the rest of the URL.
    encoded_name = F.when(
        partition_value != "", _url_decode(partition_value)
    ).otherwise(F.substring_index(url, "/", -1))
    return _url_decode(encoded_name).alias("file_name")


def _url_decode(name: Column) -> Column:
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), F.coalesce(decoded, name)).otherwise(name)


def _exclusion_reason() -> Column:
    line = F.col("line_text")
    return (
        F.when(line == "", "empty")
        .when(line.startswith("flight_id,"), "header")
        .when(
            line.rlike(
                rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(TYPED_FLIGHTS) - 1}}}+\z"
            ),
            None,
        )
        .when(
            line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
            "field_count",
        )
        .otherwise("bad_quoting")
    )


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed flight records. Empty or unparseable values become null."""
    string_schema = to_ddl(dict.fromkeys(TYPED_FLIGHTS, "string"))
    parsed_df = lines.filter(_exclusion_reason().isNull()).select(
        "file_name",
        F.from_csv("line_text", string_schema, csv.QUOTING_OPTIONS).alias("fields"),
    )
    typed_columns = [
        _PARSERS_BY_TYPE.get(data_type, F.col)(f"fields.{name}").alias(name)
        for name, data_type in TYPED_FLIGHTS.items()
    ]
    return parsed_df.select("file_name", *typed_columns)


def get_excluded_lines(lines: DataFrame) -> DataFrame:
    """Return skipped and rejected lines, each with its exclusion ``reason``."""
    return (
        lines.withColumn("reason", _exclusion_reason())
        .filter(F.col("reason").isNotNull())
        .withColumn("is_rejected", F.col("reason").isin(*REJECT_REASONS))
    )


def ingest_delivery(warehouse: Warehouse, delivery_dir: str) -> DataFrame:
    """Ingest a delivery and return all flights delivered so far.

    Flights, excluded lines and line counts are all partitioned by file name. Reloading a file
    overwrites only that file's partitions, even if the new version is empty.

    Spark ignores files and directories whose names start with ``_`` or a dot, such as in-progress
    uploads. These files trigger a warning and get a null line count in ``DELIVERED_FILES``.
    """
    spark = warehouse.spark
    lines = read_delivery(spark, delivery_dir)
    files_df = list_delivery_files(lines, delivery_dir)
    placeholders_df = files_df.filter("is_read").select(
        "file_name", F.lit(True).alias(_PLACEHOLDER)
    )
    line_counts_df = (
        lines.groupBy("file_name")
        .count()
        .unionByName(files_df, allowMissingColumns=True)
    )
    total_lines = F.when(F.bool_and("is_read"), sum_or_zero("count")).alias("lines")
    tables = {
        DELIVERED_FLIGHTS: parse_flight_lines(lines).unionByName(placeholders_df, True),
        EXCLUDED_LINES: get_excluded_lines(lines).unionByName(placeholders_df, True),
        DELIVERED_FILES: line_counts_df.groupBy("file_name").agg(total_lines),
    }
    run_concurrently(
        spark,
        lambda table_name: warehouse.write_partitions(
            table_name, tables[table_name], "file_name"
        ),
        tables,
    )
    return delivered_flights(warehouse)


def delivered_flights(warehouse: Warehouse) -> DataFrame:
    """Return the flights from the latest version of each delivered file."""
    return _stored(warehouse, DELIVERED_FLIGHTS, TYPED_FLIGHTS)


def reconcile_delivery_counts(warehouse: Warehouse) -> DataFrame:
    """Return the total, loaded, rejected and skipped line counts for each delivered file.

    ``lines`` is counted from the source file, so data was lost if the other counts sum to less.
    It is null for files that could not be read.
    """
    is_rejected = F.col("is_rejected")
    lines = _stored(warehouse, DELIVERED_FLIGHTS, {}).unionByName(
        _stored(warehouse, EXCLUDED_LINES, {"is_rejected": "boolean"}),
        allowMissingColumns=True,
    )
    status_counts_df = lines.groupBy("file_name").agg(
        F.count_if(is_rejected.isNull()).alias("loaded_lines"),
        F.count_if(is_rejected).alias("rejected_lines"),
        F.count_if(~is_rejected).alias("skipped_lines"),
    )
    source_counts_df = _stored(warehouse, DELIVERED_FILES, {"lines": "bigint"})
    return source_counts_df.join(status_counts_df, "file_name", "full").fillna(
        0, status_counts_df.columns[1:]
    )


def _stored(warehouse: Warehouse, table: str, columns: Mapping[str, str]) -> DataFrame:
    df = warehouse.read(
        table, to_ddl({**columns, _PLACEHOLDER: "boolean", "file_name": "string"})
    )
    return df.filter(F.col(_PLACEHOLDER).isNull()).select("file_name", *columns)
