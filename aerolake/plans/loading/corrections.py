"""Incrementally apply corrections and late-arriving records to stored tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import MONTHLY
from aerolake.operators.joins import broadcast_if_small, join_lookup
from aerolake.plans.reports.views import delay_summary
from aerolake.sources.partitioned import PartitionedTable
from aerolake.sources.schemas import FLIGHTS_RAW
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import InputData, read_table
from aerolake.sources.warehouse import Warehouse

CURRENT_FLIGHTS = "flights_current"
DELAY_SUMMARY = "delay_summary"


def version() -> Column:
    """Return the sort key that orders updates. Rows that were never updated sort as oldest."""
    return F.struct("issued_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each flight, ignoring updates with a null ``flight_id``."""
    return (
        updates.filter(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.max_by(F.struct(*updates.columns), version()).alias("latest"))
        .select("latest.*")
    )


def _get_updated_flight_ids(updates: DataFrame) -> DataFrame:
    return broadcast_if_small(updates.select("flight_id").dropna().distinct())


def add_merge_metadata(flights: DataFrame) -> DataFrame:
    """Add the metadata columns needed to merge updates into the raw flights."""
    return flights.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "change_kind": F.lit("kept"),
        }
    )


def _changed_days(table: PartitionedTable) -> list[date | None]:
    """Return the flight dates affected by merges since the last summary refresh."""
    iso_dates = table.warehouse.read_note(f"{table.name}_changed_days").get("days", [])
    return [date.fromisoformat(day) if day else None for day in iso_dates]


def _record_changed_days(table: PartitionedTable, days: Iterable[date | None]) -> None:
    iso_dates = sorted({day.isoformat() if day else "" for day in days})
    table.warehouse.write_note(f"{table.name}_changed_days", {"days": iso_dates})


def merge_updates(table: PartitionedTable, updates: DataFrame) -> None:
    """Upsert each flight's latest update, unless the stored version is the same or newer.

    Stored rows carry their version, so the merge is idempotent and independent of how updates are
    batched or ordered. The existing flights are looked up in a single table scan.
    """
    existing = (
        join_lookup(
            table.read(), _get_updated_flight_ids(updates), "flight_id", "left_semi"
        )
        .groupBy("flight_id")
        .agg(
            F.max(version()).alias("held_version"),
            F.bool_or(F.col("change_kind") != "inserted").alias("was_reported"),
            F.collect_set(F.struct("flight_date")).alias("held_on"),
        )
    )
    change_kind = F.when(F.col("was_reported"), "updated").otherwise("inserted")
    changes = materialize(
        get_latest_updates(updates)
        .join(existing, "flight_id", "left")
        .filter(F.col("held_version").isNull() | (version() > F.col("held_version")))
        .select(*updates.columns, change_kind.alias("change_kind"), "held_on")
    )
    affected_dates = changes.select(F.inline("held_on")).union(
        changes.select("flight_date")
    )
    # Distinct dates are safe to collect. Record them first so a crash cannot leave changes untracked.
    days = [row.flight_date for row in affected_dates.distinct().collect()]
    if days:
        _record_changed_days(table, [*_changed_days(table), *days])
        table.upsert(changes.drop("held_on"), ["flight_id"], held_on=days)


def _get_current_flights_table(
    warehouse: Warehouse, data: InputData, period_format: str
) -> PartitionedTable:
    table = PartitionedTable(warehouse, CURRENT_FLIGHTS, "flight_date", period_format)
    if not table.exists():
        table.create(
            add_merge_metadata(read_table(warehouse.spark, data, "flights_raw"))
        )
    return table


def upsert_flight_updates(
    spark: SparkSession,
    data: InputData,
    *,
    warehouse_dir: str | None = None,
    period_format: str = MONTHLY,
) -> DataFrame:
    """Merge updates into the current flights table (seeded from raw flights) and return it.

    ``change_kind`` marks each row as kept, updated or inserted. Only partitions containing the old
    or new version of a row are rewritten. Prefer daily partitions for very large tables.
    """
    table = _get_current_flights_table(
        Warehouse.open(spark, data, warehouse_dir), data, period_format
    )
    merge_updates(table, read_table(spark, data, "flight_updates"))
    return table.read().select(*FLIGHTS_RAW, "update_id", "change_kind")


def refresh_summary(summary: PartitionedTable, flights: PartitionedTable) -> None:
    """Recompute the summary from the merged flights for days changed since the last refresh."""
    if days := _changed_days(flights):
        summary.replace_days(days, delay_summary(flights.read_days(days)))
        _record_changed_days(flights, [])


def refresh_delay_summary(
    spark: SparkSession,
    data: InputData,
    *,
    warehouse_dir: str | None = None,
    period_format: str = MONTHLY,
) -> DataFrame:
    """Incrementally refresh the stored daily delay summary and return it.

    First merges any updates that ``upsert_flight_updates`` has not already applied, using the same
    logic. Updates can therefore be sent to either job, in any batches and in any order.
    """
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    flights = _get_current_flights_table(warehouse, data, period_format)
    summary = PartitionedTable(warehouse, DELAY_SUMMARY, "flight_date")
    if not summary.exists():
        summary.create(delay_summary(flights.read()))
    merge_updates(flights, read_table(spark, data, "flight_updates"))
    refresh_summary(summary, flights)
    return summary.read()
