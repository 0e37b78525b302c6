"""Shared streaming utilities: the file source, deduplication, and two exactly-once sinks.

Reports arrive days or weeks late and none may be dropped, so no stream has a watermark. State is
therefore kept in RocksDB, on the executors' disks and backed by the checkpoint, not on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolake.sources import files
from aerolake.sources.partitioned import PartitionedTable
from aerolake.sources.schemas import INPUT_TABLES, to_ddl
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import create_empty_df
from aerolake.sources.warehouse import Warehouse

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Renames are already atomic on a mounted file system. There, Spark's default checkpoint manager
# spawns several processes per checkpoint file, which makes commits a hundred times slower.
_POSIX_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a ``read`` callable for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    # By default, Spark ignores a file that is a week older than the newest one.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(input_dir)


def deduplicate_locally(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without state or a shuffle.

    Stateful operators shuffle every row to its key's state partition, so a heavily duplicated
    row would otherwise overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``key_columns`` (default: all columns). Only these are kept in state."""
    return deduplicate_locally(stream_df).dropDuplicates(
        list(key_columns or stream_df.columns)
    )


def start_upsert_stream(
    totals_df: DataFrame,
    table: PartitionedTable,
    key_columns: Sequence[str],
    interval: str | None,
    days_held: str | None = None,
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate into a table.

    The rows are totals rather than increments, so replaying a batch is idempotent.

    If rows can move between day partitions, ``days_held`` names an array-of-structs column listing
    every day a row has belonged to. The column is not stored; it avoids a full scan per batch.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if days_held is None:
            table.upsert(batch_df, key_columns)
            return
        batch_df = materialize(batch_df)
        days = batch_df.select(F.inline(days_held)).distinct().collect()
        table.upsert(batch_df.drop(days_held), key_columns, [day for (day,) in days])

    if not table.exists():
        columns = {name: dtype for name, dtype in totals_df.dtypes if name != days_held}
        table.create(create_empty_df(table.warehouse.spark, columns))
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(
        _start_query(writer, table.warehouse, table.name, interval), table.read
    )


def start_append_stream(
    stream_df: DataFrame, warehouse: Warehouse, table_name: str, interval: str | None
) -> LiveTable:
    """Append a stream to a Parquet table. The commit log hides files from uncommitted batches."""
    location = warehouse.path(table_name)
    writer = stream_df.writeStream.format("parquet").option("path", location)
    return LiveTable(
        _start_query(writer, warehouse, table_name, interval),
        lambda: warehouse.spark.read.schema(stream_df.schema).parquet(location),
    )


def _start_query(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query, triggered every ``interval`` or, if unset, with ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = warehouse.spark
    checkpoint_dir = files.qualify_path(
        spark, warehouse.path(f"checkpoints/{table_name}")
    )
    # Every state partition commits in every batch, so default to one partition per core.
    num_cores = str(spark.sparkContext.defaultParallelism)
    settings = _STATE_SETTINGS | {"spark.sql.shuffle.partitions": num_cores}
    if checkpoint_dir.startswith("file:"):
        settings |= _POSIX_CHECKPOINT_SETTINGS
    with _apply_default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings, which a query copies at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
