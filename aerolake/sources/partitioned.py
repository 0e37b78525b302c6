"""A Parquet table, partitioned by period, that supports upserts without a full reload."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolake.functions.dates import MONTHLY, is_in_dates, partition_period
from aerolake.functions.numbers import flag
from aerolake.operators.joins import join_lookup, materialize_and_check_size
from aerolake.sources import files
from aerolake.sources.scratch import materialize
from aerolake.sources.warehouse import NotStoredError, Warehouse

PERIOD, _SLOT = "period", "slot"


@dataclass(frozen=True)
class PartitionedTable:
    """A warehouse table with one partition per period of its ``dated_by`` column.

    Each partition has two slots, and a manifest records the active one. A write rewrites each
    affected partition once, into its inactive slot, then commits atomically by publishing a new
    manifest. A failure at any point therefore neither loses nor duplicates rows. Only one writer
    at a time is supported. Always read through ``read``, since inactive slots retain stale files.
    """

    warehouse: Warehouse
    name: str
    dated_by: str
    period_format: str = MONTHLY

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return bool(self._manifests())

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any existing data."""
        for version in (0, 1):
            self.warehouse.write_note(self._manifest_name(version), {})
        self._overwrite(
            df.withColumns({PERIOD: self._period(), _SLOT: F.lit(0)}), "static"
        )
        entries = files.list_dir(self.warehouse.spark, self.warehouse.path(self.name))
        periods = [
            entry.partition("=")[2]
            for entry in entries
            if entry.startswith(f"{PERIOD}=")
        ]
        metadata = {
            "period_format": self.period_format,
            "schema": df.schema.jsonValue(),
        }
        self._publish(metadata | {"version": 0, "slots": dict.fromkeys(periods, 0)})

    def read(self) -> DataFrame:
        """Read the current snapshot without writing to storage.

        The snapshot remains valid through the next write, but not the one after it.
        """
        return self._stored().drop(PERIOD)

    def read_days(self, dates: Sequence[date | None]) -> DataFrame:
        """Read the rows for the given dates, scanning only their partitions."""
        df = self._stored(self._periods_of_days(dates))
        return df.filter(is_in_dates(F.col(self.dated_by), dates)).drop(PERIOD)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        held_on: Sequence[date | None] | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match on ``key_cols`` (null-safe).

        If the dates of the matching rows are known, pass them as ``held_on`` to avoid a table scan.
        """
        df, can_broadcast = materialize_and_check_size(
            df.withColumn(PERIOD, self._period())
        )
        keys = df.select(*[F.col(name).alias(f"_{name}") for name in key_cols])
        keys = F.broadcast(keys) if can_broadcast else keys
        join_condition = reduce(
            and_, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols]
        )

        incoming_periods = affected_periods = _collect_periods(df)
        if not incoming_periods:
            return
        if held_on is not None:
            affected_periods = incoming_periods | self._periods_of_days(held_on)
        elif self.dated_by not in key_cols:
            affected_periods = incoming_periods | _collect_periods(
                join_lookup(self._stored(), keys, join_condition, "left_semi")
            )
        unchanged_df = join_lookup(
            self._stored(affected_periods), keys, join_condition, "left_anti"
        )
        self._rewrite(unchanged_df, df, affected_periods, incoming_periods)

    def replace_days(self, dates: Sequence[date | None], df: DataFrame) -> None:
        """Overwrite the given dates with ``df``, whose rows must all fall on those dates."""
        if not dates:
            return
        df = materialize(df.withColumn(PERIOD, self._period()))
        affected_periods = self._periods_of_days(dates)
        unchanged_df = self._stored(affected_periods).filter(
            ~is_in_dates(F.col(self.dated_by), dates)
        )
        self._rewrite(unchanged_df, df, affected_periods, _collect_periods(df))

    def _period(self) -> Column:
        return partition_period(self.dated_by, self.period_format)

    def _periods_of_days(self, dates: Sequence[date | None]) -> set[str]:
        arrow_table = pa.table({self.dated_by: pa.array(dates, pa.date32())})
        dates_df = self.warehouse.spark.createDataFrame(arrow_table)
        return {period for (period,) in dates_df.select(self._period()).collect()}

    def _manifest_name(self, version: int) -> str:
        # Alternate between two files so that a partial write leaves the previous manifest active.
        return f"{self.name}_manifest_{version % 2}"

    def _manifests(self) -> list[dict]:
        manifests = (
            self.warehouse.read_note(self._manifest_name(version)) for version in (0, 1)
        )
        return [manifest for manifest in manifests if manifest]

    def _manifest(self) -> dict:
        manifest = max(self._manifests(), key=itemgetter("version"), default=None)
        if not manifest:
            raise NotStoredError(
                f"Table {self.name!r} was not created in {self.warehouse.root}."
            )
        if manifest["period_format"] != self.period_format:
            raise ValueError(
                f"Table {self.name!r} is partitioned by {manifest['period_format']}."
            )
        return manifest

    def _publish(self, manifest: dict) -> None:
        self.warehouse.write_note(self._manifest_name(manifest["version"]), manifest)

    def _stored(self, periods: set[str] | None = None) -> DataFrame:
        manifest = self._manifest()
        root = self.warehouse.path(self.name)
        partition_paths = [
            files.join(root, f"{PERIOD}={period}", f"{_SLOT}={slot}")
            for period, slot in manifest["slots"].items()
            if periods is None or period in periods
        ]
        schema = (
            StructType.fromJson(manifest["schema"])
            .add(PERIOD, "string")
            .add(_SLOT, "integer")
        )
        reader = self.warehouse.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*partition_paths).drop(_SLOT)

    def _rewrite(
        self,
        unchanged_df: DataFrame,
        incoming_df: DataFrame,
        affected_periods: set[str],
        incoming_periods: set[str],
    ) -> None:
        """Rewrite the affected partitions. ``incoming_periods`` are known to be non-empty."""
        manifest, non_empty_periods = self._manifest(), incoming_periods
        if delete_only_periods := affected_periods - incoming_periods:
            non_empty_periods = incoming_periods | _collect_periods(
                unchanged_df.filter(F.col(PERIOD).isin(delete_only_periods))
            )
        target_slots = {
            period: 1 - manifest["slots"].get(period, 1) for period in non_empty_periods
        }
        slot_col = flag(
            F.col(PERIOD).isin(
                [period for period in target_slots if target_slots[period]]
            )
        )
        self._overwrite(
            unchanged_df.unionByName(incoming_df).withColumn(_SLOT, slot_col), "dynamic"
        )
        unchanged_slots = {
            period: slot
            for period, slot in manifest["slots"].items()
            if period not in affected_periods
        }
        self._publish(
            manifest
            | {
                "version": manifest["version"] + 1,
                "slots": unchanged_slots | target_slots,
            }
        )

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        sorted_df = df.hint("rebalance", PERIOD).sortWithinPartitions(
            PERIOD, _SLOT, self.dated_by
        )
        sorted_df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.warehouse.path(self.name),
            mode="overwrite",
            partitionBy=[PERIOD, _SLOT],
        )


def _collect_periods(df: DataFrame) -> set[str]:
    return {row[PERIOD] for row in df.select(PERIOD).distinct().collect()}
