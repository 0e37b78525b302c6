"""Test upserts for out-of-order updates, idempotency, crash recovery and minimal rewrites."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aerolake.functions.dates import DAILY
from aerolake.plans.loading.corrections import (
    CURRENT_FLIGHTS,
    DELAY_SUMMARY,
    add_merge_metadata,
    merge_updates,
    refresh_delay_summary,
    upsert_flight_updates,
)
from aerolake.plans.loading.corrections_sql import (
    CORRECTED_DELAY_SUMMARY_SQL,
    CORRECTED_FLIGHTS_SQL,
)
from aerolake.sources.partitioned import PartitionedTable
from aerolake.sources.tables import read_table
from aerolake.sources.warehouse import NotStoredError
from tests.builders import flight, update
from tests.support import assert_matches_sql, assert_same_rows

FLIGHTS = [
    flight("JAN", "2024-01-05 10:00:00"),
    flight("FEB", "2024-02-05 10:00:00"),
    flight("MAR", "2024-03-05 10:00:00"),
    flight("MAR2", "2024-03-06 10:00:00"),
]
FEBRUARY_MOVES_TO_MARCH = update(
    1, 1, "FEB", at="2024-03-05 12:00:00", arr_delay_mins=20
)


def list_partition_files(warehouse, table, period):
    return set(Path(warehouse.path(table), f"period={period}").rglob("*.parquet"))


def test_merge_handles_out_of_order_and_replayed_batches(spark, warehouse, odd_dir):
    table = PartitionedTable(warehouse, "flights", "flight_date")
    table.create(add_merge_metadata(read_table(spark, odd_dir, "flights_raw")))
    updates_df = read_table(spark, odd_dir, "flight_updates")
    for issue_day in (2, 3, 1, 3):
        merge_updates(table, updates_df.filter(F.day("issued_at") == issue_day))
    assert_matches_sql(table.read().drop("issued_at"), CORRECTED_FLIGHTS_SQL, odd_dir)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (upsert_flight_updates, CURRENT_FLIGHTS, CORRECTED_FLIGHTS_SQL),
        (refresh_delay_summary, DELAY_SUMMARY, CORRECTED_DELAY_SUMMARY_SQL),
    ],
    ids=["flights", "summary"],
)
class TestStoredTables:
    def test_only_affected_partitions_are_rewritten(
        self, spark, warehouse, tables, job, table, sql
    ):
        updates = [FEBRUARY_MOVES_TO_MARCH]
        data_dir = tables(flights_raw=FLIGHTS, flight_updates=updates)
        assert_matches_sql(
            job(spark, data_dir, warehouse_dir=warehouse.root), sql, data_dir
        )
        january_files = list_partition_files(warehouse, table, "2024-01")

        updates += [
            update(2, 2, "FEB", at="2024-02-09 12:00:00"),
            update(3, 2, "MAR2", at="2024-03-06 10:00:00", cancelled_flag=1),
            update(4, 2, "NEW", flight_date=None),
        ]
        data_dir = tables(flights_raw=FLIGHTS, flight_updates=updates)
        assert_matches_sql(
            job(spark, data_dir, warehouse_dir=warehouse.root), sql, data_dir
        )
        assert (
            january_files
            and list_partition_files(warehouse, table, "2024-01") == january_files
        )

    def test_interrupted_overwrite_does_not_lose_data(
        self, spark, warehouse, tables, monkeypatch, job, table, sql
    ):
        original_overwrite = PartitionedTable._overwrite

        def interrupt_overwrite(target_table, df, overwrite_mode):
            if overwrite_mode == "static" or target_table.name != table:
                return original_overwrite(target_table, df, overwrite_mode)
            original_overwrite(
                target_table, df.filter(F.day("flight_date") == 5), overwrite_mode
            )
            raise KeyboardInterrupt

        original_rows = job(
            spark, tables(flights_raw=FLIGHTS), warehouse_dir=warehouse.root
        ).collect()
        data_dir = tables(flights_raw=FLIGHTS, flight_updates=[FEBRUARY_MOVES_TO_MARCH])
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(PartitionedTable, "_overwrite", interrupt_overwrite)
            job(spark, data_dir, warehouse_dir=warehouse.root)

        target_table = PartitionedTable(warehouse, table, "flight_date")
        files_after_failure = list_partition_files(warehouse, table, "2024-03")
        assert_same_rows(target_table.read().drop("issued_at"), original_rows)
        assert list_partition_files(warehouse, table, "2024-03") == files_after_failure
        assert_matches_sql(
            job(spark, data_dir, warehouse_dir=warehouse.root), sql, data_dir
        )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_summary_reflects_disjoint_batches_applied_by_either_job(
    spark, warehouse, tables, order
):
    batches = [
        [
            FEBRUARY_MOVES_TO_MARCH,
            update(5, 1, "MAR", at="2024-03-05 10:00:00", nas_delay_mins=9),
        ],
        [
            update(2, 2, "FEB", at="2024-04-01 12:00:00"),
            update(4, 2, "NEW", flight_date=None),
        ],
        [update(3, 3, "MAR2", at="2024-03-05 18:00:00", arr_delay_mins=50)],
    ]
    jobs = (refresh_delay_summary, upsert_flight_updates, refresh_delay_summary)
    for batch_index, job in zip(order, jobs):
        data_dir = tables(flights_raw=FLIGHTS, flight_updates=batches[batch_index])
        summary_df = job(spark, data_dir, warehouse_dir=warehouse.root)
    all_updates_dir = tables(flights_raw=FLIGHTS, flight_updates=sum(batches, []))
    assert_matches_sql(summary_df, CORRECTED_DELAY_SUMMARY_SQL, all_updates_dir)


def test_table_enforces_original_partition_granularity(spark, warehouse, tables):
    monthly_table = PartitionedTable(warehouse, CURRENT_FLIGHTS, "flight_date")
    with pytest.raises(NotStoredError):
        monthly_table.read()
    data_dir = tables(flights_raw=FLIGHTS, flight_updates=[FEBRUARY_MOVES_TO_MARCH])
    merged_df = upsert_flight_updates(
        spark, data_dir, warehouse_dir=warehouse.root, period_format=DAILY
    )
    assert_matches_sql(merged_df, CORRECTED_FLIGHTS_SQL, data_dir)
    assert list_partition_files(warehouse, CURRENT_FLIGHTS, "2024-03-06")
    with pytest.raises(ValueError, match=DAILY):
        monthly_table.read()
