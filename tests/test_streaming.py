"""Test streaming jobs with late, duplicate and out-of-order rows, and across restarts."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from aerolake.sources.partitioned import PartitionedTable
from aerolake.streaming import jobs
from aerolake.streaming.runtime import read_stream
from tests.builders import NAN, flight, report, update, write_table
from tests.support import assert_same_rows


class StreamSourceDir:
    """Source directory for a file stream.

    Each file is one micro-batch, with a modification time 30 days before the previous file's.
    """

    def __init__(self, spark, base_dir: Path, table: str):
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), table, files_per_batch=1)

    def deliver(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        write_table(path, self.table, list(rows))
        mtime = (datetime.now() - timedelta(days=30 * file_index)).timestamp()
        os.utime(path, (mtime, mtime))


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamSourceDir(spark, tmp_path, table)


def test_daily_counts_recover_from_failure_between_write_and_commit(
    inbox, warehouse, monkeypatch
):
    flights = inbox("flights_raw")
    assert jobs.track_airport_days(flights.stream, warehouse).drain().collect() == []

    original_upsert = PartitionedTable.upsert

    def upsert_then_fail(table, rows, key):
        original_upsert(table, rows, key)
        raise OSError("power cut")

    flights.deliver(
        flight(arr_delay_mins=45), flight(at="2024-12-01 09:00:00", arr_delay_mins=15)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "upsert", upsert_then_fail)
        jobs.track_airport_days(flights.stream, warehouse).drain()

    invalid = [
        flight(air_time_mins=-1),
        flight(origin_airport=None),
        flight(flight_date=None),
    ]
    flights.deliver(*[flight(arr_delay_mins=None)] * 15, *invalid)
    assert_same_rows(
        jobs.track_airport_days(flights.stream, warehouse).drain(),
        [
            ("AAA", date(2024, 7, 1), 16, 1, 1, 45 / 16, 6.2, "NORMAL"),
            ("AAA", date(2024, 12, 1), 1, 1, 0, 15.0, 100.0, "HIGH SURGE ALERT"),
        ],
    )


def test_hourly_traffic_deduplicates_flights_per_hour(spark, inbox, warehouse):
    original_conf = spark.conf.getAll
    flights = inbox("flights_raw")
    flights.deliver(
        flight("A"), flight("A"), flight(None), flight("B", crs_dep_time="soon")
    )
    jobs.track_hourly_traffic(flights.stream, warehouse).drain()
    flights.deliver(
        flight("A", "2024-07-01 15:59:59"),
        flight("A", "2024-03-10 02:30:00"),
        flight("C", cancelled_flag=1),
    )
    assert_same_rows(
        jobs.track_hourly_traffic(flights.stream, warehouse).drain(),
        [("AAA", datetime(2024, 7, 1, 15), 2), ("AAA", datetime(2024, 3, 10, 2), 1)],
    )
    assert spark.conf.getAll == original_conf


def test_flight_state_keeps_latest_version_across_month_partitions(inbox, warehouse):
    updates = inbox("flight_updates")
    updates.deliver(
        update(1, 5, "A", arr_delay_mins=15), update(7, 1, "B"), update(8, 9, None)
    )
    jobs.track_flight_state(updates.stream, warehouse).drain()
    updates.deliver(
        update(1, 5, "A", arr_delay_mins=15),
        update(2, 4, "A", cancelled_flag=1),
        update(9, 1, "B", flight_date=None, tail_number=None, cancelled_flag=1),
    )
    assert_same_rows(
        jobs.track_flight_state(updates.stream, warehouse).drain(),
        [
            (
                "A",
                1,
                datetime(2024, 8, 5),
                date(2024, 7, 1),
                "AAA",
                "T1",
                15,
                "delayed",
                2,
            ),
            ("B", 9, datetime(2024, 8, 1), None, "AAA", None, 0, "cancelled", 2),
        ],
    )


def test_flight_state_reads_only_affected_partitions(inbox, warehouse):
    updates = inbox("flight_updates")
    january = date(2024, 1, 5)
    march = date(2024, 3, 5)
    updates.deliver(
        update(1, 1, "A", flight_date=january),
        update(2, 1, "B", flight_date=None),
        update(3, 1, "C"),
    )
    jobs.track_flight_state(updates.stream, warehouse).drain()
    (january_file,) = Path(warehouse.path(jobs.FLIGHT_STATE)).glob(
        "period=2024-01/*/*.parquet"
    )
    original_bytes = january_file.read_bytes()
    # Deliberately corrupt the file so that any read of this partition fails.
    january_file.write_bytes(bytes(len(original_bytes)))

    updates.deliver(
        update(4, 2, "B", flight_date=march), update(5, 2, "C", flight_date=march)
    )
    states = jobs.track_flight_state(updates.stream, warehouse).drain()
    january_file.write_bytes(original_bytes)
    assert_same_rows(
        states.select("flight_id", "flight_date"),
        [("A", january), ("B", march), ("C", march)],
    )


def test_weather_alert_is_emitted_once_regardless_of_arrival_order(inbox, warehouse):
    flights = inbox("flights_raw")
    weather = inbox("weather_hourly")
    summer = flight("SUMMER"), report("2024-07-01 15:59:00", wind_speed=22.1)
    winter = flight("WINTER", "2024-01-01 08:00:00"), report(
        "2024-01-01 08:00:00", visibility=2.4
    )
    no_alert = [
        report(wind_speed=NAN),
        report(wind_speed=22.0),
        report(weather_condition="fog"),
    ]

    flights.deliver(summer[0], flight(None))
    weather.deliver(
        winter[1], report("2024-07-01 16:00:00", wind_speed=50.0), *no_alert
    )
    assert (
        jobs.alert_on_bad_weather(flights.stream, weather.stream, warehouse)
        .drain()
        .isEmpty()
    )
    for _ in range(2):
        flights.deliver(summer[0], winter[0], winter[0])
        weather.deliver(summer[1], winter[1] | {"weather_condition": "Fog"})
    assert_same_rows(
        jobs.alert_on_bad_weather(flights.stream, weather.stream, warehouse).drain(),
        [
            (
                "SUMMER",
                "AAA",
                datetime(2024, 7, 1, 15, 20),
                datetime(2024, 7, 1, 15, 59),
            ),
            ("WINTER", "AAA", datetime(2024, 1, 1, 8), datetime(2024, 1, 1, 8)),
        ],
    )
