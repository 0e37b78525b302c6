"""Test warehouse storage, the landing zone, file ingestion and star schema loading."""

import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake.plans.loading import deliveries
from aerolake.plans.loading.calendar import build_calendar
from aerolake.plans.loading.cleaning import (
    CLEANED_FLIGHTS,
    clean_flights,
    preprocess_flights,
)
from aerolake.plans.loading.deliveries import (
    EXCLUDED_LINES,
    reconcile_delivery_counts,
    ingest_delivery,
)
from aerolake.plans.loading.star_schema import (
    REJECTED_ROWS,
    STAR_TABLES,
    load_star_schema,
)
from aerolake.plans.loading.weather_dimension import (
    REJECTED_REPORTS,
    load_weather_dimension,
)
from aerolake.sources.schemas import FLIGHTS_RAW
from aerolake.sources.scratch import get_checkpoint_dir
from aerolake.sources.tables import find_missing_columns, read_table
from aerolake.sources.warehouse import NotStoredError, Warehouse
from tests.builders import EDGE_CASE_STRINGS, airport, flight, report, write_table
from tests.support import assert_same_rows, get_executed_plan

HEADER = ",".join(FLIGHTS_RAW)


def csv_line(flight_id="F1", **overrides):
    row = flight(flight_id) | overrides
    return ",".join(str(row[name]) for name in FLIGHTS_RAW)


def deliver(base_dir, file_name, *lines, line_end="\n"):
    path = base_dir / "delivery" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(base_dir / "delivery")


def test_default_warehouse_uses_checkpoint_dir_and_changes_with_input(spark, tables):
    data_dir = tables(flights_raw=[flight()])
    root = Warehouse.open(spark, data_dir).root
    assert root.startswith(get_checkpoint_dir(spark))
    assert Warehouse.open(spark, data_dir).root == root
    write_table(
        Path(data_dir) / "flights_raw.parquet", "flights_raw", [flight(), flight("F2")]
    )
    assert Warehouse.open(spark, data_dir).root != root


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/absolute"])
def test_write_rejects_paths_at_or_outside_warehouse_root(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.write(name, spark.range(1))


def test_read_raises_after_failed_write(spark, warehouse):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.write(
            "ratios", spark.range(9).select((1 / F.col("id")).alias("ratio"))
        )
    with pytest.raises(NotStoredError, match="ratios"):
        warehouse.read("ratios")


def test_read_note_returns_empty_dict_for_truncated_json(warehouse):
    warehouse.write_text("note.json", '{"half": ')
    assert warehouse.read_note("note") == {}


def test_csv_round_trip_preserves_arbitrary_strings(spark, warehouse):
    rng = random.Random(4)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "𝔛",
        "\ufeff",
        "\x00",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)]
    texts += [*EDGE_CASE_STRINGS, "long, " * 50_000, None, None]
    rows = [*zip(texts, texts[1:]), ("first", "last")]
    stored = warehouse.write_csv(
        "texts", spark.createDataFrame(rows, "first string, last string")
    )
    assert_same_rows(stored, rows)


def test_csv_input_accepts_any_column_order(spark, tmp_path):
    (tmp_path / "flights_raw.csv").write_text(
        "tail_number,air_time_mins,flight_date,delay_reason,arr_delay_mins,remark\r\n"
        'T1,45.0,2024-07-01 00:00:00,"late, ""again""",soon,ignored\r\n'
    )
    (tmp_path / "aircraft.csv").write_text("tail_number,year_built\nT1,2020\nT1,1990\n")
    (tmp_path / "weather_hourly.csv").write_text("airport_code,utc_timestamp\n")
    (row,) = preprocess_flights(spark, str(tmp_path)).collect()
    assert (row.air_time_mins, row.arr_delay_mins, row.aircraft_age) == (45, 0, 4)
    assert (row.flight_id, row.delay_reason) == (None, 'late, "again"')
    assert "flight_id" in find_missing_columns(spark, str(tmp_path), "flights_raw")


def test_missing_delay_column_defaults_to_zero(spark, tables, warehouse):
    data_dir = tables(flights_raw=[flight(nas_delay_mins=9)])
    flights = read_table(spark, data_dir, "flights_raw").drop("nas_delay_mins")
    assert clean_flights(flights).first().nas_delay_mins == 0

    path = Path(data_dir) / "flights_raw.parquet"
    pq.write_table(pq.read_table(path).drop_columns("nas_delay_mins"), path)
    preprocess_flights(spark, data_dir, warehouse_dir=warehouse.root)
    (stored,) = warehouse.read(CLEANED_FLIGHTS).collect()
    assert (stored.nas_delay_mins, stored.aircraft_age, stored.wind_speed) == (
        0,
        9,
        8.0,
    )


def test_malformed_lines_are_quarantined_and_counts_reconcile(warehouse, tmp_path):
    # Synthetic, deliberately malformed lines, mapped to their expected rejection reasons.
    malformed = {
        csv_line(delay_reason='"unclosed'): "bad_quoting",
        csv_line(delay_reason='mis"placed'): "bad_quoting",
        csv_line(delay_reason=' "late"'): "bad_quoting",
        csv_line(delay_reason='"early" '): "bad_quoting",
        csv_line() + ",extra": "field_count",
        csv_line()[:40]: "field_count",
        csv_line().replace(",", ";"): "field_count",
        " ": "field_count",
    }
    valid = [csv_line("A"), csv_line("A"), "," * 26]
    delivery_dir = deliver(
        tmp_path, "a b+c%41.csv", HEADER, *malformed, "", HEADER, *valid
    )
    flights = ingest_delivery(warehouse, delivery_dir)

    assert_same_rows(flights.select("flight_id"), [("A",), ("A",), (None,)])
    rejected = warehouse.read(EXCLUDED_LINES).filter("is_rejected")
    assert_same_rows(rejected.select("line_text", "reason"), malformed.items())
    assert_same_rows(
        reconcile_delivery_counts(warehouse), [("a b+c%41.csv", 14, 3, 8, 3)]
    )


def test_ingestion_casts_values_and_preserves_strings(warehouse, tmp_path):
    texts = [text for text in EDGE_CASE_STRINGS if "\n" not in text] + ['x"y,' * 30_000]
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    lines = [csv_line(field, delay_reason=field) for field in quoted]
    # Synthetic values that deliberately fail to parse.
    invalid = {
        "flight_date": "2024-02-30",
        "crs_arr_time": "soon",
        "distance_miles": "1.5",
    }
    lines.append(csv_line(" bare\\", delay_reason='""', taxi_in_mins='"+4"', **invalid))
    delivery_dir = deliver(
        tmp_path, "file_name=x%3Ay.csv/part-0", *lines, line_end="\r\n"
    )

    flights = {
        row.flight_id: row for row in ingest_delivery(warehouse, delivery_dir).collect()
    }
    record = flights.pop(" bare\\")
    assert {key: row.delay_reason for key, row in flights.items()} == dict(
        zip(texts, texts)
    )
    assert [record[name] for name in (*invalid, "delay_reason")] == [None] * 4
    assert (record.file_name, record.taxi_in_mins, record.turnaround_buffer_mins) == (
        "x:y.csv",
        4,
        45,
    )
    assert record.crs_dep_time == datetime(2024, 7, 1, 15, 20)


def test_reingesting_file_overwrites_only_its_rows(warehouse, tmp_path):
    deliver(tmp_path / "monday", "001", HEADER, csv_line("A"))
    ingest_delivery(
        warehouse, deliver(tmp_path / "monday", "002", HEADER, csv_line("B"), "cut")
    )
    corrected_dir = deliver(
        tmp_path / "tuesday", "002", HEADER, csv_line("B"), csv_line("C")
    )
    flights = ingest_delivery(warehouse, corrected_dir).select("file_name", "flight_id")
    assert_same_rows(flights, [("001", "A"), ("002", "B"), ("002", "C")])
    assert_same_rows(
        reconcile_delivery_counts(warehouse), [("001", 2, 1, 0, 1), ("002", 3, 2, 0, 1)]
    )


def test_reingesting_file_overwrites_even_without_valid_rows(warehouse, tmp_path):
    deliver(tmp_path / "monday", "repaired", csv_line("A"), "cut")
    deliver(tmp_path / "monday", "emptied", csv_line("E"))
    ingest_delivery(
        warehouse, deliver(tmp_path / "monday", "broken", csv_line("B"), csv_line("C"))
    )
    deliver(tmp_path / "tuesday", "repaired", csv_line("A"), csv_line("D"))
    delivery_dir = deliver(tmp_path / "tuesday", "broken", "cut", "cut")
    Path(delivery_dir, "emptied").touch()
    assert_same_rows(
        ingest_delivery(warehouse, delivery_dir).select("flight_id"), [("A",), ("D",)]
    )
    assert_same_rows(
        reconcile_delivery_counts(warehouse),
        [("repaired", 2, 2, 0, 0), ("broken", 2, 0, 2, 0), ("emptied", 0, 0, 0, 0)],
    )


def test_reconciliation_reports_skipped_files_and_dropped_lines(
    warehouse, tmp_path, monkeypatch
):
    parse = deliveries.parse_flight_lines
    monkeypatch.setattr(
        deliveries, "parse_flight_lines", lambda lines: parse(lines).limit(1)
    )
    deliver(tmp_path, "_c.csv", csv_line("C"))
    ingest_delivery(warehouse, deliver(tmp_path, "a.csv", csv_line("A"), csv_line("B")))
    assert_same_rows(
        reconcile_delivery_counts(warehouse),
        [("a.csv", 2, 1, 0, 0), ("_c.csv", None, 0, 0, 0)],
    )


def test_weather_dimension_deduplicates_by_max_wind_and_records_rejects(
    spark, warehouse, tables
):
    reports = [
        report(wind_speed=float("nan")),
        *[report(wind_speed=5.004, temperature=999.995, visibility=-0.125)] * 2,
        report(wind_speed=5.001, precipitation=9.0),
        report("soon"),
        report("soon", airport_code="ZZZ"),
        report(airport_code="aaa"),
    ]
    data_dir = tables(weather_hourly=reports, airports=[airport("AAA")])
    for _ in range(2):
        loaded = load_weather_dimension(spark, data_dir, warehouse_dir=warehouse.root)
    measures = loaded.selectExpr(
        "temperature", "string(wind_speed)", "string(visibility)"
    )
    assert_same_rows(measures, [(None, "5.00", "-0.13")])
    assert_same_rows(
        warehouse.read(REJECTED_REPORTS).groupBy("reason").sum("copies"),
        [("duplicate_key", 3), ("missing_value", 2), ("unknown_airport", 1)],
    )


def test_star_schema_types_constraints_and_partition_pruning(
    spark, warehouse, tables, odd_dir
):
    options = {"warehouse_dir": warehouse.root, "database": "ops"}
    load_star_schema(spark, tables(flights_raw=[flight("EARLIER")]), **options)
    load_star_schema(spark, odd_dir, **options)

    for table in STAR_TABLES:
        stored = spark.table(f"ops.{table.name}").drop("flight_month")
        assert stored.dtypes == list(table.columns.items())
    facts = spark.table("ops.fact_flights")
    ids = [row.flight_id for row in facts.collect()]
    assert len(ids) == len(set(ids)) and "HOT" in ids and "EARLIER" not in ids
    capacities = dict(
        spark.table("ops.dim_aircraft").select("tail_number", "capacity").collect()
    )
    assert capacities == {"T1": 180, "T2": None, "T3": 75, "": None, "IDLE": None}
    rejected = warehouse.read(REJECTED_ROWS).filter(
        F.col("record").contains('"flight_id":"HOT"')
    )
    assert_same_rows(rejected.drop("record"), [("fact_flights", "duplicate_key", 299)])
    assert "= 2024-12)]" in get_executed_plan(facts.filter("flight_month = '2024-12'"))

    assert spark.table("ops.dim_calendar").isEmpty()
    build_calendar(spark, odd_dir, **options)
    holidays = [
        row[0] for row in spark.table("ops.dim_calendar").filter("is_holiday").collect()
    ]
    assert len(holidays) == 11 and date(2024, 11, 28) in holidays
