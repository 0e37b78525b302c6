"""Test reports against hand-computed results, and check their SQL views and query plans."""

import csv

import pytest

from aerolake.functions.parsing import parse_time
from aerolake.plans.reports import analyses, kpis, views
from tests.builders import MALFORMED_TIMESTAMPS, airport, flight, report
from tests.support import assert_same_rows, get_executed_plan

AIRLINES = [{"airline_code": "X1", "airline_name": "One"}]


def test_jobs_accept_dataframe_or_directory_input(spark, odd_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights_raw.parquet")
    typed_inputs = {
        "flights_raw": flights.withColumn("crs_dep_time", parse_time("crs_dep_time")),
        "weather_hourly": spark.read.parquet(f"{odd_dir}/weather_hourly.parquet").drop(
            "snowfall"
        ),
    }
    expected = analyses.weather_analysis(spark, odd_dir)
    assert_same_rows(analyses.weather_analysis(spark, typed_inputs), expected)

    december_inputs = {"flights_raw": flights.filter("month(flight_date) = 12")}
    (row,) = kpis.kpi_monthly_delay_trend(spark, december_inputs).collect()
    assert row.year_month == "2024-12"


def test_top_n_breaks_ties_by_ascending_code_point(spark, tables):
    codes = ["𝔛", "a", "ｚ", "B"]
    data_dir = tables(
        flights_raw=[flight(origin_airport=code) for code in codes],
        airports=[airport(code) for code in codes],
    )
    busiest = kpis.kpi_busiest_airports(spark, data_dir, count=3).collect()
    assert [row.airport_code for row in busiest] == ["B", "a", "ｚ"]


def test_weather_analysis_counts_pairs_without_join_explosion(spark, tables):
    data_dir = tables(
        flights_raw=[flight(arr_delay_mins=20)] * 100_000,
        weather_hourly=[report()] * 100_000,
    )
    result = analyses.weather_analysis(spark, data_dir)
    assert_same_rows(result, [("Overcast", 10**10, 100.0, 20.0, 0)])


@pytest.mark.parametrize(
    "job, name",
    [
        (views.view_airline_performance, "vw_airline_performance"),
        (views.view_airport_metrics, "vw_airport_metrics"),
        (views.view_delay_summary, "vw_delay_summary"),
    ],
)
def test_rerun_replaces_existing_sql_view(spark, empty_dir, odd_dir, job, name):
    job(spark, empty_dir)
    expected = job(spark, odd_dir).collect()
    assert expected
    assert_same_rows(spark.sql(f"SELECT * FROM {name}"), expected)


def test_report_prunes_columns_and_pushes_down_filters(spark, odd_dir):
    plan = get_executed_plan(kpis.kpi_airline_on_time(spark, odd_dir))
    assert "struct<airline_code:string,arr_delay_mins:int,cancelled_flag:int>" in plan
    assert "EqualTo(cancelled_flag,0)" in plan


@pytest.mark.parametrize(
    "job",
    [
        kpis.kpi_busiest_airports,
        kpis.kpi_longest_routes,
        kpis.kpi_route_seat_miles,
    ],
)
def test_top_n_avoids_global_sort(spark, odd_dir, job):
    plan = get_executed_plan(job(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_peak_hours_aggregates_across_days_and_groups_malformed_times_as_null(
    spark, tables
):
    flights = [
        flight(at="2024-07-01 09:00:00", taxi_out_mins=10, dep_delay_mins=15),
        flight(at="2024-07-01 09:59:59", taxi_out_mins=None),
        flight(at="2024-12-24 09:30:00", taxi_out_mins=15),
        *[flight(crs_dep_time=text, taxi_out_mins=7) for text in MALFORMED_TIMESTAMPS],
    ]
    assert_same_rows(
        kpis.kpi_peak_hours(spark, tables(flights_raw=flights)),
        [("09", 3, 12.5, 33.33), (None, len(MALFORMED_TIMESTAMPS), 7.0, 0.0)],
    )
