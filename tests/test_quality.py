"""Test data quality checks and the error bounds of approximate profiles."""

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow.parquet as pq
import pytest
from aerolake.plans.loading.mart import MART_TEST_RESULTS, build_flights_mart
from aerolake.plans.quality.audits import foreign_key_orphans
from aerolake.plans.quality.profiles import (
    approx_distinct_tails,
    approx_flight_profile,
    approx_route_delay_quartiles,
)
from aerolake.plans.quality.profiles_sql import (
    EXACT_DISTINCT_TAILS_SQL,
    SORTED_ROUTE_DELAYS_SQL,
)
from tests.builders import flight, report
from tests.support import assert_same_rows, get_executed_plan, query_duckdb


def assert_quartiles_within(quartiles, sorted_values, rank_error):
    tolerance = rank_error * len(sorted_values) + 1
    assert list(quartiles) == sorted(quartiles)
    for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        low = bisect_left(sorted_values, estimate) + 1
        high = bisect_right(sorted_values, estimate)
        assert (
            low <= high
            and low - tolerance <= quantile * len(sorted_values) <= high + tolerance
        )


def test_mart_reports_duplicates_from_weather_join_fanout(
    spark, warehouse, tables, caplog
):
    reports = [report(), report("2024-07-01 15:40:00")]
    data_dir = tables(flights_raw=[flight()], weather_hourly=reports)
    assert (
        build_flights_mart(spark, data_dir, warehouse_dir=warehouse.root).count() == 2
    )
    assert caplog.messages == [
        "Test unique of fact_flights.flight_id fails for 2 rows."
    ]
    assert warehouse.read(MART_TEST_RESULTS).count() == 5
    assert (spark.table("stg_flights").count(), spark.table("stg_weather").count()) == (
        1,
        2,
    )


def test_flight_profile_is_within_error_bounds(spark, any_dir):
    flights = pq.read_table(f"{any_dir}/flights_raw.parquet")
    profile = approx_flight_profile(spark, any_dir).collect()
    assert len(profile) == 15
    for (
        column,
        count,
        null_count,
        mean,
        stddev,
        min_value,
        *quartiles,
        max_value,
    ) in profile:
        values = sorted(flights[column].drop_null().to_pylist())
        assert (count, null_count) == (len(values), flights[column].null_count)
        if values:
            exact = (np.mean(values), np.std(values, ddof=1), values[0], values[-1])
            assert (mean, stddev, min_value, max_value) == pytest.approx(exact)
            assert_quartiles_within(quartiles, values, 0.001)
        else:
            assert {mean, stddev, min_value, *quartiles, max_value} == {None}


def test_route_quartiles_are_within_error_bounds(spark, any_dir):
    exact = query_duckdb(SORTED_ROUTE_DELAYS_SQL, any_dir)
    estimates = approx_route_delay_quartiles(spark, any_dir).collect()
    for actual, (*route, delays) in zip(sorted(estimates), sorted(exact), strict=True):
        assert (*actual[:4], actual.max_delay) == (
            *route,
            len(delays),
            delays[0],
            delays[-1],
        )
        assert_quartiles_within(actual[4:7], delays, 0.01)


def test_distinct_tails_are_within_error_bounds(spark, any_dir):
    exact = query_duckdb(EXACT_DISTINCT_TAILS_SQL, any_dir)
    estimates = approx_distinct_tails(spark, any_dir).collect()
    for actual, expected in zip(sorted(estimates), sorted(exact), strict=True):
        assert actual[:3] == expected[:3] and actual.distinct_tails >= 1
        assert actual.distinct_tails == pytest.approx(expected[3], rel=0.05, abs=3)


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark, tables):
    flights = [flight(tail_number=f"T{number}") for number in range(30_000)]
    (estimate,) = {
        row.distinct_tails
        for rows in (flights, flights[::-1] + flights)
        for row in approx_distinct_tails(spark, tables(flights_raw=rows)).collect()
    }
    assert estimate == pytest.approx(30_000, rel=0.05)


def test_foreign_key_orphans_aggregates_before_join(spark, tables):
    flights = [flight(f"F{n}", airline_code="??") for n in range(50)]
    orphans = foreign_key_orphans(spark, tables(flights_raw=flights))
    # Plans are printed root first, so later operators appear earlier in the text.
    plan = get_executed_plan(orphans)
    assert plan.index("Join") < plan.index("partial_count")
    airline_orphans = orphans.filter("source_column = 'airline_code'")
    assert_same_rows(airline_orphans, [("flights_raw", "airline_code", "??", 50)])
