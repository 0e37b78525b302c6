"""Test feature matrix assembly from separately tested parts, and historical feature leakage."""

from datetime import date

from aerolake.functions.dates import HOLIDAYS
from aerolake.plans.features.matrix import FLIGHT_FEATURES, build_flight_features
from aerolake.plans.features.matrix_sql import (
    TRAFFIC_AND_RATES_SQL,
    WEATHER_FEATURES_SQL,
)
from aerolake.plans.loading.cleaning import CLEANED_FLIGHTS
from aerolake.plans.loading.cleaning_sql import CLEANED_FLIGHTS_SQL
from aerolake.plans.network.graph import AIRPORT_METRICS
from tests.builders import flight
from tests.support import assert_matches_sql, connect_duckdb


def test_stored_matrix_contains_cleaned_flights_and_all_features(
    spark, warehouse, odd_dir
):
    result_df = build_flight_features(spark, odd_dir, warehouse_dir=warehouse.root)
    stored_df = warehouse.read(FLIGHT_FEATURES)
    assert (len(result_df.columns), len(stored_df.columns)) == (31, 58)
    assert warehouse.has(CLEANED_FLIGHTS)
    for sql in (CLEANED_FLIGHTS_SQL, TRAFFIC_AND_RATES_SQL, WEATHER_FEATURES_SQL):
        with connect_duckdb(odd_dir) as connection:
            assert_matches_sql(
                stored_df.select(connection.sql(sql).columns), sql, odd_dir
            )

    metrics_by_airport = {
        row.airport_code: (
            row.betweenness_centrality,
            row.pagerank,
            row.total_node_degree,
        )
        for row in warehouse.read(AIRPORT_METRICS).collect()
    }
    for row in stored_df.collect():
        origin_metrics = metrics_by_airport.get(row.origin_airport, (0.01, 0.05, 100))
        dest_metrics = metrics_by_airport.get(row.destination_airport, (0.01, 0.05))
        assert origin_metrics == (
            row.origin_betweenness_centrality,
            row.origin_pagerank,
            row.origin_node_degree,
        )
        assert dest_metrics[:2] == (row.dest_betweenness_centrality, row.dest_pagerank)
        assert (
            row.route_network_centrality_index
            == origin_metrics[1] * dest_metrics[1] * 1000
        )
        assert row.is_weekend == (row.day_of_week in (5, 6))
        assert row.is_holiday == (row.flight_date in HOLIDAYS)
        assert row.is_peak_afternoon_bank == (row.scheduled_dep_hour in range(15, 20))
        assert row.is_delayed_15m == (row.arr_delay_mins >= 15)
        traffic = row.origin_hourly_traffic
        assert row.congestion_weather_index == (
            traffic and traffic * row.is_bad_weather
        )


def test_reuses_stored_airport_metrics(spark, warehouse, tables):
    schema = ["airport_code", "betweenness_centrality", "pagerank", "total_node_degree"]
    warehouse.write(
        AIRPORT_METRICS, spark.createDataFrame([("AAA", 0.5, 0.25, 7)], schema)
    )
    data_dir = tables(flights_raw=[flight()])
    row = build_flight_features(spark, data_dir, warehouse_dir=warehouse.root).first()
    assert (row.origin_pagerank, row.dest_pagerank) == (0.25, 0.05)
