"""Directed route graph and airport centrality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.flights import ROUTE, first_distance, has_route
from aerolake.operators.betweenness import betweenness
from aerolake.operators.execution import run_concurrently
from aerolake.operators.pagerank import pagerank
from aerolake.operators.reshape import explode_rows
from aerolake.plans.loading.cleaning import read_clean_flights
from aerolake.sources.scratch import materialize
from aerolake.sources.tables import InputData, read_table
from aerolake.sources.warehouse import Warehouse

AIRPORT_METRICS = "airport_graph_metrics"

# Equal path lengths, such as 1/2 and 1/3 + 1/6, must tie regardless of floating-point error.
_FRACTION_TOLERANCE = 1e-12


def _build_weighted_edges(flights: DataFrame) -> DataFrame:
    return (
        flights.filter(has_route()).groupBy(*ROUTE).count().toDF("src", "dst", "weight")
    )


def airport_metrics(flights: DataFrame) -> DataFrame:
    """Compute betweenness, PageRank and flight volumes for each airport in the cleaned flights.

    Betweenness uses a route's flight count as its edge length. See ``betweenness_by_frequency``
    for the inverse weighting.
    """
    edges = materialize(_build_weighted_edges(flights))
    endpoints = explode_rows(
        [
            {"node": F.col("dst"), "inbound": F.col("weight"), "outbound": 0},
            {"node": F.col("src"), "inbound": 0, "outbound": F.col("weight")},
        ]
    )
    volumes = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("inbound").alias("inbound"), F.sum("outbound").alias("outbound"))
    )
    routes = edges.withColumn("length", F.col("weight"))
    ranks, centrality = run_concurrently(
        flights.sparkSession,
        lambda metric_fn: metric_fn(routes),
        [pagerank, betweenness],
    )
    return (
        volumes.join(ranks, "node")
        .join(centrality, "node")
        .select(
            F.col("node").alias("airport_code"),
            F.bround("betweenness", 6).alias("betweenness_centrality"),
            F.bround("pagerank", 6).alias("pagerank"),
            F.col("inbound").alias("inbound_flight_volume"),
            F.col("outbound").alias("outbound_flight_volume"),
            (F.col("inbound") + F.col("outbound")).alias("total_node_degree"),
        )
        .orderBy(F.desc("pagerank"), "airport_code")
    )


def airport_graph_metrics(
    spark: SparkSession, data: InputData, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each airport's PageRank, betweenness and flight volumes to the warehouse."""
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    return warehouse.write(
        AIRPORT_METRICS, airport_metrics(read_clean_flights(spark, data))
    )


def betweenness_by_frequency(spark: SparkSession, data: InputData) -> DataFrame:
    """Find bottleneck airports by betweenness, using inverse flight count as the edge length."""
    edges = _build_weighted_edges(read_clean_flights(spark, data))
    centrality = betweenness(
        edges.withColumn("length", 1 / F.col("weight")), _FRACTION_TOLERANCE
    )
    return centrality.toDF("airport_code", "betweenness_centrality")


def route_network_edges(spark: SparkSession, data: InputData) -> DataFrame:
    """Return each directed route's flight count, mean delay, distance and endpoint coordinates."""
    coordinates = read_table(spark, data, "airports").select(
        "airport_code", "latitude", "longitude"
    )
    origins = coordinates.toDF("origin_airport", "origin_latitude", "origin_longitude")
    destinations = coordinates.toDF(
        "destination_airport", "dest_latitude", "dest_longitude"
    )
    routes = (
        read_clean_flights(spark, data)
        .filter(has_route())
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("flight_count"),
            F.avg("arr_delay_mins").alias("avg_delay"),
            first_distance().alias("distance"),
        )
    )
    return (
        routes.join(origins, "origin_airport", "left")
        .join(destinations, "destination_airport", "left")
        .select(*routes.columns, *origins.columns[1:], *destinations.columns[1:])
    )
