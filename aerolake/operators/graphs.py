"""Helpers for graphs stored as edge lists with string columns ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
