"""Union and explode helpers for producing many report rows from a single scan."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that explodes each input row into the given rows.

    Each row must map the same column names to columns or literals.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def expand_for_rollup(partial_aggs: DataFrame, key: str) -> DataFrame:
    """Duplicate partial aggregates so they contribute to both their key and the grand total.

    Every row is emitted with ``is_overall`` true and a null key. Rows with a non-null key are also
    emitted under that key. Unlike ``rollup``, this produces the overall group even for empty
    input, using a row of nulls that aggregates ignore.
    """
    null_row = partial_aggs.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).alias(key)
    )
    overall_flags = F.when(F.col(key).isNull(), F.lit([True])).otherwise(
        F.lit([True, False])
    )
    return (
        partial_aggs.unionByName(null_row, allowMissingColumns=True)
        .withColumn("is_overall", F.explode(overall_flags))
        .withColumn(key, F.when(~F.col("is_overall"), F.col(key)))
    )
