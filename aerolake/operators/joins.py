"""Size-aware, skew-tolerant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aerolake.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.aerolake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

# Approximate size of a row in a broadcast hash table, excluding variable-length data.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 48, 12

_SHUFFLE_PARTITIONS_UPPER_BOUND = 1 << 24


def fits_broadcast(df: DataFrame, default_limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Check if a materialized DataFrame fits the session's broadcast limit, or the default if unset."""
    row = F.struct(*df.columns)
    size_bytes = (
        df.agg(F.sum(_BYTES_PER_ROW + _estimate_bytes(row, df.schema))).first()[0] or 0
    )
    return size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(default_limit))
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(0),
        )
    fixed_bytes = F.lit(_BYTES_PER_FIELD).cast("long")
    if isinstance(dtype, ArrayType):
        total = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
        )
        return F.coalesce(total, fixed_bytes)
    if isinstance(dtype, (StringType, BinaryType)):
        return fixed_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return fixed_bytes


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    materialized_df = materialize(df)
    return materialized_df, fits_broadcast(materialized_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size is within the limit.

    Intended for flight aggregates. The planner estimates these to be as large as their input and
    would shuffle all flights before runtime statistics are available. Above the limit, the join
    falls back to a regular shuffle join.
    """
    materialized_df, is_small = materialize_and_check_size(df)
    return F.broadcast(materialized_df) if is_small else materialized_df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
) -> DataFrame:
    """Join to a lookup table in a way that lets adaptive query execution split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A table just
    grouped by the join key needs no new shuffle, which would pin each key to one task. The
    ``coalesce`` moves no data but hides that partitioning from the planner.
    """
    join_keys = on if isinstance(on, (str, Column)) else list(on)
    return df.join(lookup_df.coalesce(_SHUFFLE_PARTITIONS_UPPER_BOUND), join_keys, how)
