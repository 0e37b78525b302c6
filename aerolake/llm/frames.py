"""Column and DataFrame helpers shared by the corpus operators. None uses a Python UDF."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.joins import fits_broadcast
from aerolake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text-processing tasks have less memory available for broadcast tables than flight report tasks.
_BROADCAST_LIMIT_BYTES = 32 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    """Replace nulls in a text column with the empty string, preserving the column name."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(*content_cols: Column | str) -> Column:
    """Build a non-null key whose content hash separates rows with a duplicate or null ``doc_id``."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(*content_cols).alias("content")
    )


def unused_column_name(df: DataFrame, suffix: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    return "_" * max(map(len, df.columns)) + suffix


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A DataFrame captures this setting at creation time.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return materialize(cleanup_enabled_df)


def materialize_for_join(
    df: DataFrame, default_limit: int = _BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a join input and broadcast it if small enough. Larger inputs are shuffled."""
    checkpoint = settle(df)
    return (
        F.broadcast(checkpoint)
        if fits_broadcast(checkpoint, default_limit)
        else checkpoint
    )


def with_annotations(
    documents: DataFrame,
    join_key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` to the documents and add or replace columns derived from them.

    ``build_columns`` receives the matching row as a struct, or null if there is no match.
    ``annotations`` must have at most one row per ``key``. Nesting it in a struct prevents column
    name collisions with ``documents``.
    """
    row_col = unused_column_name(documents, "note")
    key_col = unused_column_name(documents, "key")
    lookup = materialize_for_join(annotations).select(
        F.struct(*annotations.columns).alias(row_col)
    )
    # Precompute the join key so that text is only shuffled if the caller needs it.
    keyed = documents.withColumn(key_col, join_key)
    joined = keyed.join(lookup, F.col(key_col) == F.col(row_col)["key"], "left")
    return joined.withColumns(dict(build_columns(F.col(row_col)))).drop(
        row_col, key_col
    )


def sample_by_id(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Sample the rows of at most ``limit`` ids by hash, independently of partitioning."""
    id_hash = F.xxhash64(id_column)
    smallest_hashes = df.select(id_hash.alias("lot")).orderBy("lot").limit(limit)
    return df.filter(id_hash <= F.lit(smallest_hashes.agg(F.max("lot")).first()[0]))
