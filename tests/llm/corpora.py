"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zé".split()

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = """key lines kept count start end kind doc variant runs spans meeting component_id
    n_words n_removed secrets ids length offset serial score toxic label content lot a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words whose sequences are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from ``(doc_id, text[, source])`` tuples; omitted columns are null."""
    return make_df(
        spark,
        rows,
        "doc_id long, text string, source string, lang string, n_chars long",
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("own").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


LONG_TEXT = generate_text(900, 60_000)

# Nulls, empty and blank texts, a duplicate row, an id with two texts, a very long text and word.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, generate_text(905, 80)),
    (5, generate_text(905, 80)),
    (6, generate_text(906, 80)),
    (6, generate_text(907, 80)),
    (None, generate_text(908, 80)),
    (None, None),
    (-7, "naïve 東京 🙂 x y \x00"),
    (8, LONG_TEXT),
    (2**62, "lo" * 10_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
