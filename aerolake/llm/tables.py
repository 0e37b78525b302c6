"""Schemas and reader for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from aerolake.sources import files
from aerolake.sources.schemas import to_ddl

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

# A file no larger than one Parquet row group may be read by a single task.
_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema; missing columns are null.

    A table stored as one small file is repartitioned so that its texts are processed in parallel.
    """
    path = files.join(corpus_dir, f"{name}.parquet")
    columns = CORPUS_TABLES[name]
    df = spark.read.schema(to_ddl(columns)).parquet(path)
    _, file_count, size_bytes = files.get_path_stats(spark, path)
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if file_count == 1 and size_bytes < _ROW_GROUP_BYTES and n_partitions > 1:
        return df.repartition(n_partitions, df.columns[0])
    return df
