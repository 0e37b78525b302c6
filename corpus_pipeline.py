"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return exactly the columns of ``documents``, with ``n_chars`` recomputed; any other column is
dropped. Every stage processes full texts and returns empty output for empty input. Null and
duplicate handling is summarised on each stage and documented in full on its operator.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.bpe import BytePairCodec
from aerolake.llm.near_dedup import drop_near_duplicates
from aerolake.llm.packing import pack_documents
from aerolake.llm.quality_rules import apply_quality_rules
from aerolake.llm.secret_scan import redact_secrets
from aerolake.llm.substring_dedup import remove_repeated_passages
from aerolake.llm.tables import CORPUS_TABLES, read_corpus_table
from aerolake.sources import files
from aerolake.sources.scratch import get_checkpoint_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, and drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts are dropped. Duplicates and rows with other nulls get no special handling.
    """
    return _as_documents(apply_quality_rules(docs).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Duplicate rows are kept once. Rows with a null id or no words never match and are always kept.
    """
    return _as_documents(drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of twenty-word spans, and drop documents left with no words.

    Null and empty input texts are unchanged. Null ids are ordered last; duplicate rows are kept.
    """
    trimmed_df = remove_repeated_passages(docs)
    # The generator blocks filter pushdown, which would make Spark trim each text twice.
    trimmed_df = trimmed_df.withColumn("text", F.explode(F.array("text")))
    return _as_documents(
        trimmed_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a mask. All rows are kept, and null texts stay null."""
    return _as_documents(redact_secrets(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each chunk's token ids and sequence position.

    All rows are packed, including duplicates and rows with a null id; null text counts as empty.
    """
    return pack_documents(docs, BytePairCodec()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to ``output_dir/<stage name>``, which must not exist yet, and the
    next stage reads it back. ``output_dir`` defaults to a new directory in ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or files.join(
        get_checkpoint_dir(spark), f"corpus-{uuid4().hex}"
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        location = files.join(output_dir, name)
        result_df.write.parquet(location)
        docs = spark.read.schema(result_df.schema).parquet(location)
    return docs


def _as_documents(df: DataFrame) -> DataFrame:
    with_length_df = df.withColumn("n_chars", F.length("text").cast("long"))
    return with_length_df.select(*CORPUS_TABLES["documents"])
