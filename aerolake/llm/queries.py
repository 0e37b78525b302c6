"""Reports that run each corpus operator over the full tables in a data folder.

They return digests instead of texts and token ids, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.bpe import BytePairCodec, encode_documents
from aerolake.llm.cotraining import classify_quality
from aerolake.llm.frames import split_words
from aerolake.llm.html_extraction import extract_main_text, fit_shape_model
from aerolake.llm.near_dedup import NearDedupConfig, find_near_duplicates
from aerolake.llm.packing import split_into_pieces, place_pieces
from aerolake.llm.quality_rules import apply_quality_rules
from aerolake.llm.secret_scan import BASE_KINDS, redact_secrets
from aerolake.llm.substring_dedup import remove_repeated_passages
from aerolake.llm.tables import read_corpus_table
from aerolake.llm.toxicity import fit_toxicity_model, score_toxicity


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are not trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, boilerplate line count and quality rule results."""
    results = apply_quality_rules(read_corpus_table(spark, folder, "documents"))
    stats_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id", *stats_cols, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def packed_pieces(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the position of each document piece in a 2,048-token training sequence."""
    pieces = split_into_pieces(
        read_corpus_table(spark, folder, "documents"), BytePairCodec(vocabulary)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicate 20-grams and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents")
    )
    return deduplicated.withColumn("kept", split_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages, fit_shape_model(pages))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, folder, "documents")
    train_labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    scored = score_toxicity(documents, fit_toxicity_model(documents, train_labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training without the held-out labels."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    scored = classify_quality(
        read_corpus_table(spark, folder, "documents"), train_labels
    )
    return scored.withColumn("held_out", is_held_out())


def token_round_trips(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, folder, "documents")
    return encode_documents(
        documents, BytePairCodec(vocabulary), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind and by verdict, and the detected spans."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return redact_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_secrets("kind", kind) for kind in BASE_KINDS],
        F.sha2(format_spans(filter_secrets("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(
        documents, NearDedupConfig(shingle_words=3, min_similarity=0.85)
    )
