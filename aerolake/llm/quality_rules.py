"""Quality rules based on cross-document line frequency, using only built-in DataFrame functions.

A line shared by many documents from one host is boilerplate, such as a menu, footer or cookie
notice. These lines are removed, and documents that consist mostly of them are rejected.

Only hashes are counted, in two aggregations with map-side combine, so neither a very large host
nor a very common line causes task skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.frames import (
    let,
    row_key,
    settle,
    unused_column_name,
    with_annotations,
)
from aerolake.llm.text_statistics import text_statistics
from aerolake.operators.joins import join_lookup


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents."""

    # A line is removed if its per-host document frequency exceeds the limit. Paragraphs are
    # legitimately quoted more often than short lines, so they have a separate limit.
    max_documents_per_line: int = 10
    max_documents_per_paragraph: int = 50
    paragraph_chars: int = 200
    # A document is flagged as depleted if it loses more than this percentage of its line characters.
    max_removed_percent: int = 50
    # Base rules, evaluated on the original text.
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules on rows of ``doc_id``, ``text`` and a host, and clean the text.

    Adds the five ``text_statistics`` counts for the original text; ``base_failed`` if it has too
    few words or too many repeated ones; the columns from ``remove_frequent_lines``; and ``kept`` if
    the row is neither failed nor depleted. A null or empty text fails the minimum word count. Other
    edge cases are handled as in ``remove_frequent_lines``.
    """
    stats_col = unused_column_name(documents, "counts")
    # The explode stops Spark from pushing down a later filter and computing the statistics twice.
    with_stats = documents.withColumn(
        stats_col, F.explode(F.array(text_statistics(F.col("text"))))
    )
    stats = {
        field: F.col(stats_col)[field]
        for field in with_stats.schema[stats_col].dataType.names
    }
    word_count = stats["n_words"]
    is_repetitive = (
        100 * stats["n_repeat_words"] > limits.max_repeat_percent * word_count
    )
    flagged = with_stats.withColumns(
        {**stats, "base_failed": (word_count < limits.min_words) | is_repetitive}
    )
    cleaned = _remove_lines(
        flagged.drop(stats_col),
        _find_frequent_lines(documents, host_col, limits),
        host_col,
    )
    return cleaned.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def remove_frequent_lines(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_removed_lines`` and ``depleted``.

    Lines are lowercased and stripped of digits and whitespace before being compared and measured;
    lines that normalise to empty are always kept. Documents with identical text are counted once,
    so duplicates never deplete the original; dropping them is left to deduplication.

    Every row is returned exactly once, even if its id is null or duplicated, and empty input
    produces empty output. Rows with a null host are grouped as one host. Null text stays null, and
    long texts are not truncated. Other columns pass through unless named like an output column.
    """
    return _remove_lines(
        documents, _find_frequent_lines(documents, host_col, limits), host_col
    )


def _normalise_line(line: Column) -> Column:
    return F.lower(F.regexp_replace(F.replace(line, F.lit(" ")), r"[0-9\x09-\x0D]", ""))


def _find_frequent_lines(
    documents: DataFrame, host_col: str, limits: QualityThresholds
) -> DataFrame:
    """Return ``key``, boilerplate ``line_numbers`` and ``depleted`` for each affected document."""

    def hash_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(host_col, line).alias("line_hash"), F.length(line).alias("chars")
        )

    lines = F.transform(F.transform(F.split("text", "\n"), _normalise_line), hash_line)
    hashed_docs = settle(
        documents.select(row_key(host_col, "text").alias("key"), lines.alias("lines"))
    )
    occurrences = (
        hashed_docs.select(
            "key", "lines", _sum_line_chars(F.col("lines")).alias("all_chars")
        )
        .select("key", "all_chars", F.posexplode("lines").alias("line_number", "line"))
        .select("key", "all_chars", "line_number", "line.*")
        .filter(F.col("chars") > 0)
    )
    max_doc_freq = F.when(
        F.col("chars") >= limits.paragraph_chars, limits.max_documents_per_paragraph
    ).otherwise(limits.max_documents_per_line)
    frequent_hashes = (
        occurrences.groupBy("line_hash", "chars")
        .agg(F.count_distinct("key.content").alias("documents"))
        .filter(F.col("documents") > max_doc_freq)
        .select("line_hash")
    )
    removed_lines = F.collect_set(F.struct("line_number", "chars"))
    is_depleted = 100 * _sum_line_chars(
        removed_lines
    ) > limits.max_removed_percent * F.max("all_chars")
    return (
        join_lookup(occurrences, frequent_hashes, "line_hash", "left_semi")
        .groupBy("key")
        .agg(
            removed_lines["line_number"].alias("line_numbers"),
            is_depleted.alias("depleted"),
        )
    )


def _sum_line_chars(lines: Column) -> Column:
    return F.aggregate(
        lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"]
    )


def _remove_lines(
    documents: DataFrame, frequent_lines: DataFrame, host_col: str
) -> DataFrame:
    def build_output_columns(annotation: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), annotation["line_numbers"]
            )
            return F.array_join(F.transform(indices, lambda idx: lines[idx]), "\n")

        cleaned_text = let(F.split("text", "\n"), join_remaining_lines)
        removed_count = F.coalesce(F.array_size(annotation["line_numbers"]), F.lit(0))
        return {
            "text": F.when(annotation.isNull(), F.col("text")).otherwise(cleaned_text),
            "n_removed_lines": removed_count.cast("long"),
            "depleted": F.coalesce(annotation["depleted"], F.lit(False)),
        }

    return with_annotations(
        documents, row_key(host_col, "text"), frequent_lines, build_output_columns
    )
