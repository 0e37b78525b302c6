"""Two separate feature views of a document: text content and page metadata.

A view is a short list of categorical features, such as the binned uppercase ratio or the host. Each
feature is an index into a weight table, and each feature position has its own range of buckets.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    find_words,
    flatten_bytes,
    hash_ngrams,
    hash_words,
    map_chunks,
    matrix_to_list_array,
    translate,
)
from aerolake.llm.frames import text_or_empty

VIEWS = ("content", "metadata")
_BUCKETS_PER_FEATURE = 1 << 14
NUM_FEATURE_BUCKETS = 16 * _BUCKETS_PER_FEATURE

# ASCII character classes for the ratio features. Unlisted ASCII characters form one final class.
_PUNCTUATION = (".", ",;:", "!?", "\"'()-")
_CHAR_CLASSES = (ascii_lowercase + " \t\n\r", ascii_uppercase, digits, *_PUNCTUATION)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if code >= 0x80 or chr(code) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)
_SHORT_WORD_BYTES = 3
_NUM_RATIO_BINS = 8


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``content`` and ``metadata`` feature indices for each row."""

    def extract_features(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            matrix_to_list_array(_extract_content_features(chunk["text"])),
            chunk["metadata"],
        ]

    inputs = documents.select(
        "doc_id",
        text_or_empty(),
        _extract_metadata_features(documents).alias("metadata"),
    )
    return map_chunks(
        inputs, extract_features, "doc_id long, content array<int>, metadata array<int>"
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute binned ratios of character classes, short words, and repeated words and trigrams."""
    data, offsets = flatten_bytes(texts)
    words = find_words(data, offsets)
    num_docs = len(texts)
    word_counts = np.diff(words.firsts)
    doc_idx = np.repeat(np.arange(num_docs), word_counts)

    char_classes = translate(data, _BYTE_TO_CHAR_CLASS)
    num_classes = len(_CHAR_CLASSES) + 1
    nonzero_idx = np.flatnonzero(char_classes != 0)
    row_offsets = np.repeat(
        np.arange(num_docs) * num_classes,
        np.diff(np.searchsorted(nonzero_idx, offsets)),
    )
    class_counts = np.bincount(
        row_offsets + char_classes[nonzero_idx], minlength=num_docs * num_classes
    )
    ratios = list(
        class_counts.reshape(num_docs, -1).T[1:] / np.maximum(np.diff(offsets), 1)
    )

    hashes = hash_words(data, words)
    trigram_keys = doc_idx[:-2] << 40 | (hash_ngrams(hashes, 3) >> 24).astype(np.int64)
    trigram_keys = np.sort(trigram_keys[doc_idx[:-2] == doc_idx[2:]])
    for match_doc_idx in (
        doc_idx[words.ends - words.starts <= _SHORT_WORD_BYTES],
        doc_idx[1:][(hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])],
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40,
    ):
        ratios.append(
            np.bincount(match_doc_idx, minlength=num_docs) / np.maximum(word_counts, 1)
        )
    # The square root gives finer bins for small ratios.
    bins = (np.sqrt(np.column_stack(ratios)) * _NUM_RATIO_BINS).astype(np.int32)
    return bins + np.arange(bins.shape[1], dtype=np.int32) * _BUCKETS_PER_FEATURE


def _extract_metadata_features(documents: DataFrame) -> Column:
    """Hash the page's source, language, size, layout and any URL components into feature indices."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in documents.columns else F.lit(None).cast("string")

    def to_log_bin(value: Column, bins_per_doubling: int = 1) -> Column:
        return F.floor(F.log2(value + 1) * bins_per_doubling)

    num_bytes = F.octet_length(text_or_empty())
    num_lines = num_bytes - F.octet_length(F.replace(text_or_empty(), F.lit("\n"))) + 1
    features = [
        col_or_null("source"),
        col_or_null("lang"),
        to_log_bin(num_bytes, 2),
        to_log_bin(num_lines),
        to_log_bin(num_bytes / num_lines),
    ]
    if "url" in documents.columns:
        url = F.col("url").cast("string")
        host, path, query = (
            F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH", "QUERY")
        )
        features += [
            host,
            F.substring_index(host, ".", -1),
            F.regexp_count(path, F.lit("/")),
        ]
        features += [query.isNotNull()]
    buckets = [F.pmod(F.hash(feature), _BUCKETS_PER_FEATURE) for feature in features]
    return F.array(
        *[bucket + idx * _BUCKETS_PER_FEATURE for idx, bucket in enumerate(buckets)]
    )
