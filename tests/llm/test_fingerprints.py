from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import fingerprints
from aerolake.llm.fingerprints import (
    WINDOW,
    digest_likeness,
    compute_digests,
    fingerprint_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows


def reference_features(text):
    windows = [text[pos : pos + WINDOW] for pos in range(len(text) - WINDOW + 1)]
    redundancy = [
        fingerprints.REDUNDANCY_SCORES[list(Counter(window).values())].sum()
        for window in windows
    ]
    ranked = list(zip(fingerprints.RANKS[redundancy], range(len(windows))))
    ends = range(1, len(windows) + WINDOW)
    votes = Counter(min(ranked[max(end - WINDOW, 0) : end])[1] for end in ends)
    return sorted(pos for pos in votes if votes[pos] >= fingerprints.MIN_VOTES)


def near(left, right):
    return digest_likeness(*compute_digests([left.encode(), right.encode()]))


def test_features_match_reference_regardless_of_adjacent_texts():
    texts = [
        generate_text(1, 150).encode(),
        b"=" * 90,
        generate_text(2, 9).encode()[:WINDOW],
    ]
    texts.append(generate_text(3, 40).encode())
    offsets = np.cumsum([0, *map(len, texts)])
    actual = fingerprints.select_features(
        np.frombuffer(b"".join(texts), np.uint8), offsets
    )
    expected = [
        start + pos
        for start, text in zip(offsets, texts)
        for pos in reference_features(text)
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize("words", [100, 400, 5_000])
def test_similarity_reflects_text_overlap(words):
    text = generate_text(1, words)
    other = generate_text(2, words)
    half = len(text) // 2
    assert near(text, other) < 0.05
    assert 0.35 < near(text, text[:half] + other[:half]) < 0.65
    assert near(text, f"A new opening. {text}") > 0.85
    assert near(text, other[:half] + text[half:]) == near(
        other[:half] + text[half:], text
    )


def test_detects_fragment_in_long_text():
    text = generate_text(1, 5_000)
    assert near(text[9_000:9_600], text) > 0.4
    assert near(generate_text(2, 80), text) < 0.25


def test_edge_case_rows_and_similarity_column(spark):
    result_df = fingerprint_documents(make_edge_case_documents(spark))
    assert_same_rows(
        result_df,
        [
            (doc_id, *compute_digests([(text or "").encode()]))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    digest_a, digest_b = compute_digests([b"one", b"two"])
    rows = [
        (digest_a, digest_a, 1.0),
        (digest_a, digest_b, 0.0),
        (None, "", 1.0),
        (digest_a, None, 0.0),
    ]
    pairs_df = make_df(spark, rows, "a string, b string")
    assert_same_rows(
        pairs_df.withColumn(
            "near", fingerprints.fingerprint_similarity(F.col("a"), F.col("b"))
        ),
        rows,
    )


def test_text_columns_are_compared_row_by_row(spark):
    text = generate_text(1, 100)
    schema = "doc_id long, text string, copy string, draft string"
    df = make_df(spark, [(1, text, text, None)], schema)
    (row,) = fingerprints.compare_texts(df, ["copy", "draft"]).collect()
    assert row[1:] == (row.fingerprint, *compute_digests([text.encode()]), 1.0, "", 0.0)


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
