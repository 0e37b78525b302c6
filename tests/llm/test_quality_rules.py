import random
import re
from collections import Counter

from pyspark.sql import functions as F

from aerolake.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    remove_frequent_lines,
)
from aerolake.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

LIMITS = QualityThresholds(max_documents_per_line=2, max_documents_per_paragraph=3)


def counted_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é🙂", "#", "<>", " ", " ", " ", "\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 2)]
    texts += [
        "a a a",
        "a a a a",
        "a b c x a b c",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    stats_df = documents(spark, enumerate(texts)).select(
        "doc_id", text_statistics(F.col("text"))
    )
    assert {row[0]: tuple(row[1]) for row in stats_df.collect()} == dict(
        enumerate(map(counted_by_hand, texts))
    )


def test_removes_lines_above_per_host_frequency_threshold(spark, as_if_large):
    bodies = [generate_text(seed, 20) for seed in range(9)]
    rows = [
        (0, f"Copyright 2019 Acme\n{bodies[0]}\n\nTwice", "a"),
        (1, f"{bodies[1]}\n  COPYRIGHT\t2020  acme \nTwice\nTwice", "a"),
        (2, f"copyright 1 acme\n{bodies[2]}\ncopyright 2 acme", "a"),
        (3, f"Copyright 2019 Acme\n{bodies[3]}", "b"),
        *[(4 + i, f"Menu\n{bodies[4 + i]}", None) for i in range(3)],
        (7, "Copyright 2019 Acme\nshort", "a"),
    ]
    result_df = remove_frequent_lines(documents(spark, rows), limits=LIMITS)
    assert_same_rows(
        result_df.select("doc_id", "text", "n_removed_lines", "depleted"),
        [
            (0, f"{bodies[0]}\n\nTwice", 1, False),
            (1, f"{bodies[1]}\nTwice\nTwice", 1, False),
            (2, bodies[2], 2, False),
            (3, rows[3][1], 0, False),
            *[(doc_id, bodies[doc_id], 1, False) for doc_id in (4, 5, 6)],
            (7, "short", 1, True),
        ],
    )


def test_quality_rules_at_threshold_boundaries(spark):
    duplicate_text = generate_text(1, 60)
    quoted_text = generate_text(2, 60)
    template = generate_text(3, 60)
    rows = [
        *[(i, duplicate_text) for i in range(10)],
        *[(10 + i, f"{quoted_text}\n{generate_text(10 + i, 5)}") for i in range(3)],
        *[(20 + i, f"{template}\n{generate_text(20 + i, 5)}") for i in range(4)],
        (30, generate_text(30, 49)),
        (31, generate_text(31, 50)),
        (32, f"{generate_text(32, 30)} {'ha ' * 30}"),
        (33, f"{generate_text(33, 30)} {'ha ' * 31}"),
    ]
    valid_df = apply_quality_rules(documents(spark, rows), limits=LIMITS).filter("kept")
    assert sorted(row.doc_id for row in valid_df.collect()) == [*range(13), 31, 32]


def test_edge_case_rows_are_preserved(spark):
    result_df = apply_quality_rules(make_edge_case_documents(spark))
    assert_same_rows(
        result_df.select("doc_id", "text", "kept", "key", "`a.b`"),
        [
            (doc_id, text, counted_by_hand(text)[0] >= 50, "own", "own")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
