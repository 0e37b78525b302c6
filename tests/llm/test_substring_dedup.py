import random

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm.frames import settle
from aerolake.llm.substring_dedup import remove_repeated_passages
from aerolake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_positions = text.split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if window in seen else ()
            )
            seen.add(window)
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(removed_positions)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=15), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_return_longest_match_lengths(passages, text):
    automaton = SuffixAutomaton.build(
        " ".join(passage).encode() for passage in passages
    )
    match_lengths = SuffixAutomaton.from_bytes(
        automaton.to_bytes()
    ).matching_statistics(map(str.encode, text))
    assert match_lengths == [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in "|".join(passages)
        )
        for end in range(1, len(text) + 1)
    ]


def test_sharded_dedup_of_overlapping_passages_matches_brute_force(spark, as_if_large):
    rng = random.Random(5)
    sources = [generate_text(seed, 90).split() for seed in range(4)]
    texts = ["la " * 50, "la li " * 40, " ".join(rng.choices(["x", "y"], k=900))]
    for seed in range(100, 220):
        words = [
            *rng.choice(sources)[rng.randrange(40) :],
            *sources[0][:25] * (seed % 3),
        ]
        words[rng.randrange(len(words))] = generate_text(seed, rng.randint(1, 15))
        texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_passages(
        documents(spark, rows), min_words=14, shard_words=60
    )
    actual = [
        (row.doc_id, row.text.split(), row.n_removed) for row in result_df.collect()
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, 14))


def test_near_duplicates_do_not_inflate_intermediate_row_counts(spark, monkeypatch):
    rng = random.Random(3)
    source_words = generate_text(1, 1_500).split()
    rows = []
    row_counts = []
    for doc_id in range(40):
        words = [word if rng.random() > 0.02 else "edited" for word in source_words]
        rows.append((doc_id, " ".join(words)))

    def materialize_and_count(df):
        materialized_df = settle(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("aerolake.llm.substring_dedup.settle", materialize_and_count)
    result_df = remove_repeated_passages(documents(spark, rows))
    actual = [
        (row.doc_id, row.text.split(), row.n_removed) for row in result_df.collect()
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, 20))
    assert max(row_counts) <= 2 * len(rows)


def test_length_threshold_whitespace_and_edge_case_rows(spark):
    passage = generate_text(1, 20)
    below_threshold = passage.rpartition(" ")[0]
    wrapped = passage.replace(" ", "\n", 3)
    cases = [
        (10, passage, passage, []),
        (11, f"x {below_threshold} y", f"x {below_threshold} y", []),
        (12, f" a\tb\n{wrapped}  c\n", " a\tb\nc\n", [(2, 22)]),
        (13, f"a {passage} {passage}\n", "a", [(1, 41)]),
        (13, f"a {passage} {passage}\n", "a", [(1, 41)]),
        (13, f"{passage} z", "z", [(0, 20)]),
        (14, passage.upper(), passage.upper(), []),
        (None, passage, "", [(0, 20)]),
    ]
    corpus_df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_ROWS, *(row[:2] for row in cases)])
    )
    result_df = remove_repeated_passages(corpus_df).select(
        "doc_id", "text", "removed_spans", "start"
    )
    assert_same_rows(
        [(*row[:2], list(map(tuple, row[2])), row[3]) for row in result_df.collect()],
        [(*row, [], "own") for row in EDGE_CASE_ROWS]
        + [(row[0], *row[2:], "own") for row in cases],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
