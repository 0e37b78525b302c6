import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolake.llm.packing import assemble_sequences, pack_documents, place_pieces
from aerolake.llm.packing_plan import plan_sequences, solve_repeats
from aerolake.llm.queries import packed_pieces
from aerolake.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows


def reference_chunks(tokenizer, rows, window):
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for start in range(0, len(token_ids), window):
            chunk = token_ids[start : start + window]
            yield doc_id, start, len(chunk), chunk.tobytes(), len(token_ids)


def compute_padding_ratio(chunks, window):
    """Return the padding ratio, asserting sequences are 0-indexed, gapless and fit the window."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return 1 - sum(sequence_lengths.values()) / (window * len(sequence_lengths))


def test_solve_repeats_satisfies_least_squares_optimality_conditions():
    triples = [(a, b, 12 - a - b) for a in range(13) for b in range(a + 1)]
    patterns = np.array(
        [pattern for pattern in triples if 0 <= pattern[2] <= pattern[1]]
    )
    demand = np.append(0, np.random.default_rng(4).integers(0, 90, 12)).astype(float)
    repeats = solve_repeats(patterns, demand)
    packing_matrix = np.array(
        [np.bincount(pattern[pattern > 0], minlength=13) for pattern in patterns]
    )
    neg_gradient = packing_matrix @ (demand - repeats @ packing_matrix)
    assert (repeats >= 0).all() and (neg_gradient < 1e-6).all()
    assert np.abs(neg_gradient[repeats > 0]).max() < 1e-6


def test_plan_finds_optimal_packing_missed_by_greedy_longest_first():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 22, 39, 35, 26]] = 1_000
    assert sum(repeats for _, repeats in plan_sequences(histogram)) == 2_000


@pytest.mark.parametrize(
    ("window", "scale"), [(1, 5), (7, 3), (300, 2), (1000, 10**9), (2048, 40)]
)
def test_plan_covers_length_histogram_exactly(window, scale):
    histogram = np.append(0, np.random.default_rng(window).integers(0, scale, window))
    planned_counts = Counter()
    for lengths, repeats in plan_sequences(histogram):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= window
        planned_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert [
        planned_counts[length] for length in range(window + 1)
    ] == histogram.tolist()


def test_sample_corpus_is_packed_losslessly_with_low_padding(
    spark, sample_dir, tokenizer
):
    chunks = packed_pieces(spark, sample_dir).collect()
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    reference = reference_chunks(tokenizer, rows, 2048)
    expected = [(*chunk[:3], zlib.crc32(chunk[3]), chunk[4]) for chunk in reference]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert compute_padding_ratio(chunks, 2048) < 0.01


def test_edge_case_rows_are_packed_into_padded_sequences(
    spark, codec, tokenizer, as_if_large
):
    packed_df = pack_documents(make_edge_case_documents(spark), codec, window=512)
    chunks = packed_df.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks],
        reference_chunks(tokenizer, EDGE_CASE_ROWS, 512),
    )
    assert compute_padding_ratio(chunks, 512) < 0.01
    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id] += chunk.ids
    expected = [
        (sequence_id, (ids + b"\x07\0\0\0" * 512)[: 4 * 512])
        for sequence_id, ids in sequences.items()
    ]
    assert_same_rows(
        assemble_sequences(packed_df, 512, pad_id=7).drop("lengths"), expected
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = make_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(chunks_df, window=8)


def test_empty_table(spark, codec):
    assert pack_documents(documents(spark, []), codec).collect() == []
