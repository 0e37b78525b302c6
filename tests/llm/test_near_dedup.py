import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from aerolake.llm import minhash
from aerolake.llm.components import connected_components
from aerolake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, threshold_pct):
    """Compute duplicate groups by brute-force Jaccard similarity on single-word shingles."""
    shingles = {doc_id: set(text.split()) for doc_id, text in rows}
    edges = [
        (src, dst)
        for src, dst in combinations(shingles, 2)
        if 100 * len(shingles[src] & shingles[dst])
        >= threshold_pct * len(shingles[src] | shingles[dst])
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    ]


@pytest.mark.parametrize("words", [6, 60, 3_000])
def test_signature_match_rate_estimates_jaccard_similarity(words):
    match_rates = []
    for seed in range(30):
        vocabulary = [f"{seed}:{i}" for i in range(words)]
        texts = pa.array(
            [" ".join(vocabulary[: 2 * words // 3]), " ".join(vocabulary[words // 3 :])]
        )
        signature_a, signature_b = minhash.compute_signatures(
            minhash.compute_shingle_sets(texts, 1)
        )
        assert signature_a.all() and signature_b.all()
        match_rates.append(np.mean(signature_a == signature_b))
    assert np.mean(match_rates) == pytest.approx(1 / 3, abs=0.03)


def test_shingling_handles_short_texts_and_case_folding():
    texts = ["", "a B", "A\tb ", "É", "é", "a b a b a b"]
    shingle_sets = [
        shingles.tolist()
        for shingles in minhash.compute_shingle_sets(pa.array(texts), 3)
    ]
    assert list(map(len, shingle_sets)) == [0, 1, 1, 1, 1, 2]
    assert shingle_sets[1] == shingle_sets[2] and shingle_sets[3] != shingle_sets[4]


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(6).sample(range(100, 130), 30)
    edges = [
        *pairwise(range(30)),
        *pairwise(shuffled_nodes),
        *((300, node) for node in range(200, 301)),
    ]
    component_ids = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(make_df(spark, edges * 2, "one long, other long"))
    assert_same_rows(
        result_df, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_finds_pairs_with_dissimilar_bucket_centre_and_across_blocks(
    spark, as_if_large
):
    core_words = [f"core{i}" for i in range(400)]
    # Document 0 is the centre of most buckets but matches nothing. The rest match only in pairs.
    rows = [(0, " ".join(core_words))]
    for pair_id in range(1, 16):
        shared_words = [*core_words, *(f"pair{pair_id}:{i}" for i in range(9))]
        rows += [
            (10 * pair_id + i, " ".join([*shared_words, f"own{pair_id}:{i}"]))
            for i in range(2)
        ]
    config = NearDedupConfig(1, 0.98, miss_chance=1e-9, block_shingles=1_000)
    expected = reference_duplicate_groups(rows, 98)
    assert sum(row[3] for row in expected) == 16
    assert_same_rows(find_near_duplicates(documents(spark, rows), config), expected)


def test_threshold_cases_chains_and_large_group_match_brute_force(spark):
    def make_word_range(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts = [
        make_word_range("a", 0, 20),
        make_word_range("a", 0, 17),
        make_word_range("b", 0, 100),
        make_word_range("b", 0, 84),
    ]
    texts += [make_word_range("c", 7 * step, 7 * step + 100) for step in (2, 0, 3, 1)]
    texts += [make_word_range("d", 0, 50)] * 60
    texts += [
        f"{make_word_range('d', 0, 50)} {generate_text(seed, 3)}" for seed in range(60)
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(documents(spark, rows), NearDedupConfig(1, 0.85))
    assert_same_rows(result_df, reference_duplicate_groups(rows, 85))


def test_edge_case_rows(spark):
    duplicates = [
        (20, generate_text(907, 80)),
        (21, "ONE"),
        (None, "one"),
        (22, ""),
        (20, generate_text(907, 80)),
    ]
    corpus_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
    result_df = drop_near_duplicates(corpus_df)
    expected = {*EDGE_CASE_ROWS, (None, "one"), (22, "")} - {
        (6, min(generate_text(906, 80), generate_text(907, 80)))
    }
    assert result_df.columns == corpus_df.columns
    assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
