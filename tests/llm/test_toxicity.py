import random
from itertools import product

import pyarrow as pa
import pytest

from aerolake.llm.deobfuscation import build_lattice, deobfuscate_texts
from aerolake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, toxic int"

# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["nitwit", "dolt", "slimeball", "numbskull"]
OBFUSCATIONS = {
    "n1tw1t": "nitwit",
    "d01t!": "dolt!",
    "$l!m3b@11": "slimeball",
    "n u m b s k u l l": "numbskull",
    "d.0.l.t.": "dolt.",
    "niiiitwiiit": "nitwit",
    "NUMBSKULLLLL": "NUMBSKULL",
    "bazéééé": "bazé",
}


def example(seed):
    insults = random.Random(seed).choices(INSULTS, k=2) if seed % 5 == 0 else []
    return " ".join(
        [generate_text(seed, 20), *insults, generate_text(-seed - 10**6, seed % 70)]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
    ]
    corpus_df = documents(spark, [(seed, example(seed)) for seed in range(400)])
    return fit_toxicity_model(corpus_df, make_df(spark, labels * 2, LABELS_SCHEMA))


def test_classifies_held_out_texts(model):
    scores = model.score(pa.array([example(seed) for seed in range(1_000, 1_200)]))
    assert (scores >= 0.7).tolist() == [seed % 5 == 0 for seed in range(1_000, 1_200)]


def test_detects_insults_at_end_of_long_clean_text(model):
    text = generate_text(7, 20_000)
    clean_score, toxic_score = model.score(pa.array([text, f"{text} dolt nitwit"]))
    assert clean_score < 0.7 <= toxic_score


def test_classifies_by_relative_term_frequency(spark):
    def make_text(seed):
        return f"{generate_text(seed, 40 if seed % 4 == 0 else 900)} weasel weasel"

    labels_df = make_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(120)], LABELS_SCHEMA
    )
    corpus_df = documents(spark, [(seed, make_text(seed)) for seed in range(120)])
    clean_df = documents(
        spark, [(seed, generate_text(seed, 40)) for seed in range(200, 400)]
    )
    labels_df = labels_df.union(
        make_df(spark, [(seed, 0) for seed in range(200, 400)], LABELS_SCHEMA)
    )
    frequency_model = fit_toxicity_model(corpus_df.union(clean_df), labels_df)
    scores = frequency_model.score(
        pa.array([make_text(seed) for seed in range(1_000, 1_020)])
    )
    assert (scores >= 0.7).tolist() == [seed % 4 == 0 for seed in range(1_000, 1_020)]


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        generate_text(1, 50),
        "Call 555 at 10!",
        "dolt$$$",
        "a",
        "b",
        "c",
        "€5 — ok",
        "",
    ]
    rows = list(enumerate([*OBFUSCATIONS, *plain_texts, None]))
    deobfuscated_df = deobfuscate_texts(documents(spark, rows), model.deobfuscator)
    assert_same_rows(
        deobfuscated_df, enumerate([*OBFUSCATIONS.values(), *plain_texts, ""])
    )


def test_obfuscated_and_plain_insults_have_equal_scores(model):
    texts = [
        f"{generate_text(1, 30)} {insults}"
        for insults in ("nitwit, “dolt”", "n 1 t w 1 t, “d0000lt”")
    ]
    plain_score, obfuscated_score = model.score(pa.array(texts))
    assert plain_score == obfuscated_score >= 0.7


@pytest.mark.parametrize("stretch", ["n1tw1t", "b 4 c 3", "11o0o7", "d0lll7$"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    def score_path(path):
        decoded = "".join(text for text, _ in path)
        return (
            sum(cost for _, cost in path) + model.deobfuscator.read(f"{decoded} ")[0],
            decoded,
        )

    _, expected = min(map(score_path, product(*build_lattice(stretch))))
    assert model.deobfuscator.decode(stretch) == expected


def test_scoring_and_training_handle_edge_case_rows(spark, model):
    corpus_df = make_edge_case_documents(spark)
    assert_same_rows(
        score_toxicity(corpus_df, model).drop("score"),
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS],
    )
    edge_case_model = fit_toxicity_model(
        corpus_df, make_df(spark, [(1, 0), (2, 1), (5, 0), (6, 1)], LABELS_SCHEMA)
    )
    assert all(
        0 < row.score < 1
        for row in score_toxicity(corpus_df, edge_case_model).collect()
    )


def test_empty_tables(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert empty_model.score(pa.array(["", "d0lt"])).tolist() == [0.5, 0.5]
    assert empty_model.score(pa.array([""])).tolist() == [0.5]
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
