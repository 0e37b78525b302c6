from dataclasses import replace

from aerolake.llm.cotraining import (
    CoTrainingConfig,
    classify_quality,
    fit_quality_model,
    score_quality,
)
from aerolake.llm.frames import settle
from aerolake.llm.quality_views import extract_document_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_cotraining_learns_unlabelled_patterns_across_views(spark):
    def make_plain_text(seed):
        return generate_text(seed, 60)

    def make_uppercase_text(seed):
        return make_plain_text(seed).upper()

    def make_numeric_text(seed):
        return make_plain_text(seed).translate(str.maketrans("aeiou", "12345"))

    # Labels cover good prose and the spam host's uppercase text. That host also serves numeric spam,
    # detectable only by URL, and a new host serves uppercase text, detectable only by content.
    categories = [
        (make_plain_text, "good"),
        (make_uppercase_text, "spam"),
        (make_plain_text, "good"),
    ]
    categories += [(make_numeric_text, "spam"), (make_uppercase_text, "new")]
    rows = [
        (
            1_000 * category + i,
            make_text(1_000 * category + i),
            f"https://{host}.example/page",
        )
        for category, (make_text, host) in enumerate(categories)
        for i in range(120)
    ]
    rows += [(9_001, make_numeric_text(1), "https://unseen.example/page")]
    rows += [(9_002, generate_text(1, 60), "https://new.example/page")]
    corpus_df = make_df(spark, rows, "doc_id long, text string, url string")
    features_df = settle(extract_document_features(corpus_df))
    labels_df = make_df(
        spark, [(row[0], int(row[0] < 1_000)) for row in rows[:240]], LABELS_SCHEMA
    )

    def fit_and_score(config):
        model = fit_quality_model(features_df, labels_df, config)
        return model, {
            row.doc_id: row for row in score_quality(features_df, model).collect()
        }

    config = CoTrainingConfig(exchanges=2)
    (_, baseline), (model, cotrained) = fit_and_score(
        replace(config, exchanges=0)
    ), fit_and_score(config)
    assert min(model.pseudo_labels.values()) >= 120
    assert baseline[9_001].content_score > 0.5 > cotrained[9_001].content_score
    assert baseline[9_002].metadata_score > 0.3 > 0.15 > cotrained[9_002].metadata_score
    unlabelled_ids = [doc_id for doc_id in cotrained if 2_000 <= doc_id < 9_000]
    assert [cotrained[doc_id].kept for doc_id in unlabelled_ids] == [
        doc_id < 3_000 for doc_id in unlabelled_ids
    ]


def test_edge_case_rows_and_labels(spark):
    labels = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (6, 1),
        (4, 0),
        (4, 1),
        (None, 1),
        (3, None),
        (8, 9),
    ]
    rows = classify_quality(
        make_edge_case_documents(spark), make_df(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    scores = {row.doc_id: row.score for row in rows}
    assert 0 < scores[1] == scores[2] < scores[5] < 1


def test_empty_tables(spark):
    result_df = classify_quality(
        documents(spark, [(1, "")]), make_df(spark, [], LABELS_SCHEMA)
    )
    assert_same_rows(result_df, [(1, 0.5, 0.5, 0.5, True)])
    assert (
        classify_quality(
            documents(spark, []), make_df(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
