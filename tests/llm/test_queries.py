"""Validate the sample corpus reports against reference SQL and held-out labels."""

import pytest

from aerolake.llm import queries, queries_sql
from aerolake.llm.tables import read_corpus_table
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS_SQL),
        (queries.repeated_passage_removals, queries_sql.REPEATED_PASSAGE_REMOVALS_SQL),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["quality", "passages", "near_duplicates"],
)
def test_report_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def _get_holdout_predictions(spark, data_dir, scored_df, prediction_col, label_col):
    holdout_df = scored_df.filter("held_out").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = holdout_df.select(prediction_col, label_col).collect()
    return [[int(row[0]) for row in rows if row[1] == label] for label in (0, 1)]


def test_toxicity_on_held_out_labels(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir)
    clean_preds, toxic_preds = _get_holdout_predictions(
        spark, sample_dir, scored_df, "predicted", "toxic"
    )
    assert sum(clean_preds) <= 0.03 * len(clean_preds)
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds)


def test_quality_on_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    low_quality_preds, high_quality_preds = _get_holdout_predictions(
        spark, sample_dir, scored_df, "kept", "quality"
    )
    assert sum(low_quality_preds) <= 0.15 * len(low_quality_preds)
    assert sum(high_quality_preds) >= 0.97 * len(high_quality_preds)
