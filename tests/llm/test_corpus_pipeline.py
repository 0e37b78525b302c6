import numpy as np
import pytest

import corpus_pipeline
from aerolake.llm.tables import CORPUS_TABLES
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def test_pipeline_applies_every_stage(spark, tokenizer, tmp_path):
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    # The token is a fake test value.
    text_with_secret = f"{generate_text(6, 60)} token = 5d8e1f7a3c9b2046fe"
    rows = [
        (1, original),
        (2, original),
        (3, f"{original} with an afterthought"),
        (4, f"{generate_text(4, 100)} {passage}"),
        (5, f"{passage} {generate_text(5, 100)}"),
        (6, text_with_secret),
        (7, "too short"),
        (8, None),
        (9, passage),
        *[
            (doc_id, f"Site menu\n{generate_text(doc_id, 60)}")
            for doc_id in range(10, 22)
        ],
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    ids_by_doc = {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    }
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    }
    assert decoded_texts == {
        1: original,
        4: rows[3][1],
        5: generate_text(5, 100),
        6: f"{generate_text(6, 60)} token = [SECRET]",
        **{doc_id: generate_text(doc_id, 60) for doc_id in range(10, 22)},
    }
    for (name, _), expected_count in zip(corpus_pipeline.STAGES, [19, 17, 16, 16]):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == list(CORPUS_TABLES["documents"].items())
        assert stage_df.filter("n_chars = length(text)").count() == expected_count


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", {5, 6, 8, None}),
        *[
            (name, {-7, 1, 2, 3, 4, 5, 6, 8, 2**62, None})
            for name, _ in corpus_pipeline.STAGES[1:]
        ],
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, ids):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_edge_case_documents(spark), ""
    )
    assert {row.doc_id for row in result_df.collect()} == ids


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
