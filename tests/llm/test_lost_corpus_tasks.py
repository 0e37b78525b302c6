"""Pipeline stages return the same rows when tasks fail midway and broadcast joins are disabled."""

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tests.test_lost_tasks import inject_task_failure

_ORIGINAL = generate_text(1, 200)
_PASSAGE = generate_text(2, 60)

# These rows exercise every stage. The token is a fake test value.
_ROWS = [
    (1, _ORIGINAL),
    (2, _ORIGINAL),
    (3, f"{_ORIGINAL} with an afterthought"),
    (4, f"{generate_text(4, 100)} {_PASSAGE}"),
    (5, f"{_PASSAGE} {generate_text(5, 1500)}"),
    (6, f"{generate_text(6, 60)} token = 5d8e1f7a3c9b2046fe"),
    (7, None),
    *[(doc_id, f"Site menu\n{generate_text(doc_id, 60)}") for doc_id in range(10, 22)],
]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_task_retries_do_not_change_output(spark, request, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, _ROWS)
    expected = sorted(stage(spark, docs, "").collect())
    request.getfixturevalue("as_if_large")
    assert sorted(stage(spark, inject_task_failure(docs), "").collect()) == expected
