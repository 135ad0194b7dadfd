"""The toxicity classifier where there is nothing to learn from."""

from __future__ import annotations

import pytest

from orderpulse.llm.toxicity import score_documents


@pytest.mark.parametrize("labels", [[], [(i, 0) for i in range(40)], [(1, None), (None, 1)]])
def test_nothing_is_toxic_without_toxic_labels(spark, labels):
    # "label" and "key" are also names that the classifier uses itself
    texts = [None, "", *(f"some text number {i} with words" for i in range(60))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, label string, key int")
    rows = score_documents(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(rows) == len(texts) and {r.predicted for r in rows} == {0}
    assert all(0 <= r.score < 0.5 for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
