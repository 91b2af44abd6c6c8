"""Operators that return their input's columns leave columns with any name alone."""

import pytest

from llm.corpus import crowded_columns, documents, prose
from tillroll.llm import decontamination, mixing, near_dedup, passage_dedup, quality


@pytest.fixture(scope="module")
def docs(spark):
    return crowded_columns(documents(spark, [prose(i, 30) for i in range(40)]))


@pytest.mark.parametrize("operator", [
    lambda docs, items, labels: mixing.mix_sources(docs, epochs=3.0),
    lambda docs, items, labels: near_dedup.without_near_copies(docs),
    lambda docs, items, labels: decontamination.without_passages(docs, items),
    lambda docs, items, labels: passage_dedup.without_repeats(docs),
    lambda docs, items, labels: quality.score_quality(docs, labels).select(*docs.columns),
], ids=["mixture", "near_copies", "benchmark_passages", "repeats", "quality"])
def test_other_columns_pass_through(spark, docs, operator):
    items = spark.createDataFrame([("a", prose(99, 20))], "item_id string, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(30)], "doc_id long, quality int, toxic int")
    rows = operator(docs, items, labels).drop("accepted")
    assert rows.columns == [c for c in docs.columns if c != "accepted"]
    others = [c for c in rows.columns if c not in ("doc_id", "text", "source", "n_chars")]
    assert rows.count() > 0 and [tuple(r) for r in rows.select(*others).distinct().collect()] == [tuple(r) for r in docs.select(*others).distinct().collect()]
