"""The co-trained classifier on documents it has not seen."""

import random

import pytest
from pyspark.sql import functions as F

from llm.corpus import SCHEMA, documents, odd_documents, prose
from tillroll.llm.quality import score_quality

LABELS = "doc_id long, quality int, toxic int"
INSULTS = ["grobble", "snarfoid", "plonkish", "dribblet"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts: a fifth with invented insults, a fifth junk; labels for two thirds of them."""
    texts, labels = [], []
    for i in range(1500):
        rng, text = random.Random(i), prose(7, 60 + i % 50).split(" ")
        rng.shuffle(text)
        kind = i % 5
        if kind == 0:
            for word in rng.sample(INSULTS, 2):
                text.insert(rng.randrange(len(text)), word)
        elif kind == 1:
            text = [f"{word}%%%" for word in text]
        texts.append(" ".join(text))
        labels.append((i, int(kind != 1), int(kind == 0)))
    return documents(spark, texts), spark.createDataFrame([x for x in labels if x[0] % 3], LABELS)


def test_unseen_documents_are_judged_rightly(corpus):
    docs, labels = corpus
    scored = score_quality(docs, labels)
    assert scored.columns == [*docs.columns, "quality_text", "quality_page", "quality_score", "accepted"]
    unseen = scored.where(F.col("doc_id") % 3 == 0).collect()
    assert len(unseen) == 500
    right = {kind: [r.accepted == (kind > 1) for r in unseen if r.doc_id % 5 == kind] for kind in range(5)}
    assert all(sum(x) / len(x) > 0.95 for x in right.values())


def test_odd_rows_are_scored_and_bad_labels_ignored(spark, corpus):
    docs, labels = corpus
    labels = labels.unionByName(spark.createDataFrame([(None, 0, 0), (1, None, 0), (2, None, None), (4, 1, 0), (4, 1, 0)], LABELS))
    odd = odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 5000)
    scored = score_quality(docs.unionByName(odd), labels).where("doc_id >= 5000 or doc_id is null").collect()
    assert len(scored) == odd.count()
    assert all(0 <= r.quality_score <= 1 and r.accepted is not None for r in scored)


def test_without_both_kinds_of_labels_everything_is_accepted(spark):
    docs = odd_documents(spark)
    for labels in ([], [(i, 1, 0) for i in range(10)]):
        scored = score_quality(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert len(scored) == docs.count() and all(r.accepted and r.quality_score == 1 for r in scored)
    assert score_quality(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, 1, 0)], LABELS)).collect() == []
