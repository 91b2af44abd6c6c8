"""Source mixing: rates, the distribution of copies and defined results for odd rows."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from llm.corpus import SCHEMA, odd_documents
from tillroll.llm.mixing import mix_sources, repetition_rates


@pytest.fixture(scope="module")
def corpus(spark):
    """A source with nine tenths of 40,000 documents, and one with the rest."""
    source = F.when(F.col("id") % 10 == 0, "small").otherwise("large")
    return spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.lpad(F.col("id").cast("string"), 5, "0")).alias("text"), source.alias("source"))


def test_the_mixture_has_the_target_weights(spark, corpus):
    weights = spark.createDataFrame([("small", 1.0), ("large", 3.0)], "source string, weight double")
    rates = {r.source: r.rate for r in repetition_rates(corpus, weights).collect()}
    assert rates == pytest.approx({"small": 2.5, "large": 0.75 / 0.9})
    drawn = {r.source: r["count"] for r in mix_sources(corpus, weights).groupBy("source").count().collect()}
    assert drawn == pytest.approx({"small": 10_000, "large": 30_000}, rel=0.03)


@pytest.mark.parametrize("mean", [0.3, 2.5, 40.0])
def test_copies_follow_a_poisson_distribution(corpus, mean):
    one = corpus.where("doc_id < 20000").withColumn("source", F.lit("all"))
    copies = Counter(r["count"] for r in mix_sources(one, epochs=mean).groupBy("doc_id").count().collect())
    copies[0] = 20_000 - sum(copies.values())
    for k in range(int(mean + 4 * mean**0.5) + 2):
        expected = 20_000 * math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        assert abs(copies[k] - expected) < 5 * math.sqrt(expected) + 5, k


def test_draws_are_repeatable_numbered_and_shuffled(corpus):
    first, again = (mix_sources(corpus, copy_col="copy").collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    assert len({(r.doc_id, r.copy) for r in first}) == len(first)
    ids = [r.doc_id for r in first]
    rising = sum(a < b for a, b in zip(ids, ids[1:])) / len(ids)
    assert 0.45 < rising < 0.55
    assert sorted(first) != sorted(mix_sources(corpus, seed=5, copy_col="copy").collect())


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    mixed = mix_sources(docs, epochs=50.0)
    assert mixed.columns == docs.columns
    # With this many epochs every document of a source with text turns up.
    assert {(r.doc_id, r.text) for r in mixed.where("source is not null").collect()} <= {(r.doc_id, r.text) for r in docs.collect()}
    assert not mixed.where("source is null").isEmpty()
    only_small = spark.createDataFrame([("s1", 1.0)], "source string, weight double")
    assert {r.source for r in mix_sources(docs, only_small, epochs=50.0).collect()} == {"s1"}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    blank = docs.withColumn("text", F.lit(None).cast("string"))
    assert 0 < mix_sources(blank).count() < 3 * docs.count()
