"""The language model: exact counts, proper probabilities, and a gain on unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from llm.corpus import SCHEMA, documents, odd_documents, prose
from tillroll.llm.language_model import CLASSES, train_language_model


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["<end>"]


def text_of(language, seed, n):
    """Made-up text in one of two languages, whose words have endings of their own."""
    rng = random.Random(seed)
    return " ".join(rng.choice("bdfgklmn") + rng.choice("aeiou") * rng.randint(1, 3) + rng.choice(("ing", "ed") if language else ("ar", "oso")) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, [text_of(i % 2, i, 200) for i in range(150)]))


def test_base_scores_equal_counted_words(spark):
    train = documents(spark, [prose(i, 150) for i in range(20)]).unionByName(odd_documents(spark))
    docs = odd_documents(spark).unionByName(documents(spark, [prose(100, 50), prose(3, 150)], first_id=100))
    count = Counter(t for r in train.collect() for t in tokens(r.text))
    norm = math.log10(sum(count.values()) + len(count) + 1)
    expected = sorted((r.doc_id or -1, len(t), sum(w in count for w in t), round(sum(math.log10(count[w] + 1) - norm for w in t), 3)) for r in docs.collect() for t in [tokens(r.text)])
    found = train_language_model(train, steps=2).score(docs).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_unseen_texts_are_likelier_than_by_word_counts(spark, model):
    unseen = model.score(documents(spark, [text_of(i % 2, 1000 + i, 100) for i in range(40)])).collect()
    assert all(r.score > r.base_score + 0.15 * r.n_tokens for r in unseen)
    jumbled = [" ".join(w for pair in zip(text_of(0, 2000 + i, 50).split(), text_of(1, 3000 + i, 50).split()) for w in pair) for i in range(10)]
    mixed = model.score(documents(spark, jumbled)).collect()
    assert max(r.score / r.n_tokens for r in mixed) < min(r.score / r.n_tokens for r in unseen)


def test_probabilities_of_all_words_add_up_to_one(model):
    # Classes in every context, and within a class its words plus one unseen word.
    assert np.allclose((10.0 ** model.log_class.astype(float)).sum(axis=1), 1, atol=1e-4)
    counts = [r.n + 1 for r in model.counts.collect()] + (model.common[1] + 1).tolist()
    assert sum(counts) + CLASSES == pytest.approx(model.class_size.sum())


def test_a_model_of_nothing(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_language_model(empty, steps=1)
    (row,) = model.score(documents(spark, ["a b"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
    assert row.score == pytest.approx(-3 * math.log10(CLASSES), rel=1e-4)
    assert model.score(empty).collect() == []
