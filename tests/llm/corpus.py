"""Documents built for the tests. All texts, insults and sites are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, size string"
#: Rows that pipelines meet sooner or later: nulls, blanks, odd characters, repeated rows and ids, a very long text.
ODD_TEXTS = [None, "", " \n\t ", "one", "One two", "naïve café 漢字 😀 é", "a b c\x1fd", "x" * 5000, "la " * 20000]


def documents(spark, texts, first_id=0):
    """A table with a row per text, ids counting up; ``n`` and ``size`` are there to clash with inner names."""
    return spark.createDataFrame([(first_id + i, t, "en", f"s{i % 3}", len(t or ""), 1, "x") for i, t in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """The odd texts, two rows repeated, one id with two texts, and rows without an id."""
    docs = documents(spark, [*ODD_TEXTS, "one two three four five six", "one two three four five six"])
    more = [(3, "one", "en", "s0", 3, 1, "x"), (3, "another text", None, None, None, None, None), (None, "one", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return docs.unionByName(spark.createDataFrame(more, SCHEMA))


def prose(seed, n_words, vocabulary=400):
    rng = random.Random(seed)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(vocabulary)]
    rng = random.Random(seed + 1)
    return " ".join(rng.choice(words) + rng.choice(["", "", "", "", ",", "."]) for _ in range(n_words))


def edited(text, seed, share):
    """``text`` with a share of its words replaced."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.random():.6f}" if rng.random() < share else w for w in text.split(" "))


def crowded_columns(docs):
    """``docs`` with more columns, named like what operators may use inside."""
    names = ["_id", "_key", "_good", "_words", "key", "node", "rate", "copies", "copy", "place", "of", "spans", "digest", "size", "before", "accepted", "_rate", "_source", "_copies"]
    return docs.selectExpr("*", *(f"'{name}' as `{name}`" for name in names if name not in docs.columns))
