"""Search results against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from llm.corpus import SCHEMA, documents, odd_documents, prose
from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def by_hand(docs, items, top):
    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, counts) for i, counts in held if counts]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    with_term = Counter(t for _, counts in held for t in counts)
    found = []
    for item, text in items:
        scores = []
        for i, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // n_terms
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1)))
                score += w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
            if score:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def check(spark, folder, docs, items, top=20):
    index = search.write_index(docs, str(folder))
    found = index.search(spark.createDataFrame(items, "item_id string, text string"), top)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == by_hand([(r.doc_id, r.text) for r in docs.collect()], items, top)


def test_results_equal_a_full_comparison(spark, tmp_path, monkeypatch):
    # Few words, so that many documents compete; copies give ties; lengths repeat.
    rng = random.Random(4)
    texts = [prose(7, rng.choice([5, 5, 20, 60, 400]), 120 if i % 3 else 4000) for i in range(900)]
    texts = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts] + texts[:60]
    items = [(f"i{i}", prose(7, 15, 120)) for i in range(40)] + [("none", "unheard of"), ("empty", ""), ("null", None), ("twice", texts[3] + " " + texts[3])]
    check(spark, tmp_path / "one", documents(spark, texts).repartition(3), items)
    # Several blocks of items, segments of few documents, little work at once.
    monkeypatch.setattr(search, "BLOCK_TERMS", 100)
    monkeypatch.setattr(search, "_AT_ONCE", 50)
    check(spark, tmp_path / "two", documents(spark, texts), items, top=3)


def test_odd_rows_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    check(spark, tmp_path / "odd", docs, [("a", "one two ONE"), ("b", "é 漢字 café"), ("c", "la")], top=4)
    check(spark, tmp_path / "none", spark.createDataFrame([], SCHEMA), [("a", "one")])
    check(spark, tmp_path / "nobody", docs, [("a", None)])


def test_repeated_items_count_once(spark, tmp_path):
    index = search.write_index(documents(spark, ["one two", "two"]), str(tmp_path / "index"))
    items = spark.createDataFrame([("a", "two")] * 3, "item_id string, text string")
    assert [r.rank for r in index.search(items).orderBy("rank").collect()] == [1, 2]


@pytest.mark.parametrize("wanted, held, common", [([1, 5, 9], [5, 9, 10], [(1, 0), (2, 1)]), ([1], [], []), ([], [1], []), ([7], [1, 2], [])])
def test_common_values(wanted, held, common):
    import numpy as np

    a, b = search._common(np.array(wanted, np.uint64), np.array(held, np.uint64))
    assert list(zip(a.tolist(), b.tolist(), strict=True)) == common
