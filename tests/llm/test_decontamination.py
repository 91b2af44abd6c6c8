"""Benchmark passages against a brute-force search."""

import re
from collections import defaultdict

from llm.corpus import SCHEMA, documents, odd_documents, prose
from tillroll.llm.decontamination import find_passages, without_passages


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(texts, items, window=10):
    places = defaultdict(set)
    for item, text in items:
        found = words(text)
        size = min(window, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            places[tuple(found[i : i + size])].add(item)
    out = []
    for text in texts:
        found, hit, names = words(text), set(), set()
        for passage, held in places.items():
            for i in range(len(found) - len(passage) + 1):
                if tuple(found[i : i + len(passage)]) == passage:
                    hit.update(range(i, i + len(passage)))
                    names |= held
        out.append((len(found), len(hit), sorted(str(n) for n in names if n is not None)))
    return out


def test_passages_equal_brute_force(spark):
    items = [(i, prose(i, 12 + i)) for i in range(8)] + [(8, "solo"), (9, "Two Words"), (10, None), (11, " ... "), (12, prose(1, 13)), (None, prose(30, 15))]
    leak = words(items[3][1])
    texts = [
        prose(50, 200), f"{prose(51, 50)} {items[2][1].upper()} {prose(52, 50)}", " ".join(leak[:10]), " ".join(leak[:9]),
        ", ".join(leak) + " " + "; ".join(leak), "a solo flight of two  words", items[1][1], items[13][1], None, "",
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in find_passages(documents(spark, texts), benchmark).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(len(texts))] == brute_force(texts, items)
    assert [(s.start, s.end) for s in found[2].spans] == [(0, 10)]


def test_clean_rows_stay_whatever_their_ids(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "another text")], "item_id long, text string")
    left = without_passages(docs, benchmark)
    assert left.columns == docs.columns
    assert left.count() == docs.count() - 1 and left.where("text = 'another text'").isEmpty()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["a b c", None])
    assert sorted((r.n_words, r.n_hit, r.items) for r in find_passages(docs, none).collect()) == [(0, 0, []), (3, 0, [])]
    assert find_passages(spark.createDataFrame([], SCHEMA), none).collect() == []
