"""Repeated lines and passages: what is found, where it lies and what is left."""

import random
import re

from llm.corpus import SCHEMA, documents, odd_documents, prose
from tillroll.llm.passage_dedup import repeated_passages, without_repeats

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_in(docs, **options):
    """Texts of the repeated passages and of the repeated lines, by document."""
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    passages, lines = {}, {}
    for r in repeated_passages(docs, **options).collect():
        (passages if r.passage else lines).setdefault(r.doc_id, []).append((r.start, texts[r.doc_id][r.start : r.end].decode(), r.n_words, r.first_id))
    return {i: sorted(p) for i, p in passages.items()}, {i: sorted(p) for i, p in lines.items()}


def test_pasted_passages_are_found_to_their_last_word(spark):
    rng = random.Random(3)
    passages = [re.sub("[.,]", "", prose(i, rng.randint(50, 80), 3000)) for i in range(80)]
    texts = [f"{prose(1000 + i, 40, 3000)} before{i} {p} after{i} {prose(2000 + i, 40, 3000)}" for i, p in enumerate(passages)]
    texts += [f"{prose(3000 + i, 30, 3000)} earlier{i} {p.upper()}\nlater{i} {prose(4000 + i, 30, 3000)}" for i, p in enumerate(passages)]
    found, lines = found_in(documents(spark, texts))
    assert lines == {} and all(i >= 80 for i in found)
    exact = sum([(text, n, first) for _, text, n, first in found.get(80 + i, [])] == [(p.upper(), len(p.split()), i)] for i, p in enumerate(passages))
    assert len(found) == 80 and exact >= 78


def test_repeated_lines_equal_a_plain_search(spark):
    rng = random.Random(5)
    lines = ["Read more", "© Example", "a", "A", "b, c", "B c!", "...", ""] + [prose(i, rng.randint(1, 12)) for i in range(60)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12))) for _ in range(120)]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        at = 0
        for line in text.split("\n"):
            words = list(WORD.finditer(line))
            if words:
                unit = tuple(w[0].lower() for w in words)
                if unit in seen:
                    start = at + len(line[: words[0].start()].encode())
                    expected.setdefault(i, []).append((start, line[words[0].start() : words[-1].end()], len(words), seen[unit]))
                seen.setdefault(unit, i)
            at += len(line.encode()) + 1
    assert found_in(documents(spark, texts))[1] == expected


def test_documents_with_one_id_keep_their_own_text(spark):
    passage, own = prose(1, 60, 3000), prose(2, 80, 3000)
    rows = [(1, passage, "en", "s", 1, 1, "x"), (2, f"{passage} {prose(3, 9)}", "en", "s", 1, 1, "x"), (2, own, "en", "s", 1, 1, "x")]
    left = {(r.doc_id, r.text) for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (1, passage) in left and (2, own) in left and len(left) == 3


def test_what_repeats_within_a_document_stays_once(spark):
    line = prose(1, 30)
    (left,) = without_repeats(documents(spark, ["\n".join([line] * 50)])).collect()
    assert left.text.startswith(line.rstrip(".,")) and len(WORD.findall(left.text)) == 30


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    left = without_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    # Of equal lines one is left over all documents. Rows that repeat id and text count as one.
    texts = [r.text for r in left.collect()]
    assert texts.count("one") == 1 and texts.count(None) == [r.text for r in docs.collect()].count(None)
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
