"""Near-copy groups and connected components against brute force."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import tillroll.llm.components
from llm.corpus import SCHEMA, documents, edited, odd_documents, prose
from tillroll.llm.components import connected_components
from tillroll.llm.near_dedup import PLACES, _links_between, near_copies, signatures, without_near_copies
from tillroll.llm.words import mix


def sets(texts, size):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    return out


def components(n, links):
    root = list(range(n))
    for a, b in links:
        a, b = sorted((root[a], root[b]))
        root = [a if r == b else r for r in root]
    return root


@pytest.fixture(scope="module")
def family(spark):
    """A group whose members drift apart, exact copies of one text, and texts on their own."""
    base = prose(3, 120)
    chain = [base]
    for i in range(60):
        chain.append(edited(random.Random(i).choice(chain), i, 0.03))
    return [*chain, *[prose(5, 60)] * 30, *(prose(100 + i, 80) for i in range(20))]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, family, size):
    texts = sets(family, size)
    links = [(i, j) for i in range(len(texts)) for j in range(i) if 100 * len(texts[i] & texts[j]) >= 80 * len(texts[i] | texts[j])]
    found = {r.doc_id: r for r in near_copies(documents(spark, family), size).collect()}
    assert [found[i].component_id for i in range(len(family))] == components(len(family), links)
    assert [found[i].n_shingles for i in range(len(family))] == [len(s) for s in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_odd_rows_have_their_defined_groups(spark):
    docs = odd_documents(spark)
    found = near_copies(docs, 2).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: (r.component_id, r.kept) for r in found if r.doc_id not in (3, None)}
    assert [by_id[i] for i in (0, 1, 2)] == [(0, True), (1, True), (2, True)]
    assert by_id[9] == (9, True) and by_id[10] == (9, False)
    # A row without an id is linked to document 3, the other has no text.
    assert sorted(str((r.component_id, r.kept)) for r in found if r.doc_id is None) == ["(3, False)", "(None, True)"]
    assert near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_one_row_of_each_group_stays(spark, family):
    docs = documents(spark, family)
    groups = {r.doc_id: r.component_id for r in near_copies(docs, 2).collect()}
    left = without_near_copies(docs.unionByName(docs), 2)
    assert left.columns == docs.columns
    assert sorted(groups[r.doc_id] for r in left.collect()) == sorted(set(groups.values()))


def test_signatures_estimate_similarity_better_than_independent_hashes():
    rng = np.random.default_rng(4)
    errors = []
    for _ in range(60):
        element = mix(rng.integers(0, 2**63, 150).astype(np.uint64))
        a, b = element[:125], element[25:]
        lines = signatures(np.repeat([0, 1], 125), np.concatenate([a, b]), 2)
        errors.append((lines[0] == lines[1]).mean() - 100 / 150)
    independent = (100 / 150 * 50 / 150 / PLACES) ** 0.5
    assert abs(np.mean(errors)) < 3 * independent / 60**0.5
    assert np.std(errors) < 0.9 * independent


@pytest.mark.parametrize("hub_links", [1 << 20, 40])
def test_components_of_paths_stars_and_random_links(spark, monkeypatch, hub_links):
    monkeypatch.setattr(tillroll.llm.components, "HUB_LINKS", hub_links)
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(1, 300)]
    links += [(2000 + rng.randrange(400), 2000 + rng.randrange(400)) for _ in range(250)]
    rng.shuffle(links)
    expected = components(2400, links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long").repartition(16)).collect()}
    assert {n: found.get(n, n) for link in links for n in link} == {n: expected[n] for link in links for n in link}
    assert connected_components(spark.range(0).select("id", F.col("id").alias("b"))).collect() == []


def test_very_short_near_copies_share_a_band(spark):
    # Made-up texts of five shingles, one of which takes a place in every six neighbouring ones.
    texts = [" ".join([f"w{n}{n}", *(f"{c}{n}" for c in "abcdefgh")]) for n in (12143, 62992, 63574, 67162)]
    docs = documents(spark, [*texts, *(t.rsplit(" ", 1)[0] for t in texts)])
    assert sorted(r.doc_id % 4 for r in without_near_copies(docs).collect()) == [0, 1, 2, 3]


def test_short_texts_that_share_most_words_are_compared_in_bounded_memory():
    # Blocks as one band of many short texts gives them: two shingles each, one of which all share.
    n = 16_384
    sets = [np.array([7, 100 + i // 2 if i < 8 else 1000 + i], np.uint64) for i in range(2 * n)]
    member = [{"node": i, "root": i, "elements": s.tobytes()} for i, s in enumerate(sets)]
    kind = pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64()), ("elements", pa.binary())]))
    block = pa.RecordBatch.from_arrays([pa.array([member[::2]], kind), pa.array([member[1::2]], kind)], names=["few", "all"])
    tracemalloc.start()
    (found,) = _links_between([block], 80)
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert sorted(zip(*(c.to_pylist() for c in found.columns), strict=True)) == [(0, 1), (2, 3), (4, 5), (6, 7)]


def test_blocks_give_one_link_to_every_similar_group():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.choice(30, rng.integers(1, 14))).astype(np.uint64) for _ in range(400)]
    root = rng.integers(0, 120, 400)
    member = [{"node": i, "root": int(r), "elements": s.tobytes()} for i, (s, r) in enumerate(zip(sets, root, strict=True))]
    kind = pa.list_(pa.struct([("node", pa.int64()), ("root", pa.int64()), ("elements", pa.binary())]))
    (found,) = _links_between([pa.RecordBatch.from_arrays([pa.array([member[:150]], kind), pa.array([member[150:]], kind)], names=["few", "all"])], 80)
    similar = lambda a, b: 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    expected = {(a, root[b]) for a in range(150) for b in range(150, 400) if root[a] != root[b] and similar(a, b)}
    links = list(zip(*(c.to_pylist() for c in found.columns), strict=True))
    assert all(similar(a, b) for a, b in links) and sorted((a, root[b]) for a, b in links) == sorted(expected)
