"""The manifest's digests and proofs against a tree built level by level."""

import hashlib

from pyspark.sql import functions as F

from llm.corpus import SCHEMA, documents, odd_documents
from tillroll.llm.merkle import check_copies, fold, manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The root, and per leaf its siblings' digests from leaf to root."""
    level, at = list(leaves), [[i] for i in range(len(leaves))]
    siblings = [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + 16] for i in range(0, len(level), 16)]
        for i, path in enumerate(at):
            run, k = runs[path[-1] // 16], path[-1] % 16
            siblings[i] += run[:k] + run[k + 1 :]
            path.append(path[-1] // 16)
        level = [h(*run) for run in runs]
    return level[0], siblings


def expected(rows):
    """Per row: leaf, subroot, root and digest of the proof, in the order of source and id."""
    rows = sorted((r for r in rows), key=lambda r: ((r.source or "").encode(), r.source is not None, r.doc_id is not None, r.doc_id or 0, h(*map(framed, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))))
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append(h(*map(framed, (r.doc_id, r.source, r.lang, r.n_chars, r.text))))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree(sources[s]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    found = []
    for s, more in zip(order, above, strict=True):
        subroot, siblings = trees[s]
        found += [(leaf, subroot, root, h(*own, *more)) for leaf, own in zip(sources[s], siblings, strict=True)]
    return sorted(found)


def checked(docs, copy="text"):
    return check_copies(docs.withColumn("copy_", F.expr(copy)), "copy_").collect()


def found(rows):
    return sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows)


def test_digests_equal_a_plain_tree_over_several_blocks(spark):
    # One source has more leaves than a task takes at once, and one more than a full tree.
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"), F.lit("en").alias("lang"),
        F.expr("case when id < 4097 then 'big' when id < 4400 then 'é' when id < 4416 then '' when id = 4416 then null else 'z' end").alias("source"), F.lit(7).alias("n_chars"),
    )
    rows = checked(docs)
    assert found(rows) == expected(docs.collect())
    assert all(r.verified and r.folded_root == r.root for r in rows)


def test_a_changed_copy_leads_to_another_root(spark):
    docs = documents(spark, [f"Text {i}" for i in range(40)])
    rows = {r.doc_id: r for r in checked(docs, "if(doc_id in (3, 17), lower(text), text)")}
    assert {i for i, r in rows.items() if not r.verified} == {3, 17}
    assert found(rows.values()) == expected(docs.collect())


def test_odd_rows_single_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = checked(docs)
    assert found(rows) == expected(docs.collect()) and all(r.verified for r in rows)
    (one,) = checked(documents(spark, [None]))
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == h()
    assert checked(spark.createDataFrame([], SCHEMA)) == []


def test_a_proof_is_all_that_a_check_needs(spark):
    (row,) = manifest(documents(spark, map(str, range(30)))).where("doc_id = 20").collect()
    digest = row.leaf
    for level in row.proof:
        digest = h(level.before, digest, level.after)
    assert digest == row.root
    assert spark.createDataFrame([row]).select(fold(F.col("leaf"), F.col("proof"))).first()[0] == row.root
