"""Exact copies: the row that stays, colliding digests, and documents that arrive later."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from llm.corpus import SCHEMA, documents, odd_documents
from tillroll.llm.exact_dedup import group_copies, sha256, update_digests


def check(rows, found):
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    expected = [(r.doc_id, largest[r.text or ""], len(groups[r.text or ""]), hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(sha256(text), 1, 1), lambda text: F.lit("same").cast("binary")])
def test_groups_hold_equal_texts_even_if_digests_collide(spark, tmp_path, digest):
    docs = odd_documents(spark).unionByName(documents(spark, [f"text {i % 40}" for i in range(200)], first_id=100))
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    check(docs.collect(), group_copies(spark, str(tmp_path / "docs"), str(tmp_path / "state"), digest=digest).collect())


def test_later_files_join_earlier_groups(spark, tmp_path):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    first, later = documents(spark, ["a", "b", "a"]), documents(spark, ["b", "c"], first_id=10)
    first.write.parquet(path)
    check(first.collect(), group_copies(spark, path, state).collect())
    later.write.mode("append").parquet(path)
    check(first.collect() + later.collect(), group_copies(spark, path, state).collect())
    assert update_digests(spark, path, state).count() == 3


def test_an_empty_table_has_no_groups(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert group_copies(spark, str(tmp_path / "docs"), str(tmp_path / "state")).collect() == []
