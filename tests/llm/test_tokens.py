"""Token counts and token files against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from llm.corpus import SCHEMA, documents, odd_documents, prose
from tillroll.llm.pretokens import vocabulary_text
from tillroll.llm.token_counts import TokenCounter, count_tokens
from tillroll.llm.token_files import from_planes, read_token_files, to_planes, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library_on_hostile_texts(library):
    rng = random.Random(7)
    pieces = ["a", "e", " ", " ", "\n", "\t", "'s", "é", " ", " ", "\x1c", "\x85", "12", "!?", "<|endoftext|>", "漢", "😀", "\x00", "aaaa", "the", "​", "\r\n", "LL", "́"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(3000)] + ["a" * 3000, "ab" * 900, None]
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert TokenCounter(vocabulary_text(None))(texts).tolist() == expected


def test_count_tokens_keeps_every_row(spark, library):
    docs = odd_documents(spark)
    expected = sorted((r.doc_id or -1, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect()) == expected
    assert count_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_planes_restore_ids(plane_bits):
    for ids in (np.arange(0), np.array([2**32 - 1]), np.random.default_rng(1).integers(0, 60000, 70001)):
        ids = ids.astype("<u4")
        planes = to_planes(ids, plane_bits)
        assert len(planes) == 32 // plane_bits
        assert from_planes(planes, len(ids)).tolist() == ids.tolist()


def test_token_files_hold_all_documents_in_order_of_id(spark, library, tmp_path):
    docs = odd_documents(spark).unionByName(documents(spark, [prose(i, 4000) for i in range(100)], first_id=50))
    write_token_files(docs, str(tmp_path / "tokens"), end_id=2)
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    stored = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert stored == sorted((r.doc_id or -1, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect())


def test_an_empty_table_gives_empty_token_files(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
