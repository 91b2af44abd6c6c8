"""Vectorised word scanning against regular expressions."""

import re

import numpy as np
import pyarrow as pa
import pytest

from llm.corpus import ODD_TEXTS, prose
from tillroll.llm.words import PUNCTUATION, SPACES, scan, shingles, small_batches

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
TEXTS = [*ODD_TEXTS, "x" * 300_000 + " tail", prose(1, 500), "Word", "word", "no.space,here", "", "end"]


@pytest.mark.parametrize("flags, pattern", [(SPACES, rb"[^\x20\x09-\x0D]+"), (PUNCTUATION, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_words_equal_those_of_the_pattern(flags, pattern):
    column = pa.array(["before", *TEXTS])[1:]
    words = scan(column, flags)
    hashes = {}
    for i, text in enumerate(TEXTS):
        expected = re.findall(pattern, (text or "").encode().translate(LOWER))
        found = range(words.rows[i], words.rows[i + 1])
        assert [words.data[words.starts[k] : words.ends[k]].tobytes().translate(LOWER) for k in found] == expected
        for k, word in zip(found, expected, strict=True):
            assert hashes.setdefault(word, words.hashes[k]) == words.hashes[k]
    assert len(set(hashes.values())) == len(hashes)


def test_shingles_stay_within_their_text():
    words = scan(pa.array(["a b c", "b c", "a"]), SPACES)
    keys, whole = shingles(words, 2)
    assert whole.tolist() == [True, True, False, True, False, False]
    assert keys[1] == keys[3] and keys[0] != keys[1]


def test_batches_are_cut_by_size_and_keep_every_row():
    batch = pa.record_batch({"text": ["x" * 10, None, "y" * 100, "", "z" * 10, "w" * 10]})
    parts = list(small_batches([batch], "text", 25))
    assert [t for p in parts for t in p.column("text").to_pylist()] == batch.column("text").to_pylist()
    assert max(sum(len(t or "") for t in p.column("text").to_pylist()) for p in parts if p.num_rows > 1) <= 25
    assert np.all([p.num_rows for p in parts])
