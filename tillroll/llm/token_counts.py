"""Token counts of whole texts under a byte-level BPE vocabulary.

Counting needs no token ids from the tokenizer library: the distinct
pre-tokens of a batch lie in one ragged array of symbols, and each round
merges, in every pre-token at the same time, its pair of lowest rank. What is
left of a pre-token is its number of tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.pretokens import UnitCodes, UnitSplitter, vocabulary_text
from tillroll.llm.words import small_batches

# The vocabulary's split pattern: contractions, letters, digits, other signs, white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_REMEMBERED = 400_000


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(hidden)) for b in range(256)]


class MergeTable:
    """Ranked merges as sorted arrays: a pair's key gives its rank and the symbol that replaces it."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        ids = model["vocab"]
        self.size = max(ids.values()) + 1
        self.of_byte = np.array([ids[c] for c in _byte_symbols()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order
        self.result = np.array([ids[a + b] for a, b in pairs], np.int64)[order]

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols that remain of each non-empty piece after all merges."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            joined = (self.keys[at] == key) & (owner[:-1] == owner[1:])
            if not joined.any():
                break
            rank = np.where(joined, self.rank[at], len(self.keys))
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, len(self.keys)], first)
            size = np.diff(np.r_[first, len(owner)])
            chosen = joined & (rank == np.repeat(lowest, size)[:-1])
            # A run such as "aaaa" offers overlapping pairs: take every other one, from the left.
            where = np.flatnonzero(chosen)
            start = np.maximum.accumulate(np.where(np.r_[True, np.diff(where) > 1], where, 0))
            where = where[(where - start) % 2 == 0]
            symbols[where] = self.result[at[where]]
            left = np.ones(len(symbols), bool)
            left[where + 1] = False
            # Pieces without a further merge are finished and leave the arrays.
            live = np.repeat(lowest < len(self.keys), size)
            done = ~live
            lengths[owner[first][lowest == len(self.keys)]] = size[lowest == len(self.keys)]
            keep = left & ~done
            symbols, owner = symbols[keep], owner[keep]
        if len(owner):
            rest, size = np.unique(owner, return_counts=True)
            lengths[rest] = size
        return lengths


class TokenCounter:
    """Counts tokens of texts; remembers the counts of up to a fixed number of distinct units."""

    def __init__(self, vocabulary: str):
        self.units, self.table = UnitSplitter(vocabulary), MergeTable(vocabulary)
        self.split = regex.compile(_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self.codes = UnitCodes(self.units.added)
        self.tokens = np.ones(len(self.units.added), np.int64)

    def _learn(self, units: list[str]) -> None:
        split = [self.split(u) for u in units]
        counts = self.table.counts([piece.encode() for pieces in split for piece in pieces])
        self.tokens = np.r_[self.tokens, np.add.reduceat(counts, np.cumsum([0, *map(len, split[:-1])]))]

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if len(self.codes) > _REMEMBERED:
            self._forget()
        split = [self.units(t) for t in texts]
        unit = self.codes.of([u for units in split for u in units])
        if new := self.codes.take_new():
            self._learn(new)
        total = np.concatenate([[0], np.cumsum(self.tokens[unit])])
        return np.diff(total[np.cumsum([0, *map(len, split)])])


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, the UTF-8 length and the token count of its whole text.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers``
    library (default: in the folder TOKENIZER_DIR). Added tokens spelled out
    in a text count as one token. Null and empty texts have no tokens; null
    and repeated ids are passed on as they are; other columns are ignored.
    """
    rules = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(rules.value)
        for batch in small_batches(batches, "text"):
            tokens = counter(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)


def context_fit_report(spark: SparkSession, source: str, context: int = 1024) -> DataFrame:
    """Token count of every document and whether it exceeds a context of ``context`` tokens."""
    counted = count_tokens(spark.read.parquet(f"{source}/documents.parquet"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context)
