"""Ranked lexical search over an index that is ordered by document length.

A score depends on how often a term occurs in a document (``tf``) and on the
document's length, as a whole number ``m``. The index therefore keeps the
documents of equal ``m`` together, as a stratum. Within a stratum the postings
of a term are ordered by ``tf``, highest first. As ``m`` is fixed there, what an
occurrence count is worth is computed once per ``tf``, and the first posting of
each term bounds what any document of the stratum can score.

A search visits strata by falling bounds and passes over those that cannot
reach an item's current best results. All documents are in the index, and the
results are exact.

Tasks index the documents that they read, some megabytes of text at a time, so
texts are never shuffled and one length that many documents share is no hot
spot.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.words import PUNCTUATION, scan, small_batches
from tillroll.plans.storage import work_dir

#: Text and documents that are indexed together, about.
SEGMENT_BYTES = 16 << 20
SEGMENT_DOCS = 1 << 14
#: Strata among which a task chooses the order of its visits.
_SORTED = 256
#: Different terms of the items that one pass over the index looks for.
BLOCK_TERMS = 200_000
#: Postings that are added up at once.
_AT_ONCE = 1 << 21
_INDEX = "m long, docs array<long>, terms binary, ends binary, places binary, times binary"


def _strata(ids: pa.Array, terms: np.ndarray, row: np.ndarray, m: np.ndarray) -> Iterator[dict]:
    """The documents of one segment by ``m``. ``terms`` and ``row`` have an entry per word of the segment."""
    order = np.lexsort((row, terms))
    terms, row = terms[order], row[order]
    first = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])])
    times = np.diff(np.r_[first, len(terms)])
    terms, row = terms[first], row[first]
    order = np.lexsort((-times, terms, m[row]))
    terms, row, times = terms[order], row[order], times[order]
    by_length = np.argsort(m, kind="stable")
    lengths, starts = np.unique(m[by_length], return_index=True)
    cuts = np.searchsorted(m[row], lengths)
    place = np.empty(len(m), np.int64)
    for length, docs, part in zip(lengths, np.split(by_length, starts[1:]), np.split(np.arange(len(row)), cuts[1:]), strict=True):
        place[docs] = np.arange(len(docs))
        held, begin = np.unique(terms[part], return_index=True)
        yield {
            "m": int(length), "docs": ids.take(pa.array(docs)).to_pylist(), "terms": held.tobytes(), "ends": np.r_[begin[1:], len(part)].astype(np.int32).tobytes(),
            "places": place[row[part]].astype(np.int32).tobytes(), "times": times[part].astype(np.int32).tobytes(),
        }


class LexicalIndex:
    """A stored index, with the number of documents that have terms and of all terms in them."""

    def __init__(self, spark: SparkSession, location: str):
        self.strata = spark.read.schema(_INDEX).parquet(f"{location}/strata")
        self.n_docs, self.n_terms = spark.read.parquet(f"{location}/totals").first()

    def search(self, items: DataFrame, top: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
        """The ``top`` documents for each item: ``id_col``, ``rank``, ``doc_id`` and ``score``.

        Equal scores rank by ascending document id, a document without an id
        last. Only scores above 0 count, so an item without known terms has no
        results. Items that repeat both id and text count once; if only the
        id repeats, each text has results of its own.

        Items are sent to the tasks in blocks of a limited number of terms;
        every block reads the index twice.
        """
        items = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text")).distinct()
        found = [self._search_block(block, top, items) for block in _item_blocks(items)]
        ranked = found[0]
        for more in found[1:]:
            ranked = ranked.unionByName(more)
        return ranked.select(F.col("item").alias(id_col), "rank", "doc_id", "score")

    def _documents_with(self, terms: np.ndarray) -> np.ndarray:
        """How many documents hold each of ``terms``."""
        wanted = self.strata.sparkSession.sparkContext.broadcast(terms)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(wanted.value), np.int64)
            for batch in batches:
                for held, ends in zip(batch.column("terms"), batch.column("ends"), strict=True):
                    at, mine = _common(wanted.value, np.frombuffer(held.as_buffer(), np.uint64))
                    ends = np.frombuffer(ends.as_buffer(), np.int32)
                    total[at] += np.diff(ends, prepend=0)[mine]
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

        counts = self.strata.select("terms", "ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
        found = np.zeros(len(terms), np.int64)
        found[counts["term"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
        return found

    def _search_block(self, block: tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray], top: int, items: DataFrame) -> DataFrame:
        """Search for the items of one block: their ids, and per item and different term the item's number, the term and its count."""
        names, item, term, repeats = block
        terms, of_pair = np.unique(term, return_inverse=True)
        documents = self._documents_with(terms)
        weight = np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * int(n) + 1))) for n in documents], np.int64)
        order = np.argsort(of_pair, kind="stable")
        value = (weight[of_pair] * repeats)[order].astype(float)
        sent = items.sparkSession.sparkContext.broadcast((terms, np.searchsorted(of_pair[order], np.arange(len(terms) + 1)), item[order], value, len(names)))

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = _Best(sent.value[4], top)
            for rows in (batch.slice(i, _SORTED) for batch in batches for i in range(0, batch.num_rows, _SORTED)):
                strata = [_Stratum(rows.slice(i, 1), *sent.value) for i in range(rows.num_rows)]
                for stratum in sorted(strata, key=lambda s: -s.bounds.max(initial=0)):
                    stratum.visit(results)
            yield pa.RecordBatch.from_arrays([pa.array(results.item), pa.array(results.doc, pa.int64(), mask=results.no_id), pa.array(results.score)], names=["number", "doc_id", "score"])

        local = self.strata.mapInArrow(best, "number long, doc_id long, score long").withColumn("part", F.spark_partition_id() % 64)
        by_score = (F.desc("score"), F.asc_nulls_last("doc_id"))
        # Two steps, so that no task gets the results of all others for an item.
        for keys in (["number", "part"], ["number"]):
            local = local.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*by_score))).where(F.col("rank") <= top)
        known = items.sparkSession.createDataFrame([(i, name) for i, name in enumerate(names)], f"number long, item {items.schema['item'].dataType.simpleString()}")
        return local.join(F.broadcast(known), "number")


def _common(wanted: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the common values in two sorted arrays without repeats."""
    if not len(held) or not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
    mine = np.flatnonzero(held[at] == wanted)
    return mine, at[mine]


class _Best:
    """The best results so far of every item, and the score that a new one must reach."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.no_id = np.zeros(0, bool)

    def add(self, item: np.ndarray, doc: np.ndarray, no_id: np.ndarray, score: np.ndarray) -> None:
        item, doc, no_id, score = np.r_[self.item, item], np.r_[self.doc, doc], np.r_[self.no_id, no_id], np.r_[self.score, score]
        order = np.lexsort((doc, no_id, -score, item))
        starts = np.searchsorted(item[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - starts[item[order]]
        last = order[rank == self.top - 1]
        self.least[item[last]] = score[last]
        kept = order[rank < self.top]
        self.item, self.doc, self.no_id, self.score = item[kept], doc[kept], no_id[kept], score[kept]


class _Stratum:
    """Documents of equal ``m``, and where the postings of the terms lie that the items ask for."""

    def __init__(self, row: pa.RecordBatch, terms: np.ndarray, pairs: np.ndarray, item: np.ndarray, value: np.ndarray, n_items: int):
        self.row, self.m = row, row.column("m")[0].as_py()
        mine, at = _common(terms, self._held("terms", np.uint64))
        ends = self._held("ends", np.int32)
        begin = np.r_[0, ends[:-1]][at]
        # One entry per item and term that the stratum holds.
        n = np.diff(pairs)[mine]
        which = np.repeat(np.arange(len(mine)), n)
        pair = np.repeat(pairs[mine] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        self.item, self.value = item[pair], value[pair]
        self.begin, self.length = begin[which], (ends[at] - begin)[which]
        most = self._worth(self._held("times", np.int32)[begin])[which]
        self.bounds = np.bincount(self.item, self.value * most, n_items)

    def _held(self, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(self.row.column(name)[0].as_buffer(), kind)

    def _worth(self, times: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences are worth at this length."""
        times = times.astype(np.int64)
        return (1_000_000_000 * times // (1000 * times + 12 * self.m)).astype(float)

    def visit(self, results: _Best) -> None:
        """Score all documents for the items that may find a better one here."""
        hopeful = np.flatnonzero(self.bounds >= results.least)
        if not len(hopeful):
            return
        docs = self.row.column("docs")[0].values
        no_id = docs.is_null().to_numpy(zero_copy_only=False)
        ids = docs.fill_null(0).to_numpy(zero_copy_only=False)
        places = self._held("places", np.int32)
        # Computed once for each occurrence count, which many postings share.
        different, of_posting = np.unique(self._held("times", np.int32), return_inverse=True)
        worth = self._worth(different)
        number = np.full(len(self.bounds), -1)
        number[hopeful] = np.arange(len(hopeful))
        chosen = np.flatnonzero(number[self.item] >= 0)
        chosen = chosen[np.argsort(number[self.item[chosen]], kind="stable")]
        work = np.bincount(number[self.item[chosen]], self.length[chosen], len(hopeful)) + len(ids)
        cuts = np.flatnonzero(np.diff(np.cumsum(work) // _AT_ONCE)) + 1
        for some in np.split(np.arange(len(hopeful)), cuts):
            pair = chosen[slice(*np.searchsorted(number[self.item[chosen]], [some[0], some[-1] + 1]))]
            n = self.length[pair]
            posting = np.repeat(self.begin[pair] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            cell = np.repeat((number[self.item[pair]] - some[0]) * len(ids), n) + places[posting]
            score = np.bincount(cell, np.repeat(self.value[pair], n) * worth[of_posting[posting]], len(some) * len(ids))
            good = np.flatnonzero(score >= np.repeat(results.least[hopeful[some]], len(ids)))
            if len(good):
                doc = good % len(ids)
                results.add(hopeful[some[good // len(ids)]], ids[doc], no_id[doc], score[good].astype(np.int64))


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """The items' different terms with their counts, in blocks of about ``BLOCK_TERMS`` terms."""
    id_type = items.schema["item"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = scan(batch.column("text"), PUNCTUATION)
            for i in range(batch.num_rows):
                terms, n = np.unique(words.hashes[words.rows[i] : words.rows[i + 1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([batch.column("item").slice(i, 1), pa.array([terms.tobytes()], pa.binary()), pa.array([n.astype(np.int64).tobytes()], pa.binary())], names=["item", "terms", "n"])

    names, terms, n = [], [], []
    for row in items.mapInArrow(split, f"item {id_type}, terms binary, n binary").toLocalIterator():
        names.append(row["item"])
        terms.append(np.frombuffer(row["terms"], np.uint64))
        n.append(np.frombuffer(row["n"], np.int64))
        if sum(map(len, terms)) >= BLOCK_TERMS:
            yield names, np.repeat(np.arange(len(names)), [len(t) for t in terms]), np.concatenate(terms), np.concatenate(n)
            names, terms, n = [], [], []
    yield names, np.repeat(np.arange(len(names)), [len(t) for t in terms]), np.concatenate([np.zeros(0, np.uint64), *terms]), np.concatenate([np.zeros(0, np.int64), *n])


def write_index(docs: DataFrame, location: str, id_col: str = "doc_id", text_col: str = "text") -> LexicalIndex:
    """Index all whole texts of ``docs`` under ``location``, a folder that must not exist yet.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    Null texts have none; documents without terms are not stored. Rows that
    repeat an id stay separate documents. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        for batch in small_batches(batches, "text"):
            n = np.diff(scan(batch.column("text"), PUNCTUATION).rows)
            n_docs, n_terms = n_docs + int((n > 0).sum()), n_terms + int(n.sum())
        yield pa.RecordBatch.from_pydict({"n_docs": [n_docs], "n_terms": [n_terms]})

    totals = texts.select("text").mapInArrow(count, "n_docs long, n_terms long")
    totals.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals.columns)).write.parquet(f"{location}/totals")
    n_docs, n_terms = spark.read.parquet(f"{location}/totals").first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, rows, n, held = [], [], [], [], 0

        def segment() -> Iterator[pa.RecordBatch]:
            counts = np.concatenate(n)
            m = 75 + 25 * counts * n_docs // n_terms
            for stratum in _strata(pa.concat_arrays(ids), np.concatenate(terms), np.repeat(np.arange(len(counts)), counts), m):
                yield pa.RecordBatch.from_pylist([stratum], schema=arrow)

        for batch in small_batches(batches, "text"):
            words = scan(batch.column("text"), PUNCTUATION)
            count = np.diff(words.rows)
            has_terms = count > 0
            ids.append(batch.column("id").filter(pa.array(has_terms)))
            terms.append(words.hashes)
            n.append(count[has_terms])
            held += len(words.data)
            if held >= SEGMENT_BYTES or sum(map(len, n)) >= SEGMENT_DOCS:
                yield from segment()
                ids, terms, n, held = [], [], [], 0
        if sum(map(len, terms)):
            yield from segment()

    arrow = pa.schema([("m", pa.int64()), ("docs", pa.list_(pa.int64())), *((name, pa.binary()) for name in ("terms", "ends", "places", "times"))])
    texts.mapInArrow(index, _INDEX).write.parquet(f"{location}/strata")
    return LexicalIndex(spark, location)


def documents_for_items(spark: SparkSession, source: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = write_index(spark.read.parquet(f"{source}/documents.parquet"), f"{work_dir(spark)}/lexical-index-{uuid.uuid4().hex}")
    return index.search(spark.read.parquet(f"{source}/benchmark.parquet"))
