"""Removing lines and passages that repeat earlier ones, within and across documents.

Texts are compared by digests of units, without case, punctuation and white
space. Of equal units the earliest, by document id and position, stays; the
others are removed, with their places in the original text on record.

There are two kinds of units. Whole lines are removed wherever they repeat.
For text that was pasted into other text, all words of a document are also cut
into stretches of about ten words, at places that depend only on the words
around them, so that the same passage is cut in the same way wherever it
stands. Where a repeated stretch meets words that do not repeat as a whole, it
is extended by the words that stand beside the earliest occurrence too.
Stretches that touch form a passage, which is removed if it is long enough;
shorter ones are phrases that many texts share by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.filters import key_filter, passes
from tillroll.llm.words import PUNCTUATION, Words, mix, ordered_hash, scan, shingles, small_batches
from tillroll.plans.storage import checkpointed

#: A stretch begins where a word pair's hash is the smallest among so many on either side.
_REACH = 4
#: Words beside a stretch that are compared; few stretches are longer.
_BESIDE = 24
_LINE = np.uint64(0x11BE)


@dataclass
class _Units:
    """Lines, then stretches: index of the first word, number of words, digest, and the place as one hash."""

    first: np.ndarray
    size: np.ndarray
    digest: np.ndarray
    place: np.ndarray
    row: np.ndarray
    n_lines: int


def _line_starts(words: Words) -> np.ndarray:
    """Index of the first word of every line."""
    seen = np.concatenate([[0], np.cumsum(words.data == ord("\n"), dtype=np.int32)])
    first = np.concatenate([[True], seen[words.starts[1:]] > seen[words.ends[:-1]]])
    first[words.rows[:-1][np.diff(words.rows) > 0]] = True
    return np.flatnonzero(first)


def _stretch_starts(words: Words) -> np.ndarray:
    """Index of the first word of every stretch."""
    pair, whole = shingles(words, 2)
    pair[~whole] = np.uint64(0xFFFFFFFFFFFFFFFF)
    first = whole.copy()
    row = words.row_of_word()
    for k in range(1, _REACH + 1):
        same = row[k:] == row[:-k]
        first[k:] &= ~same | (pair[k:] < pair[:-k])
        first[:-k] &= ~same | (pair[:-k] <= pair[k:])
    first[words.rows[:-1][np.diff(words.rows) > 0]] = True
    return np.flatnonzero(first)


def _units(words: Words, key: np.ndarray) -> _Units:
    kinds = [_line_starts(words), _stretch_starts(words)]
    first = np.concatenate(kinds)
    size = np.concatenate([np.diff(np.append(starts, len(words.starts))) for starts in kinds])
    digest = np.concatenate([mix(ordered_hash(words.hashes, starts)) for starts in kinds])
    digest[: len(kinds[0])] = mix(digest[: len(kinds[0])] ^ _LINE)
    row = words.row_of_word()[first]
    return _Units(first, size, digest, mix(key[row].view(np.uint64) ^ mix((first - words.rows[row]).astype(np.uint64))), row, len(kinds[0]))


def _beside(values: np.ndarray, at: np.ndarray, step: int, row: tuple[np.ndarray, np.ndarray], given: np.ndarray) -> pa.Array:
    """For every index in ``at`` the values from there on, going by ``step``, as bytes; null where not ``given``.

    Beyond the limits of the ``row``, the values are 0.
    """
    low, high = (limit[given, None] for limit in row)
    index = at[given, None] + step * np.arange(_BESIDE)
    table = np.where((index >= low) & (index < high), values[np.clip(index, 0, len(values) - 1)], 0).astype(np.int32)
    offsets = np.r_[0, np.cumsum(given)].astype(np.int32) * (4 * _BESIDE)
    return pa.Array.from_buffers(pa.binary(), len(given), [pa.array(given).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(table)])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend stretches by the words that also stand beside the earliest occurrence."""
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        word, stop, start, end = (columns[name].to_numpy().copy() for name in ("word", "stop", "start", "end"))
        for side in ("left", "right"):
            known = np.flatnonzero(columns[side].is_valid().to_numpy(zero_copy_only=False) & columns[f"first_{side}"].is_valid().to_numpy(zero_copy_only=False))
            if not len(known):
                continue
            table = lambda name: np.frombuffer(b"".join(columns[name].take(pa.array(known)).to_pylist()), np.int32).reshape(len(known), _BESIDE)
            here, there = table(side), table(f"first_{side}")
            more = np.cumprod((here == there) & (here != 0), axis=1).sum(axis=1)
            grown = more > 0
            at = table(f"{side}_at")[grown, more[grown] - 1] - 1
            if side == "left":
                word[known] -= more
                start[known[grown]] = at
            else:
                stop[known] += more
                end[known[grown]] = at
        yield pa.RecordBatch.from_arrays([columns["id"], columns["key"], pa.array(word), pa.array(stop), pa.array(start), pa.array(end), columns["first_id"]], names=["id", "key", "word", "stop", "start", "end", "first_id"])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and a hash of both, ``key``, which tells documents apart."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)).alias("key"), F.col(text_col).alias("text"))


def _repeats(texts: DataFrame, min_words: int) -> DataFrame:
    """What to remove: ``id``, ``key``, ``start``, ``end``, ``n_words``, ``first_id`` and ``passage``, false for a line."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = scan(batch.column("text"), PUNCTUATION)
            if len(words.starts):
                units = _units(words, batch.column("key").to_numpy())
                rows = [batch.column("id").take(pa.array(units.row)), pa.array((units.first - words.rows[units.row]).astype(np.int32)), pa.array(units.place.view(np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array(units.digest.view(np.int64)), *rows], names=["digest", "id", "word", "place"])

    every = texts.mapInArrow(places, "digest long, id long, word int, place long")
    groups = every.groupBy("digest").agg(F.min(F.struct("id", "word", "place")).alias("first"), F.min("place").alias("low"), F.max("place").alias("high"))
    groups = checkpointed(groups.where("low != high").select("digest", F.col("first.id").alias("first_id"), F.col("first.place").alias("first_place")))
    repeated, earliest = key_filter(groups.select("digest")), key_filter(groups.select("first_place"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = scan(batch.column("text"), PUNCTUATION)
            if not len(words.starts):
                continue
            units = _units(words, batch.column("key").to_numpy())
            again = np.append(passes(repeated.value, units.digest), False)
            kept = np.flatnonzero(again)
            first, last, row = units.first[kept], units.first[kept] + units.size[kept], units.row[kept]
            limits = low, high = words.rows[row], words.rows[row + 1]
            line, early = kept < units.n_lines, passes(earliest.value, units.place[kept])
            # Places in the text, one higher so that 0 can stand for no word.
            offset = words.offsets[:-1][words.row_of_word()] - 1
            starts, ends = words.starts - offset, words.ends - offset
            hashes = (words.hashes >> np.uint64(32)).astype(np.uint32).view(np.int32) | 1
            arrays = [
                batch.column("id").take(pa.array(row)), batch.column("key").take(pa.array(row)), pa.array(units.digest[kept].view(np.int64)), pa.array(units.place[kept].view(np.int64)),
                pa.array(line), pa.array(first - low), pa.array(last - low), pa.array(starts[first] - 1), pa.array(ends[last - 1] - 1),
            ]
            for at, step, places_at, more, next_to in ((first - 1, -1, starts, first > low, kept - 1), (last, 1, ends, last < high, kept + 1)):
                edge = ~line & more & ~again[next_to]
                arrays += [_beside(hashes, at, step, limits, edge | ~line & more & early), _beside(places_at, at, step, limits, edge)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "key", "digest", "place", "line", "word", "stop", "start", "end", "left", "left_at", "right", "right_at"])

    schema = "id long, key long, digest long, place long, line boolean, word long, stop long, start long, end long, left binary, left_at binary, right binary, right_at binary"
    found = checkpointed(texts.mapInArrow(occurrences, schema).join(groups, "digest"))
    again = found.where("place != first_place")
    lines = again.where("line").select("id", "key", "start", "end", (F.col("stop") - F.col("word")).alias("n_words"), "first_id", F.lit(False).alias("passage")).distinct()

    edges = again.where("not line and (left_at is not null or right_at is not null)")
    first = found.where("place = first_place and not line").groupBy("digest").agg(F.max("left").alias("first_left"), F.max("right").alias("first_right"))
    reached = edges.select("id", "key", "digest", "word", "stop", "start", "end", "first_id", F.when(F.col("left_at").isNotNull(), F.col("left")).alias("left"), "left_at", F.when(F.col("right_at").isNotNull(), F.col("right")).alias("right"), "right_at")
    reached = reached.join(first, "digest").mapInArrow(_extended, "id long, key long, word long, stop long, start long, end long, first_id long")
    inner = again.where("not line and left_at is null and right_at is null").select("id", "key", "word", "stop", "start", "end", "first_id")
    stretches = reached.unionByName(inner).groupBy("id", "key", "word").agg(F.max_by(F.struct("start", "end", "first_id"), "stop").alias("unit"), F.max("stop").alias("stop"))

    in_order = Window.partitionBy("id", "key").orderBy("word")
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = stretches.withColumn("apart", F.coalesce(F.col("word") > before, F.lit(True)).cast("int"))
    run = apart.withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    passages = run.groupBy("id", "key", "run").agg(
        F.min("unit.start").alias("start"), F.max("unit.end").alias("end"), (F.max("stop") - F.min("word")).alias("n_words"), F.min_by("unit.first_id", "word").alias("first_id")
    )
    return lines.unionByName(passages.where(F.col("n_words") >= min_words).drop("run").withColumn("passage", F.lit(True)))


def repeated_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line or passage to remove: ``id_col``, ``start``, ``end``, ``n_words``, ``first_id`` and ``passage``.

    ``start`` and ``end`` are offsets in the UTF-8 bytes of the original text;
    ``first_id`` is the document with the earliest occurrence. Lines
    (``passage`` is false) are listed whatever their length, passages from
    ``min_words`` words on; a line within a passage is listed too. Null and
    empty texts have no units. A null id ranks before all others. Rows that
    repeat both an id and a text cannot be told apart and count as one
    occurrence. Other columns are ignored.
    """
    return _repeats(_keyed(docs, id_col, text_col), min_words).select(F.col("id").alias(id_col), "start", "end", "n_words", "first_id", "passage")


def without_repeats(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all repeated lines and passages cut out of their texts; all rows and columns stay.

    Documents that share an id but not their text keep what is their own.
    """

    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list | None) -> str | None:
        if text is None or spans is None:
            return text
        raw, at, parts = text.encode(), 0, []
        for span in spans:
            parts.append(raw[at : max(at, span["start"])])
            at = max(at, span["end"])
        return b"".join([*parts, raw[at:]]).decode()

    spans = _repeats(_keyed(docs, id_col, text_col), min_words).groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    joined = docs.join(spans, F.xxhash64(docs[id_col].cast("long"), docs[text_col]) == spans["key"], "left")
    return joined.select(*(cut(docs[name], spans["spans"]).alias(name) if name == text_col else docs[name] for name in docs.columns))


def document_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What every document repeats of earlier ones, and whether it is ``kept`` as it is but for short lines."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    places = F.array_sort(F.collect_list(F.struct("start", "end", "n_words", "first_id", "passage")))
    found = repeated_passages(docs).groupBy("doc_id").agg(places.alias("repeats"))
    joined = docs.select("doc_id").join(found, "doc_id", "left")
    return joined.select("doc_id", (~F.coalesce(F.exists("repeats", lambda r: r.passage), F.lit(False))).alias("kept"), "repeats")
