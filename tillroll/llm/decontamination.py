"""Finding benchmark passages inside documents, word for word.

A benchmark item is a set of windows of consecutive words; a document is
contaminated where it contains a whole window. That is a set join with full
containment, so it suffices to look for one shingle (two neighbouring words)
per window. The shingle that is rarest in the documents is chosen, which keeps
common phrases out of the join. Each match then fixes where the window would
have to lie, and all its words are compared there.

The documents are read twice: to count the items' shingles, and to find the
chosen ones. Both passes drop all other words at once by a bitmap of fixed
size, so nothing that is broadcast grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.filters import key_filter, passes
from tillroll.llm.names import unused
from tillroll.llm.words import PUNCTUATION, mix, scan, shingles, small_batches
from tillroll.plans.storage import checkpointed

SHINGLE = 2


def _item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of all items: word hashes, shingle keys and the ids of the items that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 18):
            words = scan(batch.column("text"), PUNCTUATION)
            keys = {size: shingles(words, size)[0].view(np.int64) for size in range(1, SHINGLE + 1)}
            hashes = words.hashes.view(np.int64)
            owner, content, key = [], [], []
            for i, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
                length = min(window, int(b - a))
                for start in range(a, b - length + 1) if length else ():
                    size = min(SHINGLE, length)
                    owner.append(i)
                    content.append(hashes[start : start + length])
                    key.append(keys[size][start : start + length - size + 1])
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (content, key)]
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(owner, pa.int64())), *lists], names=["item", "words", "keys"])

    rows = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    windows = rows.mapInArrow(cut, "item string, words array<long>, keys array<long>")
    return windows.groupBy("words", "keys").agg(F.collect_set("item").alias("items"))


def _covered(spans: Column) -> Column:
    """Number of positions inside at least one of the half-open ``spans``, which are sorted."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(state["end"], span["end"]).alias("end"))

    return F.aggregate(spans, zero, add)["n"]


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark windows in each document: one row per row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased. An item shorter than ``window`` words is one window; an item
    without words or with a null text has none. Returns the id, ``n_words``,
    ``n_hit`` (words inside any window), ``items`` (ids, as strings, of the
    items with a window here; a null id is left out) and ``spans`` (where the
    windows lie, as word positions). Documents without words get zeros and
    empty lists; repeated rows are reported once each; other columns are
    ignored.
    """
    windows = checkpointed(_item_windows(items, item_col, item_text_col, window))
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    wanted = key_filter(windows.select(F.explode("keys")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = scan(batch.column("text"), PUNCTUATION)
            for size in sizes:
                keys, whole = shingles(words, size)
                keys, n = np.unique(keys[passes(wanted.value, keys) & whole], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "n"])

    counts = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))

    # A window with a shingle that no document has cannot occur: the inner join and the full count drop it.
    shingle = windows.select("words", "items", F.size("keys").alias("size"), F.posexplode("keys").alias("offset", "key"))
    rarest = F.min(F.struct("n", "key", "offset")).alias("rarest")
    chosen = shingle.join(counts, "key").groupBy("words", "items", "size").agg(rarest, F.count("*").alias("present"))
    chosen = chosen.where("present = size").select(F.col("rarest.key").alias("key"), F.col("rarest.offset").alias("offset"), "words", "items")
    chosen = checkpointed(chosen)
    likely = key_filter(chosen.select("key"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        reach = np.arange(1 - window, window + 1)
        for batch in small_batches(batches, "text"):
            words = scan(batch.column("text"), PUNCTUATION)
            n = batch.num_rows
            rows = row + np.arange(n, dtype=np.int64)
            row += n
            # A row for the document itself, with a key that spreads and matches nothing.
            blank = pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(rows), batch.column("id"), pa.array(np.diff(words.rows)), pa.array(mix(rows.view(np.uint64)).view(np.int64)), *blank], names=names)
            owner = words.row_of_word()
            for size in sizes:
                keys, whole = shingles(words, size)
                at = np.flatnonzero(passes(likely.value, keys) & whole)
                if not len(at):
                    continue
                near = at[:, None] + reach
                inside = (near >= words.rows[owner[at]][:, None]) & (near < words.rows[owner[at] + 1][:, None])
                around = np.where(inside, words.hashes[np.clip(near, 0, len(words.hashes) - 1)], np.uint64(0)).view(np.int64)
                around = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * 2 * window), pa.array(around.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(rows[owner[at]]), batch.column("id").take(pa.array(owner[at])), pa.nulls(len(at), pa.int64()), pa.array(keys[at].view(np.int64)), pa.array(at - words.rows[owner[at]]), around], names=names)

    names = ["row", "id", "n_words", "key", "at", "around"]
    places = texts.mapInArrow(find, f"row long, id {id_type}, n_words long, key long, at long, around array<long>")
    start = F.col("at") - F.col("offset")
    span = F.struct(start.alias("start"), (start + F.size("words")).alias("end"))
    same = F.slice("around", window - F.col("offset"), F.size("words")) == F.col("words")
    matched = places.join(chosen, "key", "left").withColumn("hit", F.coalesce(same, F.lit(False)))
    found = matched.groupBy("row", "id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("hit"), F.col("items")))))).alias("items"),
    )
    return found.select(F.col("id").alias(id_col), "n_words", _covered(F.col("spans")).alias("n_hit"), "items", "spans")


def without_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a window of any item; all columns stay, whatever their ids."""
    (key,) = unused(docs, "key")
    rows = docs.withColumn(key, F.xxhash64(id_col, text_col))
    leaks = find_passages(rows, items, window, key, text_col).where("n_hit > 0").select(key).distinct()
    return rows.join(leaks, key, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document repeats benchmark items, and a digest of the items' ids."""
    found = find_passages(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
