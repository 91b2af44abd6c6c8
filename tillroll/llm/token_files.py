"""Token ids of a corpus as bit-plane shuffled binary blocks.

A stored corpus is a folder with two Parquet tables:

``chunks``
    One row per chunk of whole documents: ``shard``, ``chunk``, ``first`` (ids
    before it in its shard), ``n_ids``, ``doc_ids``, ``lengths`` and
    ``blocks``. The chunk's ids are cut into blocks of a fixed number of
    unsigned 32-bit ids; a block is transposed into planes, the first holding
    the lowest byte (or bit) of every id, and each plane is compressed with
    zstandard. High planes are nearly constant and take almost no room.
``index``
    One row per chunk: ``shard``, ``chunk``, ``start`` (ids of the whole corpus
    before it) and ``n_ids``, to find the chunks of any range of ids.

Shards, chunks and documents follow ascending document ids or an order of the
caller's, such as that of a shuffled mixture. Documents never cross chunks, so
every chunk is decoded on its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.pretokens import UnitCodes, UnitSplitter, vocabulary_text
from tillroll.llm.words import small_batches
from tillroll.plans.storage import work_dir

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
# Distinct units that an encoder holds, and how many it keeps when it has more or its task ends.
_REMEMBERED = 600_000
_KEPT = 200_000
_JOINED = 50


class UnitEncoder:
    """Token ids of texts from the ``tokenizers`` library, which sees each distinct unit once."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.units = UnitSplitter(vocabulary)
        added = self.units.added
        self.codes = UnitCodes(added)
        self.ids = np.array([self.library.token_to_id(x) for x in added], np.uint32)
        self.starts, self.sizes = np.arange(len(added)), np.ones(len(added), np.int64)

    def keep(self, n: int) -> None:
        """Forget all units but the ``n`` seen first."""
        if len(self.codes) > n:
            self.codes = UnitCodes(islice(self.codes, n))
            self.ids = self.ids[: self.starts[n]].copy()
            self.starts, self.sizes = self.starts[:n].copy(), self.sizes[:n].copy()

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``units`` in a row and the number per unit.

        Units are joined by an added token, at which the library always
        splits: one call returns many units, and the token's id parts them.
        """
        if not self.units.added:
            found = [e.ids for e in self.library.encode_batch_fast(units, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        mark = self.units.added[0]
        texts = [mark.join(units[i : i + _JOINED]) + mark for i in range(0, len(units), _JOINED)]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.library.token_to_id(mark))
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, units: list[str]) -> None:
        ids, sizes = self._encode_units(units)
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(sizes) - sizes]
        self.sizes = np.r_[self.sizes, sizes]
        self.ids = np.r_[self.ids, ids]

    def __call__(self, texts: list[str | None], end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and the number of ids per text; ``end_id`` closes every text."""
        if len(self.codes) > _REMEMBERED:
            self.keep(_KEPT)
        split = [self.units(t) for t in texts]
        unit = self.codes.of([u for units in split for u in units])
        if new := self.codes.take_new():
            self._learn(new)
        sizes = self.sizes[unit]
        ends = np.cumsum(sizes)
        at = np.arange(int(sizes.sum())) + np.repeat(self.starts[unit] - (ends - sizes), sizes)
        ids = self.ids[at]
        text_ends = np.r_[0, ends][np.cumsum([0, *map(len, split)])]
        lengths = np.diff(text_ends)
        if end_id is not None:
            ids = np.insert(ids, text_ends[1:], np.uint32(end_id))
            lengths = lengths + 1
        return ids, lengths


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> UnitEncoder:
    """One encoder per Python worker, so that later tasks profit from the units of earlier ones."""
    return UnitEncoder(vocabulary)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Transpose unsigned 32-bit ids into compressed planes of 1 or 8 bits per id, lowest first."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T
    if plane_bits == 1:
        raw = np.concatenate([np.packbits((plane[None, :] >> np.arange(8, dtype=np.uint8)[:, None]) & 1, axis=1) for plane in raw])
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress(np.ascontiguousarray(plane).tobytes()) for plane in raw]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of one block; 4 planes hold bytes, 32 hold bits."""
    expand = zstandard.ZstdDecompressor().decompress
    raw = np.stack([np.frombuffer(expand(p), np.uint8) for p in planes]) if n_ids else np.zeros((4, 0), np.uint8)
    if len(planes) == 32:
        bits = np.unpackbits(raw, axis=1, count=n_ids).reshape(4, 8, n_ids)
        raw = (bits << np.arange(8, dtype=np.uint8)[None, :, None]).sum(axis=1, dtype=np.uint8)
    return np.ascontiguousarray(raw.T).view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame,
    location: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    end_id: int | None = None,
    plane_bits: int = 8,
    order: list[Column] | None = None,
) -> str:
    """Encode every whole text and store the ids under ``location``, a folder that must not exist yet.

    ``end_id`` closes each document. Null texts are empty and get the end id
    alone. Documents are stored by ascending ``order``, by id if not given, and
    those in equal places by id and text; a null id sorts first. Rows with
    equal ids stay separate documents. Other columns are not stored.
    """
    rules = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    places = {f"place_{i}": column for i, column in enumerate(order or [])}
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *(column.alias(name) for name, column in places.items()))
    rows = rows.repartitionByRange(*(places or ["id"])).sortWithinPartitions(*places, "id", "text").select("id", "text")

    def chunk(number: int, first: int, doc_ids: list, lengths: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(parts)
        blocks = [ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
        row = {
            "shard": TaskContext.get().partitionId(), "chunk": number, "first": first, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": lengths,
            "blocks": [{"n_ids": len(b), "planes": to_planes(b, plane_bits)} for b in blocks],
        }
        return pa.RecordBatch.from_pylist([row], schema=arrow)

    block = pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])
    arrow = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(block))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(rules.value)
        number, first, held = 0, 0, 0
        doc_ids, lengths, parts = [], [], []
        for batch in small_batches(batches, "text", 1 << 20):
            ids, sizes = encoder(batch.column("text").to_pylist(), end_id)
            doc_ids += batch.column("id").to_pylist()
            lengths += sizes.tolist()
            parts.append(ids)
            held += len(ids)
            if held >= CHUNK_IDS:
                yield chunk(number, first, doc_ids, lengths, parts)
                number, first, held = number + 1, first + held, 0
                doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield chunk(number, first, doc_ids, lengths, parts)
        encoder.keep(_KEPT)

    schema = "shard int, chunk int, first long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<struct<n_ids: int, planes: array<binary>>>"
    rows.mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{location}/chunks")

    chunks = docs.sparkSession.read.schema(schema).parquet(f"{location}/chunks").select("shard", "chunk", "first", "n_ids")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("before"))
    chunks.join(shards, "shard").select("shard", "chunk", (F.col("before") + F.col("first")).alias("start"), "n_ids").write.parquet(f"{location}/index")
    return location


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    chunks = spark.read.parquet(f"{location}/chunks").drop("chunk", "n_ids")
    # One row per shard, so the blocks stay where they are read however many chunks there are.
    shards = spark.read.parquet(f"{location}/index").where("chunk = 0").select("shard", "start")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate([from_planes(b["planes"], b["n_ids"]) for b in row["blocks"]] or [np.zeros(0, "<u4")])
                ends = np.cumsum(row["lengths"])
                starts = np.r_[0, ends[:-1]]
                cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends].astype(np.int64) * 4), pa.py_buffer(ids)])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + row["first"] + starts), pa.array(row["lengths"], pa.int64()), cut.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    return chunks.join(shards, "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_digests(spark: SparkSession, source: str, end_id: int = 2) -> DataFrame:
    """Store all documents as token files, read them back, and give each document's place, length and checksum."""
    location = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{source}/documents.parquet"), location, end_id=end_id)
    return read_token_files(spark, location).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
