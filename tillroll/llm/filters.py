"""A key filter of limited size that tasks use to drop rows before a shuffle.

The filter is a bitmap over the high bits of 64-bit hashes. It never rejects a
key it was built from. It has 32 to 64 places per key, up to a largest size that
can always be broadcast; with still more keys it lets more others through. A
join on the exact keys follows in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smallest and largest number of places, as powers of two.
BITS = (20, 27)
#: Words of the bitmap that reach the driver as one piece, as a power of two.
_PIECE = 13


def _piece(words: pa.Table) -> pa.Table:
    """The words of one piece of the bitmap, ``at`` their places, as bytes."""
    at = words.column("at").to_numpy()
    piece = np.zeros(1 << _PIECE, np.int64)
    piece[at & ((1 << _PIECE) - 1)] = words.column("word").to_numpy()
    return pa.table({"piece": at[:1] >> _PIECE, "words": pa.array([piece.tobytes()], pa.binary())})


def key_filter(keys: DataFrame) -> Broadcast:
    """Broadcast the filter for the values of the only column of ``keys``, a long; it is read twice.

    Tasks combine the places of their keys to words of 64 bits, and those to
    pieces of the bitmap, so the driver gets few rows and holds no more than
    the bitmap's size twice.
    """
    bits = min(max(keys.count() * 32, 1).bit_length(), BITS[1])
    bits = max(bits, BITS[0])
    place = F.shiftrightunsigned(keys.columns[0], 64 - bits)
    words = keys.select(F.shiftright(place, 6).alias("at"), F.expr("1L").alias("one"), place.bitwiseAND(63).cast("int").alias("bit"))
    words = words.select("at", F.expr("shiftleft(one, bit)").alias("word")).groupBy("at").agg(F.bit_or("word").alias("word"))
    pieces = words.groupBy(F.shiftright("at", _PIECE)).applyInArrow(_piece, "piece long, words binary")
    total = np.zeros((1 << (bits - 6 - _PIECE), 1 << _PIECE), np.uint64)
    for row in pieces.collect():
        total[row["piece"]] = np.frombuffer(row["words"], np.uint64)
    return keys.sparkSession.sparkContext.broadcast(total.ravel())


def passes(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be in the filter."""
    place = keys >> np.uint64(64 - (len(words).bit_length() + 5))
    return (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def likely_rows(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose column ``key`` is not among ``keys``; a join on ``key`` should follow."""
    wanted = key_filter(keys.select(F.xxhash64(key)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns(["_hash"]).filter(pa.array(passes(wanted.value, batch.column("_hash").to_numpy().view(np.uint64))))

    return rows.withColumn("_hash", F.xxhash64(key)).mapInArrow(pick, rows.schema)
