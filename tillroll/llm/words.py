"""Words of whole Arrow text columns as numpy arrays.

Splitting and hashing run over the UTF-8 bytes of a batch at once, so a text
costs a few array operations instead of a Python object per word. A word's
hash is a polynomial over its lower-cased bytes modulo 2**64, taken from one
running sum over the bytes, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: white space only, or every ASCII byte that is no letter or digit.
SPACES = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
PUNCTUATION = np.isin(np.arange(256), [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15 | 1
_PIECE = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 2 * _PIECE)
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


@dataclass
class Words:
    """The words of a batch, in order.

    ``hashes``, ``starts`` and ``ends`` have an entry per word; the positions
    count bytes in ``data``. Row ``i`` owns the words ``rows[i]:rows[i + 1]``
    and the bytes ``offsets[i]:offsets[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def scan(column: pa.Array, separators: np.ndarray) -> Words:
    """Split every text at ``separators`` (a flag per byte value) and hash its words, A-Z lower-cased."""
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _PIECE, side="right")))
        piece = data[base : ends[j - 1]]
        powers, inverse = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * powers[: len(piece)], out=total[1:])
        at = starts[i:j] - base
        hashes[i:j] = (total[ends[i:j] - base] - total[at]) * inverse[at]
        i = j
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in that word's row."""
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE)
        out[: max(0, n - k)] += words.hashes[k:]
    row_end = np.repeat(words.rows[1:], np.diff(words.rows))
    return mix(out), np.arange(n) + size <= row_end


def ordered_hash(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash, which depends on their order, for each stretch of words that begins at an index in ``first``."""
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    return np.add.reduceat(hashes * _power_tables(int(place.max()) + 1)[0][place], first)


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` at most; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
