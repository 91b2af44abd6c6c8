"""Groups of near-copies by SuperMinHash signatures.

Every shingle of a document visits the signature's places in an order of its
own, a permutation, and leaves there its rank plus a random fraction; a place
keeps the smallest value. As no shingle takes a place twice in a round, the
signature estimates similarity with less variance than independent hashes
would. All shingles of a batch advance one rank at a time, and a document is
finished once all its places are taken, which needs few ranks unless it is
short.

Candidates are documents that agree in a band of the signature. Links are
confirmed on the full shingle sets:

1. Every document is compared with one member of each of its bands, which
   finds nearly all groups at a cost that is linear in their size.
2. Where documents of different groups still share a band, those outside the
   band's largest group are compared with the whole band, in blocks of full
   shingle sets. Each member reports at most one link to every other group, so
   no pairs are listed within a group however large it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.filters import likely_rows
from tillroll.llm.names import unused
from tillroll.llm.words import SPACES, mix, scan, shingles, small_batches
from tillroll.plans.storage import checkpointed, work_dir

#: Places of a signature. A prime: then rank * step + start runs through all places for every step.
PLACES = 251
#: Values per band. With 41 bands, 4 in a million pairs with similarity 0.8 share none.
BAND = 6
#: Shingles that a block of sets holds, unless a single document has more.
BLOCK = 1 << 15
#: Pairs or shingles that are compared at once.
_AT_ONCE = 1 << 20
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Order of the places before bands are cut. A shingle takes places in equal steps, so in
#: a very short text one differing shingle could otherwise reach every band.
_BANDED = np.argsort(mix(np.arange(1, PLACES + 1, dtype=np.uint64)))
_OF_RANK = np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _elements(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their rows, their hashes, and hashes that also depend on the row."""
    words = scan(column, SPACES)
    hashes, whole = shingles(words, size)
    count = np.diff(words.rows)
    for n in np.unique(count[(count > 0) & (count < size)]):
        first = words.rows[:-1][count == n]
        hashes[first] = shingles(words, int(n))[0][first]
        whole[first] = True
    row = words.row_of_word()[whole]
    hashes = hashes[whole]
    own, at = np.unique(hashes ^ mix(row.astype(np.uint64)), return_index=True)
    return row[at], hashes[at], own


def signatures(row: np.ndarray, element: np.ndarray, n_rows: int) -> np.ndarray:
    """SuperMinHash signatures, a line of ``PLACES`` values per row; rows without elements stay empty."""
    taken = np.full(n_rows * PLACES, _EMPTY)
    seed = mix(element ^ np.uint64(0x5851F42D4C957F2D))
    step = (1 + seed % np.uint64(PLACES - 1)).astype(np.int64)
    place = ((seed >> np.uint64(32)) % np.uint64(PLACES)).astype(np.int64)
    for rank in range(PLACES):
        at = row * PLACES + place
        free = taken[at] == _EMPTY
        fraction = mix(element[free] + _OF_RANK[rank]) >> np.uint64(8)
        np.minimum.at(taken, at[free], fraction | np.uint64(rank << 56))
        open_rows = (taken.reshape(n_rows, PLACES) == _EMPTY).any(axis=1)
        go_on = open_rows[row]
        if not go_on.any():
            break
        row, element, step = row[go_on], element[go_on], step[go_on]
        place = (place[go_on] + step) % PLACES
    return taken.reshape(n_rows, PLACES)


def _bands(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    bands = PLACES // BAND
    for batch in small_batches(batches, "text", 2 << 20):
        n = batch.num_rows
        row, element, _ = _elements(batch.column("text"), size)
        count = np.bincount(row, minlength=n)
        node = np.zeros(n, np.uint64)
        np.add.at(node, row, mix(element))
        lines = signatures(row, element, n)[:, _BANDED]
        keys = np.zeros((n, bands), np.uint64)
        for k in range(BAND):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + lines[:, k : bands * BAND : BAND]
        keys = mix(keys ^ mix(np.arange(bands, dtype=np.uint64)))
        offsets = np.concatenate([[0], np.cumsum(np.where(count > 0, bands, 0))]).astype(np.int32)
        columns = [
            pa.array(count), pa.array(mix(node).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[count > 0].ravel().view(np.int64))),
        ]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), *columns], names=["key", "id", "n_shingles", "node", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose full shingle sets share ``percent`` of their union."""
    for batch in small_batches(batches, "text_a", 1 << 20):
        n = batch.num_rows
        row_a, _, a = _elements(batch.column("text_a"), size)
        row_b, _, b = _elements(batch.column("text_b"), size)
        common = np.intersect1d(a, b, assume_unique=True, return_indices=True)[1]
        shared = np.bincount(row_a[common], minlength=n)
        union = np.bincount(row_a, minlength=n) + np.bincount(row_b, minlength=n) - shared
        linked = pa.array((100 * shared >= percent * union) & (union > 0))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(linked) for c in ("a", "b")], names=["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each node with the hashes of its shingles, as bytes."""
    for batch in small_batches(batches, "text", 1 << 20):
        row, element, _ = _elements(batch.column("text"), size)
        order = np.argsort(row, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))]) * 8
        held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(element[order])])
        yield pa.RecordBatch.from_arrays([batch.column("node"), held.cast(pa.binary())], names=["node", "elements"])


def _pieces(work: np.ndarray) -> list[np.ndarray]:
    """Indexes of ``work``, cut so that each piece adds up to ``_AT_ONCE`` or is a single entry."""
    return np.split(np.arange(len(work)), np.flatnonzero(np.diff(np.cumsum(work) // _AT_ONCE)) + 1)


def _spread(starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n[i]`` neighbouring indexes from ``starts[i]`` on, one after the other."""
    return np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _links_between(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the sets of two blocks; for each member of ``few``, one link to every other group in ``all``.

    With the shingles of a set in order of rarity, similar sets share one of
    the first few: only such pairs are compared, so members that merely share
    a frequent shingle cost nothing.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            members, n = row["few"] + row["all"], len(row["few"])
            sets = [np.frombuffer(m["elements"], np.uint64) for m in members]
            size = np.array([len(s) for s in sets])
            node, root = (np.array([m[c] for m in members]) for c in ("node", "root"))
            _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            rarity = np.empty(len(often), np.int64)
            rarity[np.argsort(often, kind="stable")] = np.arange(len(often))
            # Members and their shingles as one sorted array.
            held = np.sort(np.repeat(np.arange(len(sets)), size) * len(often) + rarity[code])
            owner, code, starts = held // len(often), held % len(often), np.cumsum(size) - size
            telling = np.arange(len(held)) - starts[owner] <= (size - -(-percent * size // 100))[owner]
            mine, theirs = np.flatnonzero(telling & (owner < n)), np.flatnonzero(telling & (owner >= n))
            theirs = theirs[np.argsort(code[theirs], kind="stable")]
            low, high = (np.searchsorted(code[theirs], code[mine], side=side) for side in ("left", "right"))
            found = [np.zeros((0, 2), np.int64)]
            for part in _pieces(high - low):
                a = np.repeat(owner[mine[part]], (high - low)[part])
                b = owner[theirs[_spread(low[part], (high - low)[part])]]
                likely = (root[a] != root[b]) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
                pairs = np.unique(np.stack([a[likely], b[likely]], axis=1), axis=0)
                for some in _pieces(size[pairs[:, 0]]):
                    a, b = pairs[some].T
                    wanted = np.repeat(b, size[a]) * len(often) + code[_spread(starts[a], size[a])]
                    at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                    shared = np.bincount(np.repeat(np.arange(len(a)), size[a]), held[at] == wanted, len(a))
                    found.append(pairs[some][100 * shared >= percent * (size[a] + size[b] - shared)])
            a, b = np.concatenate(found).T
            _, one = np.unique(np.stack([a, root[b]], axis=1), axis=0, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(node[a[one]]), pa.array(node[b[one]])], names=["a", "b"])


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Words end at white space, A-Z lower-cased. Documents are linked when their
    sets of ``shingle_words``-word shingles share at least ``percent`` of
    their union; a shorter text is one shingle. ``component_id`` is the
    smallest id that links lead to, and that document is kept. Texts that are
    null or have no words are linked with nothing. A row with a null id is
    kept only if no row with an id is linked to it. Rows that repeat the
    smallest id are all kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark)}/near-copies-{uuid.uuid4().hex}"
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    schema = "key long, id long, n_shingles long, node long, bands array<long>"
    texts.mapInArrow(lambda batches: _bands(batches, shingle_words), schema).write.parquet(folder)
    # Documents with the same set of shingles are one node of the graph.
    rows = spark.read.schema(schema).parquet(folder)

    places = rows.where("n_shingles > 0").select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = places.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last").select("band", "hub")
    members = checkpointed(places.join(shared, "band").distinct())

    def text_of(nodes: DataFrame) -> DataFrame:
        """``node`` and the text of one of its documents."""
        one = checkpointed(rows.groupBy("node").agg(F.min("key").alias("key")).join(nodes.distinct(), "node"))
        return likely_rows(texts.select("key", "text"), "key", one).join(one, "key").dropDuplicates(["node"]).select("node", "text")

    pairs = checkpointed(members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    text = text_of(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    side = lambda x: text.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    links = checkpointed(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(lambda batches: _similar(batches, shingle_words, percent), "a long, b long"))
    groups = connected_components(links)

    # What is left to find lies in bands with documents of several groups. Bands with the same members count once.
    grouped = members.join(groups, "node", "left").select("band", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    parts = grouped.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("held"), F.bit_xor(F.xxhash64("node")).alias("who"))
    mixed = parts.groupBy("band").agg(
        F.max_by("root", "n").alias("largest"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum("held").alias("held"), F.bit_xor("who").alias("who")
    )
    mixed = mixed.where("n > 2 and groups > 1").dropDuplicates(["n", "who"]).select("band", "largest", "held")
    unsure = checkpointed(grouped.drop("n_shingles").join(mixed, "band"))
    sets = text_of(unsure.select("node")).mapInArrow(lambda batches: _sets(batches, shingle_words), "node long, elements binary")
    filled = unsure.join(sets, "node")
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("held") / BLOCK))
    blocks = lambda some, name: some.groupBy("band", block.alias(f"block_{name}")).agg(F.collect_list(F.struct("node", "root", "elements")).alias(name))
    facing = blocks(filled.where("root != largest"), "few").join(blocks(filled, "all"), "band").select("few", "all")
    more = facing.mapInArrow(lambda batches: _links_between(batches, percent), "a long, b long")
    groups = connected_components(links.unionByName(more))

    alone = F.when(F.col("n_shingles") == 0, F.col("key"))
    labelled = rows.select("id", "n_shingles", "node", alone.alias("alone")).join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    labelled = checkpointed(labelled.drop("node"))
    smallest = labelled.where("alone is null").groupBy("root").agg(F.min("id").alias("smallest"))
    component = F.when(F.col("alone").isNull(), F.col("smallest")).otherwise(F.col("id"))
    return labelled.join(smallest, "root", "left").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group that :func:`near_copies` finds; all columns stay.

    Rows are told apart by a hash of id and text, so null and repeated ids are
    no exception: of equal rows one stays, and rows that share an id but not
    their text are separate documents. The smallest hash of a group stays.
    """
    (key,) = unused(docs, "key")
    rows = docs.withColumn(key, F.xxhash64(id_col, text_col))
    kept = near_copies(rows, shingle_words, percent, key, text_col).where("kept").select(key).distinct()
    return rows.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def document_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies(spark.read.parquet(f"{source}/documents.parquet"), shingle_words=2)
