"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is the probability of its class given the two words
before it, times the word's share of its class. The most frequent words are
classes of their own; other words are classed by their last two bytes, which
also places words never seen in training. The class is predicted by a softmax
over hashed features of the classes before it: the previous one, the one
before that (a skip), and both together.

Those features only depend on the pair of preceding classes, so one pass over
the corpus reduces all its tokens to counts per pair and class. Every training
step then computes the exact gradient over the whole corpus from that small
table, in parallel.

Word counts are held in full. Words above a share of the corpus that bounds
their number are broadcast; the rest are looked up by a join.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import SPACES, Words, mix, scan, small_batches
from tillroll.plans.storage import checkpointed, work_dir

FREQUENT = 32
ENDINGS = 64
CLASSES = FREQUENT + ENDINGS
#: A context is a pair of classes; one more value stands for the start of a text.
CONTEXTS = (CLASSES + 1) ** 2
BUCKETS = 1 << 12
FEATURES = 4
#: Words with more than this share of all tokens are broadcast: at most 400,000.
SHARE = 1 / 400_000
_END = np.uint64(0xE7D)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word, with an end token after each text, and the bounds of the texts."""
    words: Words = scan(column, SPACES)
    lower = np.arange(256)
    lower[ord("A") : ord("Z") + 1] += 32
    second = np.where(words.ends - words.starts > 1, lower[words.data[words.ends - 2]] if len(words.ends) else 0, 0)
    ending = second * 256 + lower[words.data[words.ends - 1]] if len(words.ends) else np.zeros(0, np.int64)
    at = words.rows[1:]
    return np.insert(words.hashes, at, _END), np.insert(ending, at, 0), words.rows + np.arange(len(words.rows))


@dataclass
class WordClasses:
    """Class of each frequent word (by sorted hash) and of each ending."""

    words: np.ndarray
    of_word: np.ndarray
    of_ending: np.ndarray

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        found = self.of_ending[endings]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            found = np.where(self.words[at] == hashes, self.of_word[at], found)
        return found


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of the pair of classes before each token, within its text."""
    start = CLASSES
    before = np.concatenate([[start, start], classes])
    one, two = before[1:-1].copy(), before[:-2].copy()
    first = bounds[:-1]
    one[first] = start
    two[first] = start
    second = first + 1
    two[second[second < bounds[1:]]] = start
    return two * (CLASSES + 1) + one


def _features(context: np.ndarray) -> np.ndarray:
    """The hashed features of each context, a bucket per column: always on, previous, skip, both."""
    context = context.astype(np.uint64)
    two, one = context // np.uint64(CLASSES + 1), context % np.uint64(CLASSES + 1)
    kinds = [np.zeros_like(context), one, two, context]
    return np.stack([mix(value * np.uint64(FEATURES) + np.uint64(kind)) % np.uint64(BUCKETS) for kind, value in enumerate(kinds)], axis=1).astype(np.int64)


def _log_softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _train(contexts: DataFrame, steps: int, prior: float) -> np.ndarray:
    """Weights per bucket and class; ``contexts`` has ``context`` and its ``counts`` by class.

    Each step adds the gradient, observed minus expected counts, divided by
    the larger of the two and by the number of features. A step of this size
    never lowers the likelihood, so there is no learning rate to choose.
    ``prior`` pulls weights with little evidence to zero.
    """
    spark = contexts.sparkSession

    def sums(weights: np.ndarray | None) -> np.ndarray:
        """Expected counts per bucket and class under ``weights``; observed ones without."""
        sent = spark.sparkContext.broadcast(weights)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((BUCKETS, CLASSES))
            for batch in batches:
                features = _features(batch.column("context").to_numpy())
                counts = batch.column("counts").flatten().to_numpy().reshape(-1, CLASSES)
                if sent.value is not None:
                    counts = counts.sum(axis=1, keepdims=True) * np.exp(_log_softmax(sent.value, features))
                for column in features.T:
                    np.add.at(total, column, counts)
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["sums"])

        parts = contexts.mapInArrow(add, "sums binary").toLocalIterator()
        total = np.zeros((BUCKETS, CLASSES))
        for part in parts:
            total += np.frombuffer(part.sums, np.float32).reshape(BUCKETS, CLASSES)
        sent.destroy()
        return total

    observed = sums(None)
    weights = np.zeros((BUCKETS, CLASSES))
    for _ in range(steps):
        expected = sums(weights)
        weights += (observed - expected - prior * weights) / (FEATURES * np.maximum(observed, expected) + prior)
    return weights


@dataclass
class LanguageModel:
    """A trained model: word counts as a table, everything else small enough to send to every task."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    classes: WordClasses
    class_size: np.ndarray
    log_class: np.ndarray
    common: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row per row of ``docs``: ``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Both scores are base-10 logarithms of the probability of the whole
        text with its end: ``base_score`` from add-one smoothed word counts,
        ``score`` from the model. Null and empty texts are one end token.
        """
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        id_type = rows.schema["id"].dataType.simpleString()
        small = docs.sparkSession.sparkContext.broadcast((self.classes, np.log10(self.class_size), self.log_class, *self.common))
        names = ["row", "id", "word", "times", "n_tokens", "n_known", "seen", "given"]

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes, log_size, log_class, common, common_n = small.value
            first_row = TaskContext.get().partitionId() << 40
            for batch in small_batches(batches, "text"):
                hashes, endings, bounds = _tokens(batch.column("text"))
                kind = classes.of(hashes, endings)
                given = log_class[_contexts(kind, bounds), kind] - log_size[kind]
                n = np.zeros(len(hashes), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    n = np.where(common[at] == hashes, common_n[at], 0)
                by_text = lambda values: np.add.reduceat(values, bounds[:-1])
                number = first_row + np.arange(batch.num_rows, dtype=np.int64)
                first_row += batch.num_rows
                # The text's own row looks up a word of its own that no text has.
                own = [number, mix(number.view(np.uint64)).view(np.int64), np.zeros_like(number), np.diff(bounds), by_text((n > 0).astype(np.int64)), by_text(np.log10(n + 1.0)), by_text(given)]
                yield pa.RecordBatch.from_arrays([pa.array(own[0]), batch.column("id"), *map(pa.array, own[1:])], names=names)
                rare = np.flatnonzero(n == 0)
                if len(rare):
                    row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[rare]
                    _, at, times = np.unique(hashes[rare] ^ mix(row.astype(np.uint64)), return_index=True, return_counts=True)
                    row, zeros = row[at], np.zeros(len(at), np.int64)
                    rest = [hashes[rare][at].view(np.int64), times.astype(np.int64), zeros, zeros, zeros.astype(float), zeros.astype(float)]
                    yield pa.RecordBatch.from_arrays([pa.array(number[row]), batch.column("id").take(pa.array(row)), *map(pa.array, rest)], names=names)

        found = rows.mapInArrow(look_up, f"row long, id {id_type}, word long, times long, n_tokens long, n_known long, seen double, given double").join(self.counts, "word", "left")
        n = F.coalesce("n", F.lit(0))
        totals = found.groupBy("row", "id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("seen") + F.col("times") * F.log10(n + 1)).alias("seen"),
            F.sum("given").alias("given"),
        )
        base = F.col("seen") - F.col("n_tokens") * float(np.log10(self.n_tokens + self.n_words + 1))
        return totals.select(F.col("id").alias(id_col), "n_tokens", "n_known", base.alias("base_score"), (F.col("seen") + F.col("given")).alias("score"))


def train_language_model(docs: DataFrame, text_col: str = "text", steps: int = 15, prior: float = 2.0) -> LanguageModel:
    """Fit a model to all whole texts of ``docs``: words end at white space, A-Z lower-cased.

    Without any text the model knows no word and finds all classes equally
    likely.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, endings, _ = _tokens(batch.column("text"))
            words, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[at]), pa.array(n.astype(np.int64))], names=["word", "ending", "n"])

    folder = f"{work_dir(spark)}/word-counts-{uuid.uuid4().hex}"
    texts.mapInArrow(count, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.parquet(folder)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    endings = counts.where(~F.col("word").isin(frequent.view(np.int64).tolist())).groupBy("ending").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").toPandas()
    # The commonest endings have a class each; the last class takes all others.
    of_ending = np.full(1 << 16, CLASSES - 1)
    of_ending[endings["ending"].to_numpy(np.int64)[: ENDINGS - 1]] = FREQUENT + np.arange(min(len(endings), ENDINGS - 1))
    order = np.argsort(frequent)
    classes = WordClasses(frequent[order], order, of_ending)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            kind = classes.of(batch.column("word").to_numpy().view(np.uint64), batch.column("ending").to_numpy())
            total += np.bincount(kind, batch.column("n").to_numpy() + 1, CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], names=["class", "size"])

    # One more for the words of the class that training did not show.
    class_size = np.ones(CLASSES)
    for row in counts.mapInArrow(sizes, "class long, size double").groupBy("class").agg(F.sum("size").alias("size")).collect():
        class_size[row["class"]] += row["size"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * CLASSES, np.int64)
        for batch in small_batches(batches, "text"):
            hashes, ends, bounds = _tokens(batch.column("text"))
            kind = classes.of(hashes, ends)
            total += np.bincount(_contexts(kind, bounds) * CLASSES + kind, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    codes = texts.mapInArrow(pairs, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    each = F.map_from_entries(F.collect_list(F.struct((F.col("code") % CLASSES).cast("int"), F.col("n").cast("double"))))
    by_context = codes.groupBy(F.floor(F.col("code") / CLASSES).alias("context")).agg(each.alias("found"))
    line = F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda c: F.coalesce(F.try_element_at("found", c), F.lit(0.0)))
    weights = _train(checkpointed(by_context.select("context", line.alias("counts")).coalesce(6)), steps, prior)
    log_class = (_log_softmax(weights, _features(np.arange(CONTEXTS))) / np.log(10)).astype(np.float32)

    common = counts.where(F.col("n") > n_tokens * SHARE).select("word", "n").toPandas().sort_values("word", key=lambda w: w.to_numpy(np.int64).view(np.uint64))
    rare = counts.where(F.col("n") <= n_tokens * SHARE).select("word", "n")
    return LanguageModel(rare, n_tokens, n_words, classes, class_size, log_class, (common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)))


def held_out_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a model that a seventh of them, chosen by a checksum of their ids, did not train."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = lambda id_: F.crc32(F.coalesce(id_.cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    scores = model.score(docs)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
