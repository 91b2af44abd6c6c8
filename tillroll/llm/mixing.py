"""Mixing document sources to target weights by Poisson replication.

Every document of a source is drawn a Poisson-distributed number of times,
whose mean is the source's repetition rate: its target share of the mixture
divided by its size. The draw inverts the distribution at a hash of the
document, so it needs no coordination, gives the same result on every run and
treats a source with a third of all rows like any other. The copies are then
shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.names import unused
from tillroll.plans.storage import checkpointed

# One inversion covers means up to this; a larger mean is a sum of several independent draws.
_LARGEST_MEAN = 16.0
_BROADCAST_SOURCES = 100_000


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) with 53 random bits, fixed by ``key``."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") * F.lit(2.0**-53)


def _poisson(mean: Column, uniform: Column) -> Column:
    """Number of k >= 0 whose cumulative probability does not exceed ``uniform``."""
    # Beyond this many steps the tail is smaller than the steps of ``uniform``.
    steps = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 20).cast("int"))
    none = F.exp(-mean)
    start = F.struct(none.alias("p"), none.alias("below"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["below"] + p).alias("below"), (state["n"] + (uniform >= state["below"]).cast("int")).alias("n"))

    return F.aggregate(steps, start, step)["n"]


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.7, epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Mean number of copies per document of each source: columns ``source`` and ``rate``.

    ``weights`` has the columns ``source`` and ``weight``; without it a source
    weighs its size to the power ``exponent``, which lifts small sources. Sizes
    are UTF-8 bytes of text. The mixture has ``epochs`` times the bytes of all
    documents. A source that ``weights`` lacks has rate 0; one without any
    text has no size to weigh, and its documents stay once.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(exponent)))
    else:
        wanted = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0.0, ["weight"])
    weighed = checkpointed(weighed)
    all_size, all_weight = weighed.agg(F.sum("size"), F.sum(F.when(F.col("size") > 0, F.col("weight")))).first()
    share = F.col("weight") / (all_weight or 1.0)
    rate = F.when(F.col("size") > 0, share * float(all_size or 0) * epochs / F.col("size")).otherwise(1.0)
    return weighed.select("source", rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str | None = None,
) -> DataFrame:
    """The mixture in random order: the columns of ``docs``, a row per copy, and the copy's number as ``copy_col`` if named.

    See :func:`repetition_rates` for the weights. A null source is a source of
    its own. Rows that repeat an id and a text are drawn the same number of
    times. Null texts have size 0 but are drawn at their source's rate.
    """
    of, rate, copies, copy, place = unused(docs, "of", "rate", "copies", "copy", "place")
    rates = repetition_rates(docs, weights, exponent, epochs, source_col, text_col).select(F.col("source").alias(of), F.col("rate").alias(rate))
    # The rates of a few sources go to every task; those of millions, such as hosts, are shuffled.
    if rates.count() <= _BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn = docs.join(rates, docs[source_col].eqNullSafe(rates[of])).where(F.col(rate) > 0)
    key = F.lit(seed), docs[id_col], docs[text_col]
    draws = F.ceil(F.col(rate) / _LARGEST_MEAN).cast("int")
    number = F.aggregate(F.sequence(F.lit(1), draws), F.lit(0), lambda n, part: n + _poisson(F.col(rate) / draws, _uniform(*key, part)))
    repeated = drawn.withColumn(copies, number).where(F.col(copies) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    shuffled = repeated.withColumn(place, F.xxhash64(F.lit(seed + 1), id_col, text_col, copy)).repartition(place).sortWithinPartitions(place)
    return shuffled.select(*docs.columns, *([F.col(copy).alias(copy_col)] if copy_col else []))


def balanced_mixture(spark: SparkSession, source: str) -> DataFrame:
    """All documents mixed so that small sources gain weight, with each copy's number."""
    return mix_sources(spark.read.parquet(f"{source}/documents.parquet"), copy_col="copy")
