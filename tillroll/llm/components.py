"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.storage import checkpointed


#: Links of one node that a task takes at most, about.
HUB_LINKS = 1 << 20


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: a link from every node to its root, the smallest node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([parent[x] for x in nodes], pa.int64())], names=["a", "b"])


def _settled(edges: DataFrame) -> bool:
    """Whether every linked node has one link, to a node without a link of its own."""
    ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.lit(None).cast("long").alias("b")))).alias("e")).select("e.*")
    seen = ends.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.max(F.col("b").isNull()).alias("top"))
    return seen.where("low is not null and (top or low != high)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of the component of every linked ``node``, except roots themselves.

    ``links`` has two long columns. Union-find first shrinks each partition to
    a spanning forest. While nodes still have several roots, every node passes
    its smallest neighbour on, to its larger and then to its smaller
    neighbours, which halves the remaining paths each time. The links of a
    node with very many are dealt out over several tasks.
    """
    links = checkpointed(links.toDF("a", "b").where("a != b"))
    # Links of a node stay together, which settles most components at once, unless there are very many.
    hubs = links.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / HUB_LINKS).alias("parts")).where("parts > 1")
    dealt = links.join(F.broadcast(hubs), "a", "left").withColumn("part", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))))
    forest = dealt.repartition("a", "part").select("a", "b").mapInArrow(_spanning_forest, "a long, b long")
    edges = checkpointed(forest)
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        hooked = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = checkpointed(hooked.select("e.a", "e.b").where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
