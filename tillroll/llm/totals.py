"""Running totals over ordered groups of any size.

A window function would bring all rows of a group to one task. Here the rows
are dealt out by ranges of their order, each task adds up its own stretch, and
the sums of earlier stretches follow by a join with one row per stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillroll.plans.storage import checkpointed


def _differs(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Whether two values differ; two nulls don't."""
    either = pc.fill_null(pc.not_equal(a, b), True)
    return pc.and_not(either, pc.and_(pc.is_null(a), pc.is_null(b))).to_numpy(zero_copy_only=False)


def with_totals(rows: DataFrame, group: str, order: list[str], size: Callable[[pa.RecordBatch], np.ndarray] | None = None) -> DataFrame:
    """``rows``, stored in order, with ``size`` and ``before``: the sizes of the rows before it in its group.

    ``size`` gives the sizes of a batch of rows, 1 each if left out. Rows of a
    group that are equal in all of ``order`` follow each other in any order.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, last, total = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            key = batch.column(group)
            sizes = np.ones(n, np.int64) if size is None else size(batch)
            starts = np.r_[0, np.flatnonzero(_differs(key.slice(1), key.slice(0, n - 1))) + 1]
            ends = np.cumsum(sizes)
            before = ends - sizes
            before = before - np.repeat(before[starts], np.diff(np.r_[starts, n]))
            if last is not None and not _differs(last, key.slice(0, 1))[0]:
                before[: starts[1] if len(starts) > 1 else n] += total
            last, total = key.slice(n - 1, 1), int(before[-1] + sizes[-1])
            added = [pa.array(sizes), pa.array(before), pa.array(np.full(n, stretch, np.int64))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "size", "before", "stretch"])

    schema = StructType([*rows.schema.fields])
    for name in ("size", "before", "stretch"):
        schema = schema.add(name, LongType())
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = checkpointed(ordered.mapInArrow(add_up, schema))
    sums = stored.groupBy(group, "stretch").agg(F.sum("size").alias("held"))
    earlier = F.sum("held").over(Window.partitionBy(group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    # Only a group that runs on from one stretch into the next is left here: a row per stretch at most.
    runs_on = F.broadcast(sums.select(F.col(group).alias("group"), F.col("stretch").alias("in_stretch"), earlier.alias("earlier")).where("earlier is not null"))
    joined = stored.join(runs_on, (stored["stretch"] == runs_on["in_stretch"]) & stored[group].eqNullSafe(runs_on["group"]), "left")
    before = stored["before"] + F.coalesce(runs_on["earlier"], F.lit(0))
    return joined.select(*(stored[name] for name in rows.columns), stored["size"], before.alias("before"))
