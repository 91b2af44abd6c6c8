"""Output storage shared by the jobs that write.

Nothing here deletes. A job's output is first written to a hidden folder and
then renamed to its place (:func:`publish`), so a plain Spark read of that
place sees whole outputs only, each row once; an output that was there before
is renamed to a hidden ``_replaced-...`` folder beside it.

Batches of a log go to fresh ``attempt=<time>-<id>`` folders instead. Spark's
commit protocol writes ``_SUCCESS`` only when the job finished, so a stopped
write leaves an uncommitted attempt that readers ignore and a rerun simply
writes a new attempt. Readers take the latest committed attempt.

Keyed tables (streaming sinks, incremental stores, merged session tables) are
logs of numbered batches. A batch holds the new value of every key it
changed; reading the table takes, per key, the row of the highest batch.
Writing a batch that is already committed is a no-op, which makes replays
after a failure idempotent.

Outputs live under the session's ``spark.checkpoint.dir`` (a shared folder on
a cluster) unless the caller passes an explicit location.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"

T = TypeVar("T")

# Version of the stored layouts (attempt folders, batch logs, stream state).
# Default output folders include it, so a release that changes a layout
# starts fresh instead of resuming from state it cannot read.
LAYOUT_VERSION = "v3"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints: ``spark.checkpoint.dir``.

    In local mode without that setting a fresh temporary folder is taken and
    registered as the checkpoint folder; a cluster must configure it.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder, with its lineage cut.

    For derived tables that several passes read, such as model features that
    each pipeline stage scans and that are scored again afterwards: the joins
    behind them run once, and a lost executor costs a re-read of the stored
    table rather than a recomputation.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def source_key(source: str) -> str:
    """Short, stable folder name for an input location."""
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{tail}-{digest}"


def output_root(spark: SparkSession, job: str, source, location: str | None = None) -> str:
    """Folder for one job's outputs over one input: ``<work dir>/tillroll/<layout>/<job>/<input key>``."""
    if location is not None:
        return location.rstrip("/")
    name = getattr(source, "source", source)
    if not isinstance(name, str):
        raise ValueError(f"{job}: pass an output location when the input is not a folder")
    return f"{work_dir(spark)}/tillroll/{LAYOUT_VERSION}/{job}/{source_key(name)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` that start with ``prefix``, sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest committed attempt under ``folder``, or None."""
    for name in reversed(children(spark, folder, "attempt=")):
        path = f"{folder}/{name}"
        if exists(spark, f"{path}/{SUCCESS}"):
            return path
    return None


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` dealt out by its partition columns, so that each partition folder gets few files.

    Adaptive execution splits a partition value that holds a large share of
    the rows across several tasks and merges small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


#: Rows that a task takes at most after :func:`in_small_tasks`, about.
TASK_ROWS = 1 << 19


def in_small_tasks(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``n_rows`` rows, dealt out by ``keys`` to as many tasks as its size needs.

    For steps that hold the rows of a task in memory, such as sorts and groups
    of wide rows: partitions sized by their compressed bytes can hold millions.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS)), *keys)


def publish(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the Parquet folder ``target``, in place of what is there; returns ``target``.

    The old content is hidden, not removed. A stop before the last rename
    leaves no output or the old one, never a partial one.
    """
    spark = df.sparkSession
    parent, name = target.rstrip("/").rsplit("/", 1)
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    staged = f"{parent}/_staged-{run}"
    writer = rebalanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    fs, place = _fs(spark, target)
    # Spark reads hidden folders after all if their names have the form of a partition.
    path = spark._jvm.org.apache.hadoop.fs.Path
    if fs.exists(place) and not fs.rename(place, path(f"{parent}/_replaced-{run}-{name.replace('=', '-')}")):
        raise OSError(f"cannot set aside {target}")
    if not fs.rename(path(staged), place):
        raise OSError(f"cannot publish {target}")
    return target


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the names, sizes and modification times of all files under ``paths``."""
    found = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def write_attempt(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet into a new attempt folder under ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = rebalanced(df, partition_by).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def in_parallel(tasks: dict[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run independent Spark actions from a few driver threads; returns their results by name.

    Spark runs jobs submitted from different threads side by side, so several
    small jobs (one per report or table) keep the executors busy instead of
    queueing one after another. Every task runs to its end; the first failure
    is raised afterwards.
    """
    if workers <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a partition folder under ``path``, as written in the folder names."""
    prefix = f"{column}="
    return [name[len(prefix):] for name in children(spark, path, prefix)]


class KeyedTable:
    """A table keyed by ``keys``, stored as a log of numbered batches.

    ``compact()`` folds the log into a snapshot at the latest batch; readers
    then read that snapshot plus the batches after it, so read cost follows
    the table size rather than the length of its history.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        # Committed batch and snapshot folders never change, so each is
        # resolved once; later reads only list the table root.
        self._resolved: dict[str, str] = {}

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def _snapshot_folder(self, batch_id: int) -> str:
        return f"{self.path}/snapshot={batch_id:012d}"

    def _attempt(self, folder: str) -> str | None:
        """Committed attempt of a batch or snapshot folder, remembered once found."""
        if folder not in self._resolved:
            path = latest_attempt(self.spark, folder)
            if path is None:
                return None
            self._resolved[folder] = path
        return self._resolved[folder]

    def _committed(self, prefix: str) -> list[int]:
        out = []
        for name in children(self.spark, self.path, prefix):
            if self._attempt(f"{self.path}/{name}") is not None:
                out.append(int(name.split("=", 1)[1]))
        return out

    def committed_batches(self) -> list[int]:
        return self._committed("batch=")

    def latest_snapshot(self) -> int | None:
        done = self._committed("snapshot=")
        return max(done) if done else None

    def has_batch(self, batch_id: int) -> bool:
        return self._attempt(self._batch_folder(batch_id)) is not None

    def next_batch_id(self) -> int:
        done = self.committed_batches()
        return (max(done) + 1) if done else 0

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Commit ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.has_batch(batch_id):
            return False
        write_attempt(df, self._batch_folder(batch_id), self.partition_by)
        return True

    def _paths(self) -> list[tuple[int, str]]:
        """(batch id, committed folder) of the latest snapshot and every later batch."""
        snap = self.latest_snapshot()
        paths = [(snap, self._attempt(self._snapshot_folder(snap)))] if snap is not None else []
        for b in self.committed_batches():
            if snap is None or b > snap:
                paths.append((b, self._attempt(self._batch_folder(b))))
        return paths

    def batch_partitions(self, batch_id: int) -> list[str]:
        """Partition values (folder spelling) that committed batch ``batch_id`` wrote."""
        path = self._attempt(self._batch_folder(batch_id))
        if path is None or not self.partition_by:
            return []
        return partition_values(self.spark, path, self.partition_by[0])

    def read(self, schema: str | None = None, partitions: Sequence[str] | None = None) -> DataFrame | None:
        """Current rows: per key, the row of the highest committed batch.

        ``partitions`` limits the read to those values of the first partition
        column (spelled as in the folder names, see ``batch_partitions``): only
        their folders are listed and scanned, so the cost follows the
        partitions asked for, not the table. A key must then never move
        between partitions, or an older version left in another partition
        would not be seen.
        """
        paths = self._paths()
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        wanted = None if partitions is None else set(partitions)
        # Each committed folder is read on its own (partition discovery runs
        # per folder; a batch that changed nothing has no partitions) and
        # tagged with its batch number.
        parts = []
        for batch_id, path in paths:
            if wanted is None:
                part = reader.parquet(path)
            else:
                column = self.partition_by[0]
                folders = [f"{path}/{column}={v}" for v in partition_values(self.spark, path, column) if v in wanted]
                if not folders:
                    continue
                part = reader.option("basePath", path).parquet(*folders)
            parts.append(part.withColumn("_batch", F.lit(batch_id)))
        if not parts:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        if len(parts) == 1:
            # One folder holds each key once.
            return parts[0].drop("_batch")
        raw = parts[0]
        for part in parts[1:]:
            raw = raw.unionByName(part)
        columns = [c for c in raw.columns if c != "_batch"]
        latest = F.max("_batch").over(Window.partitionBy(*[F.col(k) for k in self.keys]))
        return raw.withColumn("_latest", latest).where(F.col("_batch") == F.col("_latest")).select(*columns)

    def read_log(self, schema: str, batch_id: int | None = None) -> DataFrame:
        """The rows of one batch, or of all, for a table whose batches never repeat a key."""
        paths = [path for b, path in self._paths() if batch_id is None or b == batch_id]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def compact(self, schema: str | None = None) -> int | None:
        """Write the current rows as a snapshot at the latest batch; returns its batch id."""
        done = self.committed_batches()
        if not done:
            return None
        last = max(done)
        if self.latest_snapshot() == last:
            return last
        current = self.read(schema)
        write_attempt(current, self._snapshot_folder(last), self.partition_by)
        return last
