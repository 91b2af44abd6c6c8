"""A Merkle manifest of a dataset: one digest for all rows, and a proof per row.

Rows are the leaves of a tree per source, in the order of their ids; every 16
neighbours are hashed into their parent until one node remains. The roots of
the sources are the leaves of a last tree. Whoever knows its root can check a
single row from the digests beside its path.

Trees are computed by time-forward processing. Nodes are labelled so that
parents follow their children; a node sends its digest to its parent's label,
and a priority queue delivers the messages in the order of the labels. Then the
labels are swept backwards: parents send the proof they got on to their
children, each with its siblings added. A task handles a block of neighbouring
leaves, whose queue fits in memory. Between blocks Spark's sorted exchange is
the queue: the roots of all blocks are the leaves of the next, much smaller round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillroll.llm.totals import with_totals
from tillroll.plans.storage import checkpointed

FAN_OUT = 16
#: Levels that a task climbs at once, and the leaves below them.
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """Sha-256 (lowercase hex) of the values in a row: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""

    def framed(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def proof_digest(proof: Column) -> Column:
    """Sha-256 of all digests in a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by ``proof``. It is the true root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256))


def _send_up(leaves: Sequence[str], first_block: bool) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest of a block's root, and the children's digests of every inner node in the order of the labels.

    A block other than the first of its tree is one of many, so it climbs all
    levels even if it has few leaves; the first may be the whole tree.
    """
    n, height = len(leaves), LEVELS
    if first_block:
        height = next(k for k in range(LEVELS + 1) if FAN_OUT**k >= n)
    queue: list[tuple[int, int, int, str]] = []
    runs: dict[tuple[int, int], list[str]] = {}

    def send(level: int, index: int, digest: str) -> None:
        # A node's label: the last leaf below it, then its level.
        width = FAN_OUT ** (level + 1)
        heappush(queue, (min((index // FAN_OUT + 1) * width, n) - 1, level + 1, index, digest))

    root = leaves[0]
    for position, leaf in enumerate(leaves if height else ()):
        send(0, position, leaf)
        while queue and queue[0][0] == position:
            level, index = queue[0][1], queue[0][2] // FAN_OUT
            run = []
            while queue and queue[0][:2] == (position, level):
                run.append(heappop(queue)[3])
            runs[level, index] = run
            root = hashlib.sha256("".join(run).encode()).hexdigest()
            if level < height:
                send(level, index, root)
    return root, runs


def _send_down(n: int, runs: dict[tuple[int, int], list[str]], above: list) -> list[list]:
    """The proof of every leaf: its siblings on each level of the block, then the proof ``above`` of the block's root."""
    if not runs:
        return [above] * n
    proofs = {next(reversed(runs)): above}
    for (level, index), run in reversed(runs.items()):
        rest = proofs.pop((level, index))
        for k in range(len(run)):
            siblings = {"before": "".join(run[:k]), "after": "".join(run[k + 1 :])}
            proofs[level - 1, index * FAN_OUT + k] = [siblings, *rest]
    return [proofs[0, i] for i in range(n)]


def _with_proofs(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (``tree``, ``position``, ``digest`` and more) with ``proof``, ``subroot`` and ``root``.

    ``finish`` gives these three for the root of each tree.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("position") / BLOCK))

    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        number = block["block"][0].as_py()
        root, _ = _send_up(block["digest"].to_pylist(), number == 0)
        return pa.table({"tree": block["tree"].slice(0, 1), "position": [number], "digest": [root]})

    def block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block, above = block.sort_by("position"), above.to_pylist()[0]
        _, runs = _send_up(block["digest"].to_pylist(), above["block"] == 0)
        proofs = pa.array(_send_down(block.num_rows, runs, above["proof"]), pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        block = block.drop_columns(["block"]).append_column("proof", proofs)
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([above[name]] * block.num_rows, pa.string()))
        return block

    small = nodes.select("tree", "block", "position", "digest").groupBy("tree", "block")
    roots = checkpointed(small.applyInArrow(block_root, "tree string, position long, digest string"))
    above = finish(roots) if roots.where("position > 0").isEmpty() else _with_proofs(roots, finish)
    above = above.select("tree", F.col("position").alias("block"), "proof", "subroot", "root")
    schema = StructType([f for f in nodes.schema.fields if f.name != "block"])
    for name, kind in (("proof", _PROOF), ("subroot", "string"), ("root", "string")):
        schema = schema.add(name, DataType.fromDDL(kind))
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(block_proofs, schema)


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    source_col: str = "source",
    carried: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``leaf``, ``subroot``, ``root`` and ``proof``, then the columns ``carried``.

    A leaf is the digest of ``fields``. Sources follow each other by their
    UTF-8 bytes, a null source first; within a source, leaves follow by id, a
    null id first, and rows that share an id by their digests. ``proof`` lists
    per level the digests before and after the path, for :func:`fold`. An
    empty table gives an empty result. Columns of ``docs`` that are not named
    play no part.
    """
    extra = carried or {}
    # A letter in front keeps null apart from the empty string, and before it.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col(id_col).alias("id"), row_digest(*map(F.col, fields)).alias("digest"),
        F.struct(F.lit(0), *(column.alias(name) for name, column in extra.items())).alias("carried"),
    )
    leaves = with_totals(leaves, "tree", ["id", "digest"]).withColumnRenamed("before", "position").drop("size")

    def over_sources(roots: DataFrame) -> DataFrame:
        numbered = with_totals(roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "tree", ["of"])
        whole = lambda top: top.select("tree", "position", F.array().cast(_PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
        proved = _with_proofs(numbered.withColumnRenamed("before", "position").drop("size"), whole)
        return proved.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root")

    proved = _with_proofs(leaves, over_sources)
    return proved.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof", *(F.col("carried")[name].alias(name) for name in extra))


def check_copies(docs: DataFrame, copied_text: str, text_col: str = "text") -> DataFrame:
    """Whether a second copy of each text is still the one in the manifest of ``docs``.

    The column ``copied_text`` holds the copy. Each row's proof is applied to
    the digest that the row has with the copy in place of ``text_col``:
    ``folded_root`` is what comes out, ``verified`` whether it is the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars", text_col]
    copy = row_digest(*(F.col(copied_text if name == text_col else name) for name in fields))
    rows = manifest(docs, fields, carried={"copy": copy}).withColumn("folded_root", fold(F.col("copy"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
