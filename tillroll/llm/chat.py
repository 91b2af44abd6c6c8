"""Chat conversations as training windows of a limited number of tokens.

A window is a formatted text of whole turns and the places in it that count
for the loss. Running totals of the turns' tokens decide where windows end: a
window takes turns as long as its budget lasts. Every window starts with the
conversation's system turn and repeats a limited number of tokens from the
turns right before it, so that its first answer has a context; what is repeated
is masked. Each turn is new in exactly one window, and each assistant text
counts for the loss exactly once.

Long conversations are cut into stretches of a few windows, which tasks pack
independently; a stretch brings along the turns that it repeats.

The format marks turns with control strings. Inside texts these are escaped:
``<|`` becomes ``<\\|``, and one more backslash is put wherever some already stand
between the two signs, so the original comes back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pretokens import vocabulary_text
from tillroll.llm.token_files import worker_encoder
from tillroll.llm.totals import with_totals

START, END = "<|im_start|>", "<|im_end|>"
#: Budgets that a stretch of a long conversation holds.
STRETCH = 32
_WINDOW = "conv_id long, start long, n_tokens long, text string, new_from int, loss array<struct<start: int, end: int>>"
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda sign: "\n" if sign[1] == "n" else sign[1], unescape(role))


class _Window:
    """Turns that are being packed; the rows of a stretch arrive in order."""

    def __init__(self, first: dict, system: dict | None, history: list[dict]):
        self.repeated = ([system] if system else []) + history
        self.turns: list[dict] = []
        self.start = first["before"]
        self.held = sum(turn["size"] for turn in self.repeated)

    def row(self, conv_id) -> dict:
        at, loss = sum(len(turn["marked"]) for turn in self.repeated), []
        new_from = at
        for turn in self.turns:
            end = at + len(turn["marked"])
            if turn["answer"]:
                loss.append({"start": at + turn["head"], "end": end - len(END) - 1})
            at = end
        text = "".join(turn["marked"] for turn in self.repeated + self.turns)
        tokens = sum(turn["size"] for turn in self.repeated + self.turns)
        return {"conv_id": conv_id, "start": self.start, "n_tokens": tokens, "text": text, "new_from": new_from, "loss": loss}


def _pack(rows: Iterator[dict], budget: int, history: int) -> Iterator[dict]:
    """The windows of one stretch. Its first rows may be turns that only serve to be repeated."""
    window, system, recent = None, None, []
    for turn in rows:
        if turn["system"]:
            system = turn
        if turn["fresh"]:
            if window is not None and turn["before"] + turn["size"] - window.start > budget - window.held:
                yield window.row(turn["conv_id"])
                window = None
            if window is None:
                kept = system if system is not turn else None
                room = budget - turn["size"] - (kept["size"] if kept else 0)
                again = [t for t in recent if turn["before"] - t["before"] <= min(history, room)]
                window = _Window(turn, kept, again)
            window.turns.append(turn)
        if not turn["system"]:
            recent = [t for t in recent if turn["before"] + turn["size"] - t["before"] <= history] + [turn]
    if window is not None:
        yield window.row(turn["conv_id"])


def training_windows(
    turns: DataFrame,
    budget: int = 2048,
    history: int = 512,
    vocabulary: str | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format conversations, given as a row per turn, as windows of at most ``budget`` tokens.

    Columns: ``conv_id``; ``start``, the tokens of the conversation before the
    window's first new turn; ``n_tokens``; the formatted ``text``; ``new_from``,
    where in it the new turns begin; ``loss``, the places of the new assistant
    texts. Places count code points.

    At most ``history`` tokens are repeated, less if the next turn needs the
    room. Turns are never cut: one that is longer than the budget has a window
    to itself, with the system turn. A system turn is the first turn if its
    role is ``system``. Null roles and texts count as empty; a null ``conv_id``
    is a conversation too; turns with the same number are ordered by role and
    text. Other columns are ignored.
    """
    spark = turns.sparkSession
    rules = spark.sparkContext.broadcast(vocabulary_text(vocabulary))
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    marked = turns.select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.concat(head, escape(text), F.lit(f"{END}\n")).alias("marked"),
        F.length(head).alias("head"), (role == "system").alias("system"), (role == "assistant").alias("answer"),
    )

    def tokens(batch: pa.RecordBatch) -> np.ndarray:
        return worker_encoder(rules.value)(batch.column("marked").to_pylist(), None)[1].astype(np.int64)

    counted = with_totals(marked, "conv_id", ["turn", "marked"], tokens)
    counted = counted.withColumn("system", F.col("system") & (F.col("before") == 0))
    length = STRETCH * budget
    own = F.floor(F.col("before") / length)
    # A turn near the end of a stretch is also sent to the next one, to be repeated there.
    late = (own + 1) * length - F.col("before") <= history
    rows = counted.withColumn("stretch", F.explode(F.when(late, F.array(own, own + 1)).otherwise(F.array(own)))).withColumn("fresh", F.col("stretch") == own)
    further = rows.where("fresh and stretch > 0").select(F.col("conv_id").alias("of"), "stretch").distinct()
    systems = counted.where("system").join(further, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of").withColumn("fresh", F.lit(False))
    rows = rows.where("not (system and not fresh)").unionByName(systems).drop("turn")
    dealt = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "before", "size", "marked")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arriving = (row for batch in batches for row in batch.to_pylist())
        held, size = [], 0
        for _, stretch in groupby(arriving, key=lambda row: (row["conv_id"], row["stretch"])):
            for window in _pack(stretch, budget, history):
                held.append(window)
                size += len(window["text"])
                if size > 1 << 21:
                    yield pa.RecordBatch.from_pylist(held, schema=arrow)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema=arrow)

    place = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    arrow = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("text", pa.string()), ("new_from", pa.int32()), ("loss", pa.list_(place))])
    return dealt.mapInArrow(pack, _WINDOW)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of the turns in a formatted text, as they were before."""
    return [(_unescape_role(role), unescape(said)) for role, said in _TURN.findall(text)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read from the windows what each conversation holds and what counts for the loss.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` of its
    turns (role, line feed, text, line feed), ``loss_chars`` and ``loss_sha256``
    of all text under the loss mask, ``formatted_chars`` of its windows. A
    digest follows the order of the text, so one task reads the windows of a
    conversation, one after the other.
    """
    windows = training_windows(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arriving = (row for batch in batches for row in batch.to_pylist())
        found = []
        for conv_id, parts in groupby(arriving, key=lambda row: row["conv_id"]):
            said, learned = hashlib.sha256(), hashlib.sha256()
            n_turns, loss_chars, formatted = 0, 0, 0
            for window in parts:
                text = window["text"]
                formatted += len(text)
                for role, words in read_turns(text[window["new_from"] :]):
                    said.update(f"{role}\n{words}\n".encode())
                    n_turns += 1
                for place in window["loss"]:
                    answer = unescape(text[place["start"] : place["end"]])
                    learned.update(answer.encode())
                    loss_chars += len(answer)
            found.append((conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted))
            if len(found) == 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "start", "new_from")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
