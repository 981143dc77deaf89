"""Rebuilds chats from their event logs and renders them for training.

An event belongs to a message: it starts it (``message``), adds to its text
(``delta``), replaces the text (``edit``) or starts it anew (``regenerate``).
Edits and regenerations also end what was said after that message until then.

A chat becomes a run of pieces, one for each message. Control strings of the
template and of common chat models that occur inside texts get a backslash,
which reading removes again, so no text can forge a turn.

Null texts are empty, null roles too; messages without a turn come first.
Events of equal sequence number are applied in the order of kind, role and
text. A chat may have any number of messages: none of the steps holds more
than one message of a chat in memory.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START, END = "<|im_start|>", "<|im_end|>"
# The first two begin every control string of the template.
CONTROLS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

# Before the second character of a control string, however many backslashes are there already.
_SPLIT = "|".join(rf"(?<={re.escape(c[0])})%s(?=\\*{re.escape(c[1:])})" for c in CONTROLS)
_ESCAPE, _UNESCAPE = _SPLIT.replace("%s", ""), _SPLIT.replace("%s", r"\\")


def fold(events: DataFrame) -> DataFrame:
    """(conv_id, turn, slot, role, text) of the messages that stand at the end of the log.

    ``events`` has conv_id, turn, slot, seq, kind, role and text; ``slot``
    tells apart messages of one turn.
    """
    restarts = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq")))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = events.groupBy("conv_id", "turn").agg(restarts.alias("restart")).withColumn("ended", F.max("restart").over(earlier))
    same_turn = F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")) & F.col("e.turn").eqNullSafe(F.col("t.turn"))
    live = events.alias("e").join(turns.alias("t"), same_turn).where("ended IS NULL OR seq > ended").select("e.*")
    text = F.coalesce("text", F.lit(""))
    logs = live.groupBy("conv_id", "turn", "slot").agg(
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("start"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.sort_array(F.collect_list(F.struct("seq", "kind", "role", text.alias("text")))).alias("log"),
    )
    said = F.filter("log", lambda e: F.col("start").isNull() | (e["seq"] >= F.col("start")))
    return logs.select(
        "conv_id", "turn", "slot", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"),
    )


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"\\")


def unescaped(text: str) -> str:
    return re.sub(_UNESCAPE, "", text)


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, slot, piece, loss_first, loss_end): the rendered chats, one piece per message.

    The pieces of a chat, in order of turn and slot, make up its text. The loss
    bounds are code points within the piece; they enclose an assistant's text
    and are equal for other roles.
    """
    role = F.replace(F.replace(escaped(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    trained = F.when(F.col("role") == TRAINED_ROLE, F.length(body)).otherwise(0)
    return messages.select(
        "conv_id", "turn", "slot", F.concat(head, body, F.lit(END + "\n")).alias("piece"),
        F.length(head).alias("loss_first"), (F.length(head) + trained).alias("loss_end"),
    )


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a rendered message."""
    head, body = piece.removeprefix(START).removesuffix(END + "\n").split("\n", 1)
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head)
    return unescaped(role), unescaped(body)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums up each chat while its pieces stream by in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    chat, state = None, None

    def done() -> pa.RecordBatch:
        n, turns, chars, loss, length = state
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        values = [chat, n, turns.hexdigest(), chars, loss.hexdigest(), length]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    for batch in batches:
        for conv_id, piece, first, end in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv_id != chat:
                if state is not None:
                    yield done()
                chat, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_piece(piece)
            learned = unescaped(piece[first:end])
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(piece)
    if state is not None:
        yield done()


def digests(pieces: DataFrame) -> DataFrame:
    """Turns, trained text and length of each rendered chat, read back from its pieces."""
    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "slot")
        .select(F.col("conv_id").cast("long"), "piece", "loss_first", "loss_end")
        .mapInArrow(
            _digests,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
