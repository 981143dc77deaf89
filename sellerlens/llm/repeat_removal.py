"""Removes every stretch of 200 bytes that also occurs anywhere else.

A suffix array would put equal stretches side by side. Only the order by the
first 200 bytes matters here, and a difference cover gets there with few
suffixes:

1. Of every 133 positions 12 are sampled, chosen so that for any two positions
   some shift of less than 133 puts both on sampled ones. Two equal stretches of
   200 bytes therefore hold a pair of equal sampled stretches of 68 bytes.
2. The sampled stretches get names, are sorted by name in ranges of names, and
   are compared with their neighbours. Those with a name of their own drop out.
3. The suffixes that begin less than 133 bytes before a surviving sample are
   merged with them: named by their first 200 bytes, sorted and compared with
   their neighbours in the same way. Suffixes of equal name are repeats.

Texts travel in packs of a few megabytes that keep their place, so a pack sends
its sorted names and gets one bit for each back. A name goes out once for each
pack that holds it, however often it occurs.

Stretches are judged on the input, not on what is left, and never cross texts.
Null reads as empty. Texts are told apart, and stretches named, by 64 bits of
hash.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import store
from sellerlens.llm.texts import Texts, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 200
PERIOD = 133
# A perfect difference set: every difference modulo 133 occurs once.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
SAMPLED = LENGTH - PERIOD + 1
PACK_BYTES = 4 << 20


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts end to end in one row per pack; a pack is called after its first text."""
    for batch in batches:
        for i, j, t in slices(batch.column(1), PACK_BYTES):
            ids = batch.column(0).slice(i, j - i)
            yield pa.RecordBatch.from_arrays([ids[:1], *_columns(ids.to_numpy(), t)], ["pack", "ids", "starts", "data"])


def _columns(ids: np.ndarray, t: Texts) -> list[pa.Array]:
    return [
        pa.array([ids], pa.list_(pa.int64())), pa.array([t.starts], pa.list_(pa.int64())), pa.array([t.data.tobytes()], pa.binary())
    ]


def _packs(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Texts, dict]]:
    for row in range(batch.num_rows):
        values = {name: batch.column(k)[row] for k, name in enumerate(batch.schema.names)}
        ids, starts = (values[c].values.to_numpy() for c in ("ids", "starts"))
        yield values["pack"].as_py(), ids, Texts(np.frombuffer(values["data"].as_buffer(), np.uint8), starts), values


def _fits(t: Texts, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position lie in one text."""
    room = np.zeros(len(t.data) + 1, np.int32)
    long = np.diff(t.starts) >= length
    room[t.starts[:-1][long]] += 1
    room[t.starts[1:][long] - length + 1] -= 1
    return np.cumsum(room[:-1]) > 0


def _samples(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions and their names."""
    at = (np.arange(0, len(t.data), PERIOD)[:, None] + np.array(COVER)).ravel()
    at = at[at < len(t.data)]
    at = at[_fits(t, SAMPLED)[at]]
    return at, t.span_hashes(at, at + SAMPLED)


def _suspects(t: Texts, begins: np.ndarray) -> np.ndarray:
    """Positions up to PERIOD - 1 bytes before one of ``begins`` from which LENGTH bytes fit."""
    near = np.zeros(len(t.data) + 1, np.int32)
    np.add.at(near, np.maximum(begins - PERIOD + 1, 0), 1)
    np.add.at(near, begins + 1, -1)
    return np.flatnonzero((np.cumsum(near[:-1]) > 0) & _fits(t, LENGTH))


def _windows(t: Texts, values: dict) -> tuple[np.ndarray, np.ndarray]:
    at = _suspects(t, values["begins"].values.to_numpy())
    return at, t.span_hashes(at, at + LENGTH)


def _ranges(names: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2**bits equal ranges of names begins in sorted ``names``."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(names, firsts), len(names))


def _send(name_of, bits: int):
    """A row for each pack and range of names: the distinct names, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, _, t, values in _packs(batch):
                names = np.unique(name_of(t, values)[1])
                cuts = _ranges(names, bits)
                full = np.flatnonzero(np.diff(cuts))
                if len(full):
                    sent = [names[cuts[k] : cuts[k + 1]].tobytes() for k in full]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([pack] * len(full)), pa.array(full), pa.array(sent, pa.binary())], ["pack", "range", "names"]
                    )

    return run


def _compare(group: pa.Table) -> pa.Table:
    """Sorts one range of names; tells each pack which of its names another pack holds."""
    sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("names")]
    names = np.concatenate(sent)
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    shared = np.zeros(len(names), bool)
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    parts = np.split(shared, np.cumsum([len(x) for x in sent])[:-1])
    some = [k for k, x in enumerate(parts) if x.any()]
    answers = pa.array([np.packbits(parts[k]).tobytes() for k in some], pa.binary())
    rows = group.select(["pack", "range"]).take(pa.array(some, pa.int64()))
    return rows.append_column("shared", answers)


def _repeated(names: np.ndarray, values: dict, bits: int) -> np.ndarray:
    """Whether each name occurs again, in its own pack or, by the answers, in another."""
    distinct, place, times = np.unique(names, return_inverse=True, return_counts=True)
    again, cuts = times > 1, _ranges(distinct, bits)
    for answer in values["answers"].as_py() or []:
        a, b = cuts[answer["range"]], cuts[answer["range"] + 1]
        again[a:b] |= np.unpackbits(np.frombuffer(answer["shared"], np.uint8))[: b - a].astype(bool)
    return again[place]


def _narrow(bits: int):
    """Packs with only the texts that hold a repeated sample, and where those samples begin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, ids, t, values in _packs(batch):
                at, names = _samples(t)
                at = at[_repeated(names, values, bits)]
                rows = np.unique(t.owner(at))
                if len(rows):
                    less = t.take(rows)
                    at = at + (less.starts[:-1] - t.starts[rows])[np.searchsorted(rows, t.owner(at))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([pack]), *_columns(ids[rows], less), pa.array([at], pa.list_(pa.int64()))],
                        ["pack", "ids", "starts", "data", "begins"],
                    )

    return run


def _remove(bits: int):
    """The stretches to remove from each text, and the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, t, values in _packs(batch):
                at, names = _windows(t, values)
                at = at[_repeated(names, values, bits)]
                if not len(at):
                    continue
                change = np.zeros(len(t.data) + LENGTH + 1, np.int32)
                change[at] += 1
                change[at + LENGTH] -= 1
                gone = np.cumsum(change[: len(t.data)]) > 0
                for row in np.unique(t.owner(at)):
                    a, b = t.starts[row], t.starts[row + 1]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]]).astype(np.int8)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([ids[row]]),
                            pa.array([edges[::2]], pa.list_(pa.int64())), pa.array([edges[1::2]], pa.list_(pa.int64())),
                            pa.array([t.data[a:b][~gone[a:b]].tobytes()], pa.binary()),
                        ],
                        ["text_id", "first", "end", "kept"],
                    )

    return run


def _answered(packs: DataFrame, name_of, bits: int) -> DataFrame:
    """``packs`` with, for each of its ranges of names, which names other packs hold."""
    sent = packs.mapInArrow(_send(name_of, bits), "pack long, range long, names binary")
    answers = sent.groupBy("range").applyInArrow(_compare, "pack long, range long, shared binary")
    by_pack = answers.groupBy("pack").agg(F.collect_list(F.struct("range", "shared")).alias("answers"))
    return packs.join(store(by_pack, "answers"), "pack", "left")


def repeats(docs: DataFrame) -> DataFrame:
    """(text_id, first, end, kept) for each distinct text of ``docs`` that loses bytes.

    ``text_id`` is the xxhash64 of the text, ``first`` and ``end`` are the
    bounds of the removed stretches in bytes, and ``kept`` are the bytes that
    stay. A text of 200 bytes or more that several rows hold is removed whole.
    """
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").where(F.octet_length("text") >= LENGTH)
    copies = texts.groupBy("text_id").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")).where("n > 1")
    packs = store(
        texts.dropDuplicates(["text_id"]).mapInArrow(_pack, "pack long, ids array<long>, starts array<long>, data binary"), "packs"
    )
    # About 16 packs' worth of names in a range.
    bits = max(4, (packs.count() // 16).bit_length())
    schema = "pack long, ids array<long>, starts array<long>, data binary, begins array<long>"
    suspects = store(_answered(packs, lambda t, _: _samples(t), bits).mapInArrow(_narrow(bits), schema), "suspects")
    found = _answered(suspects, _windows, bits).mapInArrow(
        _remove(bits), "text_id long, first array<long>, end array<long>, kept binary"
    )
    whole = copies.select(
        "text_id", F.array(F.lit(0).cast("long")).alias("first"), F.array(F.col("size").cast("long")).alias("end"),
        F.lit(b"").alias("kept"),
    )
    return found.join(copies, "text_id", "left_anti").union(whole)
