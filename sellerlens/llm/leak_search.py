"""Finds benchmark passages in documents, small edits included.

If a passage of n characters occurs with at most k edits and is cut into k + 1
pieces, at least one piece occurs unchanged. So every document is searched for
the exact pieces, all at once by rolling hash, and only around a hit is the
edit distance taken, with a bit-parallel algorithm that handles a whole
column of the distance table in a few machine words. Test items often share a
phrase ("Which of the following"), so all that share a hit are first compared with
its surroundings at once: k edits change at most 5k runs of five bytes.

Texts are compared with A-Z read as a-z and each run of spaces as one. Null
and empty documents and passages match nothing. Repeated rows match alike.
Passages too short for a piece match only as they are, as whole words.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sellerlens.llm.texts import SPACES, Texts, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 16
RUN = 5


def normalised(text: str | None) -> bytes:
    return re.sub(rb"[\x20\x09-\x0D]+", b" ", (text or "").encode()).strip(b" ").lower()


def pieces(passage: bytes, edits_per_100: int) -> tuple[int, list[int]]:
    """Edit budget of a passage and where its budget + 1 pieces start.

    The budget shrinks where pieces would get shorter than ``PIECE`` bytes.
    """
    budget = max(0, min(len(passage) * edits_per_100 // 100, len(passage) // PIECE - 1))
    return budget, [len(passage) * k // (budget + 1) for k in range(budget + 1)]


def best_end(passage: bytes, text: bytes) -> tuple[int, int]:
    """Least edit distance of ``passage`` to any stretch of ``text``, and where the first such stretch ends.

    One integer holds the vertical differences of a column of the distance
    table, one bit a row (Myers 1999); the first row is free.
    """
    if not passage:
        return 0, 0
    where: dict[int, int] = {}
    for i, c in enumerate(passage):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(passage)) - 1, 1 << len(passage) - 1
    up, down, score = full, 0, len(passage)
    best = (score, 0)
    for j, c in enumerate(text):
        match = where.get(c, 0)
        across = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(across | up) & full, up & across
        score += bool(rise & top) - bool(fall & top)
        if score < best[0]:
            best = (score, j + 1)
        rise, fall = rise << 1 & full, fall << 1 & full
        match |= down
        up, down = (fall | ~(match | rise)) & full, rise & match
    return best


def _runs(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of each run of ``RUN`` bytes."""
    n = max(0, len(data) - RUN + 1)
    code = np.zeros(n, np.int64)
    for i in range(RUN):
        code = code * 1_000_003 + data[i : i + n]
    return code >> 7 & 0xFFFF


def _in_word(data: np.ndarray) -> np.ndarray:
    """Whether each byte is part of a letter or digit; all of non-ASCII text counts as letters."""
    return (data >= 128) | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122))


class Passages:
    """The pieces of a block of passages, ready to look up by hash."""

    def __init__(self, items: list[tuple[int, str | None]], edits_per_100: int):
        self.ids = [i for i, _ in items]
        self.texts = [normalised(x) for _, x in items]
        self.budgets, of, at = [], [], []
        for k, x in enumerate(self.texts):
            budget, starts = pieces(x, edits_per_100)
            self.budgets.append(budget)
            if len(x) >= PIECE:
                of += [k] * len(starts)
                at += starts
        joined = np.frombuffer(b"".join(self.texts), np.uint8)
        begins = np.concatenate([[0], np.cumsum([len(x) for x in self.texts], dtype=np.int64)])
        hashes = Texts(joined, begins).window_hashes(PIECE)[begins[of] + np.array(at, np.int64)] if of else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.of, self.at = hashes[order], np.array(of, np.int64)[order], np.array(at, np.int64)[order]
        self.lengths = np.array([len(x) for x in self.texts], np.int64)
        self.most_edits = np.array(self.budgets, np.int64)
        self.runs = [_runs(np.frombuffer(x, np.uint8)) for x in self.texts]
        self.near = np.zeros(1 << 16, bool)
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for k, x in enumerate(self.texts):
            if 0 < len(x) < PIECE:
                self.short.setdefault(len(x), {}).setdefault(x, []).append(k)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def likely(self, t: Texts, owner: int, hit: int, a: int, b: int) -> np.ndarray:
        """Which of the pieces a to b, all found at ``hit``, may belong to a passage that stands there."""
        of, at = self.of[a:b], self.at[a:b]
        edits = self.most_edits[of]
        first = max(int(t.starts[owner]), hit - int((at + edits).max()))
        end = min(int(t.starts[owner + 1]), hit + int((self.lengths[of] - at + 2 * edits).max()))
        around = _runs(t.data[first:end])
        self.near[around] = True
        begins = np.concatenate([[0], np.cumsum(self.lengths[of] - RUN + 1)[:-1]])
        missing = np.add.reduceat(~self.near[np.concatenate([self.runs[k] for k in of.tolist()])], begins, dtype=np.int64)
        self.near[around] = False
        return a + np.flatnonzero(missing <= RUN * edits)

    def find_short(self, t: Texts) -> Iterator[tuple[int, int, int]]:
        """(text, passage, 0) for the passages below ``PIECE`` bytes."""
        if not self.short or not len(t.data):
            return
        solid = _in_word(t.data)
        begins, ends = np.ones(len(solid) + 1, bool), np.ones(len(solid) + 1, bool)
        begins[1:-1] = ends[1:-1] = ~(solid[1:] & solid[:-1])
        begins[t.starts] = ends[t.starts] = True
        for length, passages in self.short.items():
            first = np.flatnonzero(begins[: max(0, len(solid) - length + 1)])
            first = first[ends[first + length]]
            wanted = np.frombuffer(b"".join(passages), np.uint8)
            hashes = Texts(wanted, np.arange(0, len(wanted) + 1, length)).window_hashes(length)[::length]
            first = first[np.isin(t.span_hashes(first, first + length), hashes)]
            owner = t.owner(first)
            inside = first + length <= t.starts[owner + 1]
            found = {(o, k) for o, i in zip(owner[inside].tolist(), first[inside].tolist()) for k in passages.get(t.data[i : i + length].tobytes(), ())}
            yield from ((o, k, 0) for o, k in sorted(found))

    def find(self, t: Texts) -> Iterator[tuple[int, int, int]]:
        """(text, passage, edits) for the passages that the texts of ``t`` hold."""
        yield from self.find_short(t)
        windows = t.window_hashes(PIECE)
        hits = np.flatnonzero(self.seen[windows >> np.uint64(42)])
        low = np.searchsorted(self.hashes, windows[hits])
        high = np.searchsorted(self.hashes, windows[hits], "right")
        near: dict[tuple[int, int], list[int]] = {}
        for hit, owner, a, b in zip(*(x[high > low].tolist() for x in (hits, t.owner(hits), low, high))):
            for k in self.likely(t, owner, hit, a, b).tolist():
                near.setdefault((owner, int(self.of[k])), []).append(hit - int(self.at[k]))
        for (owner, k), begins in near.items():
            passage, budget = self.texts[k], self.budgets[k]
            least, searched = budget + 1, -1
            for begin in sorted(begins):
                if begin <= searched:
                    continue
                searched = begin + budget
                first = max(int(t.starts[owner]), begin - budget)
                end = min(int(t.starts[owner + 1]), begin + len(passage) + 2 * budget)
                least = min(least, best_end(passage, t.data[first:end].tobytes())[0])
                if not least:
                    break
            if least <= budget:
                yield owner, k, least


def folded(t: Texts) -> Texts:
    """``t`` in the form that passages are compared in."""
    space = SPACES[t.data]
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[t.starts[:-1][np.diff(t.starts) > 0]] = True
    data = np.where(space, 32, t.data)[keep].astype(np.uint8)
    data[(data >= 65) & (data <= 90)] += 32
    return Texts(data, np.concatenate([[0], np.cumsum(keep)])[t.starts])


def find_passages(docs: DataFrame, passages: DataFrame, edits_per_100: int = 6, block: int = 20_000, shortest: int = PIECE) -> DataFrame:
    """(doc_id, item_id, edits) for every passage that a document holds.

    ``passages`` (item_id, text) is a test set, read in blocks of ``block``
    items; each block is sent to all tasks and all documents are searched for
    it. A passage of n bytes may differ in ``edits_per_100`` percent of them,
    less where its pieces would get shorter than 16 bytes. Passages below
    ``shortest`` bytes are not searched for: by default those below 16, since a
    word or two in a document is no sign that it holds the test set.
    """
    docs = docs.select("doc_id", "text")
    found = None
    items: list[tuple[int, str | None]] = []

    def search(items: list[tuple[int, str | None]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = Passages(sent.value, edits_per_100)
            for batch in batches:
                for i, _, t in slices(batch.column(1)):
                    rows = [(i + o, block.ids[k], e) for o, k, e in block.find(folded(t))]
                    if rows:
                        of, item, edits = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(of)), pa.array(item, pa.int64()), pa.array(edits, pa.int64())],
                            ["doc_id", "item_id", "edits"],
                        )

        return docs.mapInArrow(run, "doc_id long, item_id long, edits long")

    for row in passages.select("item_id", "text").toLocalIterator():
        if len(normalised(row.text)) < shortest:
            continue
        items.append((row.item_id, row.text))
        if len(items) == block:
            part, items = search(items), []
            found = part if found is None else found.union(part)
    if items or found is None:
        part = search(items)
        found = part if found is None else found.union(part)
    return found
