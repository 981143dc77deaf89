"""Compresses vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The entry nearest to a part is found by slices. For every dimension the
entries' coordinates stand sorted, and each place in that order carries a mask
of the entries before it. The distance to one entry is the initial radius: the
nearest entry lies within it in every dimension. Two searches in each dimension
give the masks at both ends of that range, hence the entries inside; the masks
of all dimensions ANDed leave the candidates, which are then measured exactly.

Vectors hold whole numbers, so distances, sums and codebooks are exact and the
same in every run. The codebooks are the only thing that the driver holds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.vectors import matrix, total

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Squared distances between numbers up to this size fit 64 bits.
LARGEST = 2**26


class Slices:
    """A codebook whose entries (rows, 64 at most) are looked up by ranges of their coordinates."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.before[1:])
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point a mask of the entries within ``radius`` of it in every dimension."""
        found = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            found &= self.before[high, d] ^ self.before[low, d]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the entry nearest to each point, the lower one of equals, and its squared distance."""
        d = self.widest
        place = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), len(self.entries) - 1)
        first = self.entries[self.order[place, d]]
        radius = np.ceil(np.sqrt(((points - first) ** 2).sum(1))).astype(np.int64) + 1
        inside = self.candidates(points, radius)
        best, code = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.uint8)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(inside >> np.uint64(k) & np.uint64(1))
            apart = ((points[rows] - entry) ** 2).sum(1)
            closer = apart < best[rows]
            best[rows[closer]], code[rows[closer]] = apart[closer], k
        return code, best


def _assign(codebooks: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the vectors, their codes and their squared distances."""
    vectors = matrix(column)
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} in size have no exact distances")
    points = vectors.reshape(len(vectors), len(codebooks), -1)
    found = [Slices(book).nearest(points[:, p]) for p, book in enumerate(codebooks)]
    return points, np.stack([code for code, _ in found], 1), np.stack([apart for _, apart in found], 1)


def fit(rows: DataFrame, vector: str, order: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks, shaped (part, entry, dimension); None for an empty table.

    They start as the vectors with the smallest ``order`` (nulls last, ties by
    vector), fewer than ``entries`` if the table has fewer rows. In each round every part goes
    to its nearest entry, and each entry becomes the mean of its parts, rounded
    down; an unused entry stays. All rows count, repeated ones each time.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    first = rows.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return None
    start = np.array([r[0] for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    codebooks = start.reshape(len(start), parts, -1).swapaxes(0, 1).copy()

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        points, codes, _ = _assign(codebooks, batch.column(0))
        table = np.zeros((*codebooks.shape[:2], 1 + points.shape[2]), np.int64)
        for p in range(len(codebooks)):
            table[p, :, 0] = np.bincount(codes[:, p], minlength=codebooks.shape[1])
            np.add.at(table[p, :, 1:], codes[:, p], points[:, p])
        return table.reshape(-1, table.shape[2])

    for _ in range(rounds):
        table = total(rows.select(vector), sums, "long").reshape(*codebooks.shape[:2], -1)
        used = table[..., 0] > 0
        codebooks[used] = table[used][:, 1:] // table[used][:, :1]
    return codebooks


def encode(rows: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """``rows`` without ``vector``, but with its ``code``, one byte for each part, and the ``error`` of that.

    ``error`` is the squared distance between the vector and its entries.
    Columns of ``rows`` that bear one of these names are replaced.
    """
    kept = rows.drop(*({"code", "error"} - {vector}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(vector)
            _, codes, apart = _assign(codebooks, batch.column(at))
            rest = [i for i in range(batch.num_columns) if i != at]
            code = pa.array(list(map(bytes, codes)), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in rest), code, pa.array(apart.sum(1))], [*(batch.schema.names[i] for i in rest), "code", "error"]
            )

    fields = [f for f in kept.schema.fields if f.name != vector]
    return kept.mapInArrow(run, T.StructType([*fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))
