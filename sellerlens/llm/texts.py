"""Texts as flat byte arrays, for vectorised work inside Spark tasks.

A ``Texts`` holds the UTF-8 bytes of some documents end to end. Hashes of any
span of bytes come from one running sum, so hashing all words, lines or
windows of a text costs a few passes over its bytes whatever their lengths.
Hashes have 64 bits and are the same on every machine and in every run.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Shipped to executors by value, so they run it whether or not this package is
# installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

U = np.uint64
BASE = 6364136223846793005
# Space and \t \n \v \f \r part words.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=U)
# The same codes with A-Z read as a-z.
FOLDED_CODES = CODES.copy()
FOLDED_CODES[65:91] = CODES[97:123]

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to at least ``n``."""
    if not _powers or len(_powers["up"]) <= n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 20) + 1, base, U)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64 bits."""
    h = (h ^ (h >> U(33))) * U(0xFF51AFD7ED558CCD)
    return h ^ (h >> U(29))


class Texts:
    """Bytes of consecutive texts; text i is ``data[starts[i]:starts[i + 1]]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, folded: bool = False):
        self.data, self.starts, self.folded = data, starts, folded
        self._sums: np.ndarray | None = None
        self.known: dict[str, np.ndarray] = {}

    def take(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows``, with what is ``known`` of them."""
        if len(rows) == len(self):
            return self
        parts = [self.data[self.starts[i] : self.starts[i + 1]] for i in rows]
        starts = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
        taken = Texts(np.concatenate([self.data[:0], *parts]), starts, self.folded)
        taken.known = {name: values[rows] for name, values in self.known.items()}
        return taken

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """The sum of ``per_byte`` over each text."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(per_byte, out=sums[1:])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def sums(self) -> np.ndarray:
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, U)
            codes = (FOLDED_CODES if self.folded else CODES)[self.data]
            codes *= powers(len(self.data))[0][: len(self.data)]
            np.cumsum(codes, out=self._sums[1:])
        return self._sums

    def span_hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each span ``data[first:end]``; equal bytes, equal hash."""
        return mix((self.sums[end] - self.sums[first]) * powers(len(self.data))[1][first])

    def window_hashes(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position, across text ends too."""
        n = len(self.data) - length + 1
        if n <= 0:
            return np.zeros(0, U)
        return mix((self.sums[length:] - self.sums[:n]) * powers(len(self.data))[1][:n])

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text index of every run of non-space bytes."""
        solid = ~SPACES[self.data]
        filled = np.diff(self.starts) > 0
        before = np.empty(len(solid), bool)
        before[1:] = solid[:-1]
        before[self.starts[:-1][filled]] = False
        after = np.empty(len(solid), bool)
        after[:-1] = solid[1:]
        after[self.starts[1:][filled] - 1] = False
        first = np.flatnonzero(solid & ~before)
        return first, np.flatnonzero(solid & ~after) + 1, self.owner(first)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and text index of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        owner = np.concatenate([np.arange(len(self)), self.owner(breaks)])
        first = np.concatenate([self.starts[:-1], breaks + 1])
        order = np.lexsort((first, owner))
        first, owner = first[order], owner[order]
        last = np.empty(len(owner), bool)
        last[:-1] = owner[1:] != owner[:-1]
        last[-1:] = True
        end = np.empty(len(owner), np.int64)
        end[~last] = breaks
        end[last] = self.starts[1:]
        return first, end, owner


def slices(column: pa.Array, size: int = 1 << 20, folded: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """Rows [i, j) of a text column as ``Texts`` of about ``size`` bytes; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, "right")) - 1)
        j = min(j, len(column))
        yield i, j, Texts(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], folded)
        i = j


def add_columns(
    docs: DataFrame, text: str, make: Callable[[pa.Array], list[pa.Array]], fields: str
) -> DataFrame:
    """``docs`` with the columns ``fields`` that ``make`` derives from column ``text``.

    Columns of ``docs`` that bear one of these names are replaced.
    """
    added = T._parse_datatype_string(fields)
    kept = docs.drop(*added.names)
    if text in added.names:
        raise ValueError(f"{text} is the text itself")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *added.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added.fields]))
