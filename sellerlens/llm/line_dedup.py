"""Removes lines that many documents share, and keeps one copy of each.

Lines are compared by a hash of the line without surrounding spaces and with
A-Z read as a-z. The hashes are range-partitioned together with the document
id and sorted, so that a line found in a large share of all documents spreads
over many tasks. Each task streams over its sorted rows and sums up one row
per hash; a plain aggregation joins the sums of a hash that several tasks
hold. What comes back per document is not text but a compressed bitmap of the
lines to keep.

A null text reads as empty, which is one empty line. Several rows of one id
count as one document; a null id sorts below all others.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.staging import store
from sellerlens.llm.texts import SPACES, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWEST = -(1 << 63)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _long_lines(min_chars: int):
    """A row for every line whose stripped text has ``min_chars`` code points or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, t in slices(batch.column(2), folded=True):
                first, end, owner = t.lines()
                line = np.arange(len(owner)) - np.searchsorted(owner, owner)
                solid = np.flatnonzero(~SPACES[t.data])
                left, right = np.searchsorted(solid, first), np.searchsorted(solid, end) - 1
                full = np.flatnonzero((left <= right) & (end - first >= min_chars))
                first, end = solid[left[full]], solid[right[full]] + 1
                points = np.zeros(len(t.data) + 1, np.int64)
                np.cumsum(t.data & 0xC0 != 0x80, out=points[1:])
                long = points[end] - points[first] >= min_chars
                keys = t.span_hashes(first[long], end[long]).view(np.int64)
                rows = pa.array(owner[full[long]] + i)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(keys), pa.array(line[full[long]])],
                    ["row", "doc_id", "key", "line"],
                )

    return run


def _sum_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and largest id of each run of equal keys, from rows sorted by key and id."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = (c.to_numpy() for c in batch.columns)
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        fresh = new | np.concatenate([[True], ids[1:] != ids[:-1]])
        fresh[0] = before != (keys[0], ids[0])
        before = (keys[-1], ids[-1])
        runs = np.flatnonzero(new)
        last = np.append(runs[1:], len(keys)) - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[runs]), pa.array(ids[last]), pa.array(np.add.reduceat(fresh.astype(np.int64), runs))],
            ["key", "keeper", "n"],
        )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for dropped in batch.column(1).to_pylist():
            bits = np.ones(max(dropped) // 8 * 8 + 8, bool)
            bits[dropped] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        dropped = pa.array([len(x) for x in batch.column(1).to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), dropped, pa.array(keep, pa.binary())], ["row", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """(row, n_dropped, keep) for each document that loses lines.

    A line of ``min_chars`` code points or more that ``min_docs`` documents
    hold stays only in the one with the largest id. ``keep`` is a zlib-packed
    bitmap with one bit a line; lines beyond its end stay. ``row`` is the hash
    of id and text by which ``drop_lines`` finds the document again.
    """
    rows = docs.select(_row_key().alias("row"), F.coalesce("doc_id", F.lit(LOWEST)).alias("doc_id"), "text")
    lines = store(rows.mapInArrow(_long_lines(min_chars), "row long, doc_id long, key long, line long"), "lines")
    runs = (
        lines.select("key", "doc_id")
        .repartitionByRange("key", "doc_id")
        .sortWithinPartitions("key", "doc_id")
        .mapInArrow(_sum_runs, "key long, keeper long, n long")
    )
    shared = runs.groupBy("key").agg(F.max("keeper").alias("keeper"), F.sum("n").alias("n")).where(F.col("n") >= min_docs)
    dropped = lines.join(shared, "key").where(F.col("doc_id") < F.col("keeper"))
    return dropped.groupBy("row").agg(F.collect_set("line").alias("lines")).mapInArrow(_bitmaps, "row long, n_dropped long, keep binary")


@F.pandas_udf(T.StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of each text that its bitmap keeps; null where there is no bitmap."""

    def one(lines: list[str], packed: bytes) -> str:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))
        return "\n".join(x for i, x in enumerate(lines) if i >= len(bits) or bits[i])

    return pd.Series([None if k is None else one(t.split("\n"), k) for t, k in zip(text, keep)], dtype=object)


def drop_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping. A null text stays null.
    """
    docs = docs.drop("n_lines", "n_dropped")
    found = keep_bitmaps(docs, min_docs, min_chars).withColumnsRenamed({"row": "_row", "keep": "_keep"})
    joined = docs.withColumn("_row", _row_key()).join(found, "_row", "left")
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    changed = kept_lines(F.when(F.col("_keep").isNotNull(), F.col("text")), "_keep")
    return joined.select(
        *(F.coalesce(changed, "text").alias("text") if c == "text" else F.col(c) for c in docs.columns),
        F.coalesce(breaks.cast("long") + 1, F.lit(1).cast("long")).alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
    )
