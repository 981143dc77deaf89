"""Columns of number lists as matrices, and sums of matrices over all tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def is_finite(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers; false for a null vector."""
    size = F.coalesce(F.size(vector), F.lit(0))
    return (size > 0) & F.coalesce(
        F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf")))), F.lit(False)
    )


def on_grid(vector: str, steps: int, offset: int = 0) -> Column:
    """Each component as the whole number of 1/``steps`` below it, plus ``offset``; null beyond 64 bits."""
    return F.transform(vector, lambda c: F.try_add(F.floor(c.cast("double") * steps), F.lit(offset).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix, one row for each list; all lists must be equally long."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and (lengths != lengths[0]).any():
        raise ValueError("the vectors differ in their number of components")
    if column.flatten().null_count:
        raise ValueError("a vector has a component without a value")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """A matrix as a list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(rows).ravel())


def total(df: DataFrame, table: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``table(batch)``, a matrix of fixed shape, over all rows of ``df``; None without rows.

    Each task adds up its own batches and Spark the entries of all tasks, so
    one matrix reaches the driver. ``kind`` is the type of an entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                own = table(batch) if own is None else own + table(batch)
        if own is not None:
            i, j = np.indices(own.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(own.ravel())], ["i", "j", "value"])

    entries = df.mapInArrow(run, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    if entries.empty:
        return None
    summed = np.zeros((entries.i.max() + 1, entries.j.max() + 1), entries.value.dtype)
    summed[entries.i, entries.j] = entries.value
    return summed
