"""Whitens vectors: centred, turned onto their principal components and scaled to unit variance.

Equal vectors are grouped first. The covariance weighs each distinct vector by
its number of copies, or by one, each distinct vector is whitened once, and its
copies get the result by a join. Vectors hold whole numbers, so that equal
vectors are exactly equal and their sums exact. The driver holds one
covariance matrix; its size depends on the number of dimensions alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.spreading import join_values
from sellerlens.llm.staging import store
from sellerlens.llm.vectors import lists, matrix, total

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = 32


@dataclass
class Fit:
    """What the whitening was learned from, and how well it came out."""

    n: int  # the sum of all weights
    sums: np.ndarray  # of each dimension, exact
    axes: np.ndarray  # unit eigenvectors of the covariance as columns, by falling variance
    variances: np.ndarray  # along the axes
    explained: np.ndarray  # their shares of the total variance
    identity_error: float = 0.0  # largest entry of the whitened vectors' covariance minus the identity


def _hashes(vector: str) -> list[Column]:
    """128 bits that stand for a vector where it need not travel."""
    return [F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2")]


def _fit(distinct: DataFrame, components: int) -> Fit | None:
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, weight = matrix(batch.column(0)), batch.column(1).to_numpy()
        return np.concatenate([[weight.sum()], weight @ x])[None]

    summed = total(distinct.select("x", "weight"), sums, "long")
    if summed is None:
        return None
    n, dims = int(summed[0, 0]), summed[0, 1:]

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = (n * matrix(batch.column(0)) - dims) / n
        return (centred * batch.column(1).to_numpy()[:, None]).T @ centred

    covariance = total(distinct.select("x", "weight"), scatter, "double") / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    # A direction in which the vectors don't vary can't be scaled to unit variance.
    varied = int((variances > variances[0] * 1e-12).sum()) if variances[0] > 0 else 0
    kept = min(components, varied)
    axes = axes[:, :kept] * np.sign(axes[np.abs(axes).argmax(0), range(axes.shape[1])])[:kept]
    return Fit(n, dims, axes, variances[:kept], variances[:kept] / max(np.trace(covariance), 1e-300))


def _whiten(distinct: DataFrame, fit: Fit) -> DataFrame:
    scaled = fit.axes / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = fit.n * matrix(batch.column(2)) - fit.sums
            if apart.size and np.abs(apart).max() > 2**31 / np.sqrt(apart.shape[1]):
                far = (apart.astype(object) ** 2).sum(1)  # beyond 64 bits
            else:
                far = (apart**2).sum(1)
            deviation = pa.array([str(v) for v in far])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *batch.columns[3:], lists(apart / fit.n @ scaled), deviation],
                ["h1", "h2", "weight", "copies", "whitened", "deviation"],
            )

    made = distinct.select("h1", "h2", "x", "weight", "copies").mapInArrow(
        run, "h1 long, h2 long, weight long, copies long, whitened array<double>, deviation string"
    )
    return made.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS, count_copies: bool = True) -> tuple[DataFrame, Fit | None]:
    """``rows`` without ``vector``, but with ``whitened`` and ``deviation``, and what was fitted.

    ``whitened`` has one number for each component; directions without any
    variance have none. ``deviation`` is the exact squared distance from the
    mean, times the square of the number of vectors. With ``count_copies``
    every row weighs alike in the fit, otherwise every distinct vector.
    Columns of ``rows`` that bear one of these names are replaced. An empty
    table gives an empty result and no fit.
    """
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = store(
        rows.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("copies"))
        .select(*_hashes("x"), "x", weight.alias("weight"), "copies"),
        "distinct-vectors",
    )
    fit = _fit(distinct, components)
    rest = rows.drop(vector, "whitened", "deviation").columns
    if fit is None:
        nothing = {"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("decimal(38,0)")}
        return rows.select(*rest).where("false").withColumns(nothing), None
    whitened = store(_whiten(distinct, fit), "whitened-vectors")

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        z = matrix(batch.column(0))
        return (z * batch.column(1).to_numpy()[:, None]).T @ z

    if len(fit.variances):
        found = total(whitened.select("whitened", "weight"), scatter, "double") / fit.n
        fit.identity_error = float(np.abs(found - np.eye(len(found))).max())
    keyed = rows.select(F.struct(*rest).alias("rest"), *_hashes(vector))
    return join_values(keyed, whitened.drop("weight"), ["h1", "h2"], "copies").select("rest.*", "whitened", "deviation"), fit
