"""Bounded-memory summaries computed inside Spark tasks.

``heavy_hitters`` keeps a Misra-Gries summary per task: at most ``capacity``
counters, updated from Arrow batches with vectorised value counts and pruned
by subtracting the (capacity+1)-th largest count whenever it overflows.
Summaries of different tasks are merged by adding their counters, a plain
Spark aggregation. Every estimate undercounts by at most N/(capacity+1),
where N is the number of rows, so any value above that share is found.

``bernoulli_sample`` keeps each key with a fixed probability decided by a
hash of the key and a seed, so the sample does not depend on partitioning and
a rerun draws the same rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The per-task summariser is shipped to executors by value, so they run it
# whether or not this package is installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "value string, n long, is_total boolean"


def _prune(counts: dict, capacity: int) -> dict:
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counts.items() if v > cut}


def _summarise(column: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for batch in batches:
            total += len(batch)
            for value, n in batch[column].value_counts(dropna=False).items():
                key = None if pd.isna(value) else str(value)
                counts[key] = counts.get(key, 0) + int(n)
            counts = _prune(counts, capacity)
        yield pd.DataFrame(
            {
                "value": list(counts) + [None],
                "n": list(counts.values()) + [total],
                "is_total": [False] * len(counts) + [True],
            }
        )

    return run


def heavy_hitter_summaries(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-task summaries of ``column``: (value, n) counters plus one total row per task."""
    return df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summarise(column, capacity), _SUMMARY_SCHEMA
    )


def merged_counts(summaries: DataFrame) -> DataFrame:
    """Merge per-task summaries: estimated count per value (never above the true count)."""
    return (
        summaries.filter(~F.col("is_total"))
        .groupBy("value")
        .agg(F.sum("n").alias("estimate"))
    )


def uniform_hash(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) fixed by ``key`` and ``seed``."""
    return F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key draws below ``fraction``; each key kept independently."""
    return df.filter(uniform_hash(F.col(key), seed) < fraction)
