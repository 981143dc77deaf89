"""Joins many rows to one value for each key, where a few keys may hold most of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more than this share (one in ...) of all rows is split.
SHARE = 256


def join_values(rows: DataFrame, values: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with the columns of ``values``, matched on ``keys``; nulls equal each other.

    ``values`` has one row for each key, and in ``count``, which is left out of
    the result, how many rows bear it. Rows with a frequent key are dealt out
    to several tasks, each of which gets a copy of the value. No more than
    ``SHARE`` keys can be that frequent, so their list is small at any size of
    the tables. Rows without a value drop out. The keys have the same types on
    both sides.
    """
    every = values.agg(F.sum(count)).first()[0] or 1
    parts = F.ceil(F.col(count) * SHARE / every).cast("int")
    frequent = dict(values.where(F.col(count) * SHARE > every).select(F.xxhash64(*keys), parts).collect())

    def split(side: str) -> Column:
        key = F.xxhash64(*(F.col(f"{side}.{k}") for k in keys))
        found = F.create_map(*(F.lit(x) for pair in frequent.items() for x in pair))[key]
        return F.when(key.isin(*frequent), found).otherwise(1)

    same = reduce(lambda a, b: a & b, (F.col(f"row.{k}").eqNullSafe(F.col(f"value.{k}")) for k in keys))
    left, right = rows.select(F.struct("*").alias("row")), values.select(F.struct("*").alias("value"))
    if frequent:
        left = left.withColumn("part", F.pmod(F.xxhash64("row"), split("row")).cast("int"))
        right = right.withColumn("copy", F.explode(F.sequence(F.lit(0), split("value") - 1)))
        same &= F.col("part") == F.col("copy")
    return left.join(right, same).select("row.*", *(F.col(f"value.{c}") for c in values.columns if c not in {*keys, count}))
