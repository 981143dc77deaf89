"""Ranking and exact order statistics without gathering a whole group in one task."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.sources.sinks import shared_dir


def lower_quantile(col: str, p: float) -> Column:
    """Exact lower quantile: the smallest value v with at least ``p`` of the values <= v.

    ``percentile_disc`` keeps one counter per distinct value of the group and
    merges partial counters across tasks, so memory follows the number of
    distinct values, not of rows.
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n (distinct ranks) within each group.

    The filter on ``row_number`` lets Spark apply a per-group limit before the
    shuffle, so a huge group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_dense_rank(df: DataFrame, order: list[str], rank_col: str = "rank") -> DataFrame:
    """Dense rank of every row by ``order`` (all descending) across the whole table.

    A window without a partition would pull the whole table into one task.
    Instead the distinct sort keys are range-partitioned, numbered inside each
    partition, and shifted by the number of keys in earlier partitions (one
    small row per partition). Rows get their key's number by an equi-join.
    """
    desc = [F.col(c).desc() for c in order]
    keys = df.select(*order).distinct().repartitionByRange(*desc)
    # The ranges are read twice below, so they are fixed first.
    shared_dir(df.sparkSession)
    keys = keys.withColumn("_part", F.spark_partition_id()).checkpoint()
    local = keys.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*desc))
    )
    sizes = local.groupBy("_part").agg(F.max("_local").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(offsets, "_part").select(
        *order, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col)
    )
    return df.join(ranked, order)


def rows_below(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """``df`` with ``below``, the rows of the same group with a smaller ``value``, and ``among``, those with any.

    Null is a group like any other; a row without a value gets null for both.
    Distinct values are counted, range-partitioned and added up within each
    range; earlier ranges of the group add one small row each. So a group
    of any size is shared among tasks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_n"))
    # The ranges are read twice below, so they are fixed first.
    shared_dir(df.sparkSession)
    counts = counts.repartitionByRange(*group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*group)
    earlier = (Window.unboundedPreceding, -1)
    sizes = counts.groupBy(*group, "_part").agg(F.sum("_n").alias("_n"))
    sizes = sizes.select(
        *group, "_part", F.sum("_n").over(whole).alias("among"), F.sum("_n").over(whole.orderBy("_part").rowsBetween(*earlier)).alias("_before")
    )
    inside = F.sum("_n").over(Window.partitionBy("_part", *group).orderBy(value).rowsBetween(*earlier))
    counts = counts.withColumn("_inside", inside)

    def same(left: str, right: str, *more: str) -> Column:
        equal = [F.col(f"{left}.{c}") == F.col(f"{right}.{c}") for c in more]
        return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in group] + equal)

    below = F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    placed = counts.alias("c").join(sizes.alias("s"), same("c", "s", "_part")).select("c.*", below.alias("below"), "among")
    return df.alias("d").join(placed.alias("p"), same("d", "p", value), "left").select("d.*", "below", "among")


def first_of(column: str, keys: list[str]) -> Column:
    """1 for one row of each non-null value of ``column`` within ``keys``, else 0.

    Its sum counts distinct values. Several ``count_distinct`` in one aggregate
    copy and shuffle every row once for each; this works on rows as they are
    dealt out by (some of) ``keys``.
    """
    same = Window.partitionBy(*keys, column).orderBy(column)
    return (F.col(column).isNotNull() & (F.row_number().over(same) == 1)).cast("int")
