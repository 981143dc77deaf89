"""Mixes sources to target weights.

Every source gets a budget of words. Whole passes over a source come first;
what is left of its budget goes to documents drawn without replacement, each
with a chance that grows with its quality (weighted sampling with exponential
keys: the smallest values of -ln(u) / weight win). The document on the edge of
the budget gives its first words only, so a budget is met to the word.

The draws depend on the ids, texts and seed alone, so reruns agree. A source of
any size is spread over many tasks: its keys fall into buckets, the words of
the buckets are summed first, and only inside a bucket are keys sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.llm.staging import store

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space, \\t, \\n, \\v, \\f and \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def clean_share(text: str = "text") -> Column:
    """A quality weight from 0.1 to 1 that falls with the share of markup symbols in a text."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """(source, source_size, target) for one row per source with its ``source_size``.

    Sources by code point, null last, take ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight. Filling sources in the order of
    limit to weight gives those targets at once: a source is full when its
    limit is below its share of what the ones before it leave.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn("limit", limit)
    upto = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - (F.sum("limit").over(upto) - F.col("limit"))
    level = ranked.withColumn("level", left / F.sum("weight").over(onward))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    common = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return level.select(
        "source", "source_size", F.when(full, F.col("limit")).otherwise(common * F.col("weight")).alias("target")
    )


def mix(
    docs: DataFrame,
    quality: Column | None = None,
    weights: tuple[float, ...] = WEIGHTS,
    most: float = 3.0,
    seed: int = 17,
    buckets: int = 4096,
) -> DataFrame:
    """(row, doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``row`` is a hash of id and text. ``taken`` counts the words that the mix
    takes of the document, repeats included. Null and empty texts have size 0;
    null sources form one source. Rows that are equal in id and text share a
    draw and are taken one after the other.
    """
    u = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << 52) - 1) + F.lit(0.5)) / float(1 << 52)
    weight = F.greatest(clean_share() if quality is None else quality, F.lit(1e-3))
    # exp(-key) = u ** (1 / weight) lies in (0, 1) and falls as the key rises.
    rank = 1 - F.pow(u, 1 / weight)
    rows = store(
        docs.select(
            F.xxhash64("doc_id", "text").alias("row"), "doc_id", "source",
            word_count().alias("size"), rank.alias("rank"),
        ),
        "mix",
    ).withColumn("bucket", F.floor(F.col("rank") * buckets))
    per_bucket = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    per_source = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    plan = (
        per_bucket.alias("b")
        .join(per_source.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
        .select("b.source", "bucket", "before", "source_size", "target")
    )
    inside = Window.partitionBy("r.source", "r.bucket").orderBy("rank", "row", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    drawn = budget - passes * F.col("source_size") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (
        rows.alias("r")
        .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.bucket") == F.col("p.bucket")))
        .select(
            "row", "doc_id", "size", "source_size", "target",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", drawn))).cast("long").alias("taken"),
        )
    )
