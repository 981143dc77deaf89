"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.llm.staging import store


def components(links: DataFrame) -> DataFrame:
    """(node, label) for the links (a, b) between long ids: the smallest id that a node reaches.

    A node that is itself the smallest has no row. Each round hangs the larger
    neighbours of every node on its smallest one, then does the same for the
    smaller neighbours; the number of rounds grows with the logarithm of the
    longest chain. The links stay in the cluster throughout.
    """
    edges = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.min("label").alias("least"))
        above = (
            both.where("label > node")
            .join(least, "node")
            .select(F.col("label").alias("node"), F.least("node", "least").alias("label"))
        )
        least = above.groupBy("node").agg(F.min("label").alias("least"))
        below = above.join(least, "node").where("label <> least").select(F.col("label").alias("node"), F.col("least").alias("label"))
        edges = store(below.union(least).distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if now == state:
            return edges
        state = now
