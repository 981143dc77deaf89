"""Enrichment joins of the fact tables.

All joins are equi-joins without strategy hints. Spark picks a broadcast join
only when a side is measured to be small -- statically from file sizes for a
scan, at runtime from the materialised shuffle for a derived table under
adaptive execution -- and a sort-merge join otherwise, so a dimension that
grows with the data is never forced into memory. Every dimension joined here
has at most one row per key (the raw tables promise it, or the input is
deduplicated first), so enrichment never changes the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_COLUMNS = [
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
]

CATEGORY_NAMES = ["product_category_name", "product_category_name_english"]


def distinct_rows(df: DataFrame, already_unique: bool = False, by: str | None = None) -> DataFrame:
    """Drop identical repeated rows.

    ``by`` names a key that a join on the result will use: rows are then dealt
    out by that key once, for both. Use it for keys with few rows each.

    Implemented as a hash aggregate over all columns with a map-side partial
    step, so a row copied many times collapses before the shuffle instead of
    landing whole on one task. ``already_unique`` skips the shuffle for input
    that was deduplicated before (a staged or merged table).
    """
    if already_unique:
        return df
    return (df.repartition(by) if by else df).distinct()


def order_lines(orders: DataFrame, items: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per order item; an order without items keeps one row of nulls.

    Items naming no order are dropped. Both inputs should already be free of
    identical copies. ``more`` names further item columns to keep.
    """
    return orders.join(items.select("order_id", *ITEM_COLUMNS, *more), "order_id", "left")


def with_seller(df: DataFrame, sellers: DataFrame, columns: list[str]) -> DataFrame:
    """Add seller attributes by ``seller_id``; null when unmatched."""
    return df.join(sellers.select("seller_id", *columns), "seller_id", "left")


def with_product(df: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add both category names by ``product_id``; null when unmatched."""
    dim = product_dim.select(
        "product_id", "product_category_name", "product_category_name_english"
    )
    return df.join(dim, "product_id", "left")


def with_customer(df: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """Add buyer attributes by ``customer_id``; null when unmatched.

    ``customers`` must hold one row per ``customer_id``.
    """
    return df.join(customers.select("customer_id", *columns), "customer_id", "left")


def with_location(
    df: DataFrame, centroids: DataFrame, zip_column: str, prefix: str
) -> DataFrame:
    """Add ``{prefix}_lat`` and ``{prefix}_lng`` of the centroid of ``zip_column``.

    Zips match as exact text; an unknown zip gives nulls. ``centroids`` holds
    one row per zip, so the join never multiplies rows. The centroid side is
    the same subplan whatever the role, so when a fact is joined to it twice
    (buyer and seller) Spark computes and ships it once and reuses it.
    """
    loc = centroids.select(
        F.col("geolocation_zip_code_prefix").alias("_loc_zip"),
        F.col("geolocation_lat").alias("_loc_lat"),
        F.col("geolocation_lng").alias("_loc_lng"),
    )
    joined = df.join(loc, F.col(zip_column) == F.col("_loc_zip"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.col("_loc_lat").alias(f"{prefix}_lat"),
        F.col("_loc_lng").alias(f"{prefix}_lng"),
    )
