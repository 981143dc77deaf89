"""Dimensions: products with their English category label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def product_dim(products: DataFrame, lookup: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each product with its category key and the lookup's English label.

    A left join, so a product whose category is null or missing from the
    lookup keeps a null label; keys compare exactly. The lookup holds one row
    per category key, so no product is dropped or repeated. ``more`` names
    further columns of either table to keep.
    """
    labels = lookup.select("product_category_name", "product_category_name_english", *[c for c in more if c in lookup.columns])
    return products.select("product_id", "product_category_name", *[c for c in more if c in products.columns]).join(
        labels, "product_category_name", "left"
    ).select("product_id", "product_category_name", "product_category_name_english", *more)
