"""Data-quality reports over the raw tables.

These surface the problems the datasets work around -- copies, orphans,
contradictory timestamps, unknown zips, untranslated categories and invalid
state codes -- so they can be fixed at the source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.labels import VALID_STATE_CODES
from sellerlens.operators.joins import distinct_rows
from sellerlens.schemas import TABLE_KEYS

KNOWN_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no item row names, with their status as given."""
    o = distinct_rows(orders.select("order_id", "order_status"))
    return o.join(items.select("order_id"), "order_id", "left_anti")


def orphan_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows naming an order that does not exist."""
    i = distinct_rows(items.select("order_id", "order_item_id", "seller_id"))
    return i.join(orders.select("order_id"), "order_id", "left_anti")


def duplicate_rows(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """One row: all rows, identical repeats, and keys carried by differing rows.

    Rows are counted per distinct value first, then per key, then overall:
    three aggregates in a chain, each with a map-side partial step.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    if key:
        per_key = counted.groupBy(*key).agg(
            F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_copies")
        )
        conflicting = F.count_if(F.col("_versions") >= 2)
    else:
        per_key = counted.withColumn("_versions", F.lit(1))
        conflicting = F.lit(0)
    return per_key.agg(
        F.lit(name).alias("table"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_copies") - F.sum("_versions"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        conflicting.cast("bigint").alias("conflicting_keys"),
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, identical repeats and conflicting keys of every raw table."""
    parts = [duplicate_rows(name, df, TABLE_KEYS.get(name, [])) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def status_timestamp_conflicts(orders: DataFrame) -> DataFrame:
    """Orders whose timestamps contradict their status or each other."""
    o = distinct_rows(orders)
    status = F.col("order_status")
    delivered_at = F.col("order_delivered_customer_date")
    carrier = F.col("order_delivered_carrier_date")

    def before(a: Column, b: Column) -> Column:
        return a.isNotNull() & b.isNotNull() & (a < b)

    problems = {
        "delivered_without_date": (status == "delivered") & delivered_at.isNull(),
        "date_without_delivered": delivered_at.isNotNull() & ~(status == "delivered"),
        "handover_before_purchase": before(carrier, F.col("order_purchase_timestamp")),
        "handover_before_approval": before(carrier, F.col("order_approved_at")),
        "delivery_before_handover": before(delivered_at, carrier),
        "odd_status_text": ~status.isin(*KNOWN_STATUSES),
    }
    flags = F.array(
        *[F.struct(F.lit(name).alias("problem"), F.coalesce(cond, F.lit(False)).alias("hit")) for name, cond in problems.items()]
    )
    return distinct_rows(
        o.select("order_id", F.inline(flags)).filter("hit").select("order_id", "problem")
    )


def unknown_zip_report(customers: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Buyer and seller zip prefixes with no centroid, and how many records use each."""
    known = centroids.select(F.col("geolocation_zip_code_prefix").alias("zip"))

    def role(name: str, df: DataFrame, column: str) -> DataFrame:
        zips = df.select(F.col(column).alias("zip"))
        return (
            zips.join(known, "zip", "left_anti")
            .groupBy("zip")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.lit(name).alias("role"), "zip", "records")
        )

    buyers = distinct_rows(customers).select("customer_zip_code_prefix")
    return role("customer", buyers, "customer_zip_code_prefix").unionByName(
        role("seller", distinct_rows(sellers), "seller_zip_code_prefix")
    )


def untranslated_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Category keys used by products that the English lookup lacks."""
    used = products.filter(F.col("product_category_name").isNotNull())
    return (
        used.join(lookup.select("product_category_name"), "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def invalid_state_codes(sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """State values outside the 27 upper-case codes, null included, per source."""

    def invalid(source: str, df: DataFrame, column: str) -> DataFrame:
        value = F.col(column)
        bad = df.filter(value.isNull() | ~value.isin(*VALID_STATE_CODES))
        return bad.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "value", "rows"
        )

    return reduce(
        DataFrame.unionByName,
        [
            invalid("sellers", sellers, "seller_state"),
            invalid("customers", customers, "customer_state"),
            invalid("geolocation", geolocation, "geolocation_state"),
        ],
    )
