"""Sales: the order-item sales fact and the monthly seller sales summary.

A run is defined by two days. ``as_of`` is the last day counted. ``open_from``
starts the open period: before it only settled (delivered) orders count, and
from it to ``as_of`` every order counts whatever its status, with a missing
price or freight read as zero. Both periods come from one scan of the orders,
told apart by a flag, instead of two branches that repeat every join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.calendar import calendar_parts, ntz
from sellerlens.functions.labels import category_label, state_name
from sellerlens.operators.joins import (
    CATEGORY_NAMES,
    ITEM_COLUMNS,
    distinct_rows,
    order_lines,
    with_customer,
    with_product,
    with_seller,
)
from sellerlens.operators.ranking import first_of

DEFAULT_AS_OF = dt.date(2018, 9, 3)

SALES_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "pur_year",
    "pur_month",
    "pur_day",
    "pur_time",
    "refym",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "seller_city",
    "seller_state",
    "product_category_name",
    "product_category_name_english",
    "customer_unique_id",
    "price2",
]

SUMMARY_KEYS = [
    "refym",
    "seller_id",
    "order_status",
    "seller_state",
    "seller_city",
    "product_category_name",
    "product_category_name_english",
]


def default_open_from(as_of: dt.date) -> dt.date:
    """First day of the month before ``as_of``."""
    first = as_of.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def check_period(open_from: dt.date, as_of: dt.date) -> None:
    if open_from > as_of:
        raise ValueError(f"open_from {open_from} is later than as_of {as_of}")


def period_flags(open_from: dt.date, as_of: dt.date) -> tuple[Column, Column]:
    """(keep, is_open) conditions on an orders row for one run."""
    ts = F.col("order_purchase_timestamp")
    start, end = ntz(open_from), ntz(as_of + dt.timedelta(days=1))
    is_open = (ts >= start) & (ts < end)
    settled = (F.col("order_status") == "delivered") & (ts < start)
    return settled | is_open, is_open


def described_lines(lines: DataFrame, sellers: DataFrame | None, products: DataFrame | None) -> DataFrame:
    """Order lines with their seller's place and category names (if these tables are given), calendar parts and gross amount."""
    if sellers is not None:
        lines = with_seller(lines, sellers, ["seller_city", "seller_state"])
    if products is not None:
        lines = with_product(lines, products)
    return lines.withColumns(calendar_parts("order_purchase_timestamp")).withColumn(
        "price2", F.col("price") + F.col("freight_value")
    )


def sales_fact(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame | None,
    customers: DataFrame | None,
    open_from: dt.date,
    as_of: dt.date,
    deduplicated: bool = False,
) -> DataFrame:
    """The sales fact: one row per order item of the kept orders.

    ``products`` is the product dimension (both category names; None leaves them out,
    unless the items have them). ``customers`` may be None if the orders name their buyer. Identical
    input copies count once; an order without items keeps one row of nulls.
    ``deduplicated`` says the orders, items and buyers hold no copies already.
    """
    check_period(open_from, as_of)
    keep, is_open = period_flags(open_from, as_of)
    end = ntz(as_of + dt.timedelta(days=1))
    # The redundant upper bound reaches the Parquet scan as a pushed filter.
    kept = orders.filter(F.col("order_purchase_timestamp") < end).filter(keep)
    buyer = ["customer_unique_id"] if customers is None else []
    kept = distinct_rows(
        kept.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", *buyer), deduplicated, by="customer_id"
    ).withColumn("_open", is_open)
    # The buyer depends only on the order: join it before fanning out to items,
    # so a buyer table too large to broadcast is shuffled against orders, not items.
    if customers is not None:
        people = distinct_rows(customers.select("customer_id", "customer_unique_id"), deduplicated, by="customer_id")
        kept = with_customer(kept, people, ["customer_unique_id"])
    names = [c for c in CATEGORY_NAMES if c in items.columns]
    items = distinct_rows(items.select("order_id", *ITEM_COLUMNS, *names), deduplicated, by="order_id")
    return fact_of_lines(order_lines(kept, items, names), sellers, products)


def fact_of_lines(lines: DataFrame, sellers: DataFrame | None, products: DataFrame | None, more: Sequence[str] = ()) -> DataFrame:
    """Sales fact rows of order lines with their buyer; ``_open`` tells lines of the open period.

    Lines that have their seller's place or category names already need no
    ``sellers`` or ``products``. ``more`` names further columns to keep.
    """
    zero = F.lit(0).cast("decimal(12,2)")
    lines = lines.withColumns(
        {
            "price": F.when(F.col("_open"), F.coalesce("price", zero)).otherwise(F.col("price")),
            "freight_value": F.when(F.col("_open"), F.coalesce("freight_value", zero)).otherwise(
                F.col("freight_value")
            ),
        }
    )
    fact = described_lines(lines, sellers, products)
    return fact.select(*[c for c in SALES_FACT_COLUMNS if c in fact.columns], *more)


def seller_sales_summary(fact: DataFrame) -> DataFrame:
    """Monthly seller sales by status and category, from the sales fact.

    Null is a group value. Groups whose price sum is not above zero are
    dropped. The English label of the two categories the lookup lacks is
    filled in after grouping; ``id`` names the seller's state.

    The fact is dealt out by seller and month once, for the counts and the sums.
    """
    agg = (
        fact.select(*SUMMARY_KEYS, "order_id", "customer_unique_id", "price", "price2", "freight_value")
        .repartition("refym", "seller_id")
        .withColumns({"_order": first_of("order_id", SUMMARY_KEYS), "_cust": first_of("customer_unique_id", SUMMARY_KEYS)})
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.sum("_order").alias("cnt_order"),
            F.sum("_cust").alias("cnt_cust"),
            F.sum("price").alias("amt_1"),
            F.sum("price2").alias("amt_2"),
            F.sum("freight_value").alias("f_value"),
        )
        .filter(F.col("amt_1") > 0)
    )
    return agg.select(
        "refym",
        "seller_id",
        "order_status",
        "seller_state",
        "seller_city",
        "product_category_name",
        category_label("product_category_name", "product_category_name_english").alias(
            "product_category_name_english"
        ),
        state_name("seller_state").alias("id"),
        "cnt_order",
        "cnt_cust",
        "amt_1",
        "amt_2",
        "f_value",
        F.try_divide(F.col("amt_1").cast("double"), F.col("cnt_cust")).alias("unit_amt"),
    )
