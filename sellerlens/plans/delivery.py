"""Delivery: lead times, distances, the delivery fact, its summary and alerts.

The delivery fact covers delivered orders at item grain with no date filter.
It has no item number, so identical rows are legitimate and never deduplicated
after the inputs are. Distances come from zip centroids of the cleaned
geolocation, matched on exact zip text, as a built-in column expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.calendar import as_date, day, day_diff, month_key, ntz, year_text
from sellerlens.functions.geo import haversine_km
from sellerlens.operators.joins import (
    CATEGORY_NAMES,
    distinct_rows,
    order_lines,
    with_customer,
    with_location,
    with_product,
    with_seller,
)
from sellerlens.operators.ranking import first_of

ORDER_DATES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

LEAD_TIMES = {
    # dispatch: handed to the carrier minus approved
    "carrier_dif": ("order_delivered_carrier_date", "order_approved_at"),
    # positive when the delivery came after the estimate
    "estimate_dif": ("order_delivered_customer_date", "order_estimated_delivery_date"),
    # positive when the seller missed its handover deadline
    "reliabl_dif": ("order_delivered_carrier_date", "shipping_limit_date"),
    # the customer's wait
    "dlv_time": ("order_delivered_customer_date", "order_purchase_timestamp"),
}

DELIVERY_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "pur_year",
    "refym",
    *ORDER_DATES,
    "shipping_limit_date",
    *LEAD_TIMES,
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "seller_city",
    "seller_state",
    "seller_zip_code_prefix",
    "product_category_name",
    "product_category_name_english",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "price2",
    "cust_lat",
    "cust_lng",
    "seller_lat",
    "seller_lng",
    "dlv_km",
]

ALERT_REASONS = ("late_handover", "handover_overdue", "late_delivery", "delivery_overdue")

# Orders in these statuses are closed: they raise no alert and wait in no backlog.
EXCLUDED_STATUSES = ("canceled", "unavailable")


def lead_time_columns() -> dict:
    return {name: day_diff(later, earlier) for name, (later, earlier) in LEAD_TIMES.items()}


def delivered_lines(orders: DataFrame, items: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Order lines of orders whose status is exactly ``delivered``, copies removed."""
    delivered = distinct_rows(orders.filter(F.col("order_status") == "delivered"), deduplicated)
    return order_lines(delivered, distinct_rows(items, deduplicated, by="order_id"))


def delivery_lead_times(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Four calendar-day lead times per delivered order item."""
    return delivered_lines(orders, items).select(
        "order_id", "order_item_id", "seller_id", *[c.alias(n) for n, c in lead_time_columns().items()]
    )


def seller_customer_distance(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Seller-to-buyer great-circle km per delivered order item (orders with items only)."""
    delivered = distinct_rows(
        orders.filter(F.col("order_status") == "delivered").select("order_id", "customer_id")
    )
    lines = delivered.join(distinct_rows(items).select("order_id", "order_item_id", "seller_id"), "order_id")
    lines = with_seller(lines, sellers, ["seller_zip_code_prefix"])
    lines = with_customer(
        lines,
        distinct_rows(customers.select("customer_id", "customer_zip_code_prefix")),
        ["customer_zip_code_prefix"],
    )
    lines = with_location(lines, centroids, "customer_zip_code_prefix", "cust")
    lines = with_location(lines, centroids, "seller_zip_code_prefix", "seller")
    return lines.select(
        "order_id",
        "order_item_id",
        "seller_id",
        "seller_zip_code_prefix",
        "customer_zip_code_prefix",
        haversine_km("seller_lat", "seller_lng", "cust_lat", "cust_lng").alias("dlv_km"),
    )


def delivery_fact(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    products: DataFrame | None,
    customers: DataFrame | None,
    centroids: DataFrame,
    deduplicated: bool = False,
    buyer_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The delivery fact: one row per item of delivered orders.

    ``products`` is the product dimension (None leaves out the category names,
    unless the items have them), ``customers`` may be None if the orders have the buyer's columns,
    and ``centroids`` holds one row per zip prefix. ``buyer_columns`` names
    further columns of the buyers to add. An order without items keeps one row of null item columns.
    ``deduplicated`` says the orders, items and buyers hold no copies already.
    """
    delivered = distinct_rows(orders.filter(F.col("order_status") == "delivered"), deduplicated)
    # Buyer attributes and the buyer's centroid depend only on the order, so
    # they are joined at order grain, before the fan-out to items.
    if customers is not None:
        delivered = with_customer(
            delivered,
            distinct_rows(
                customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", *buyer_columns), deduplicated
            ),
            ["customer_unique_id", "customer_zip_code_prefix", *buyer_columns],
        )
    delivered = with_location(delivered, centroids, "customer_zip_code_prefix", "cust")
    names = [c for c in CATEGORY_NAMES if c in items.columns]
    lines = order_lines(delivered, distinct_rows(items, deduplicated, by="order_id"), names)
    lines = lines.withColumns(
        {
            "pur_year": year_text("order_purchase_timestamp"),
            "refym": month_key("order_purchase_timestamp"),
            **lead_time_columns(),
        }
    ).withColumns({c: as_date(c) for c in [*ORDER_DATES, "shipping_limit_date"]})
    fact = with_seller(lines, sellers, ["seller_city", "seller_state", "seller_zip_code_prefix"])
    if products is not None:
        fact = with_product(fact, products)
    fact = with_location(fact, centroids, "seller_zip_code_prefix", "seller")
    fact = fact.withColumns(
        {
            "price2": F.col("price") + F.col("freight_value"),
            "dlv_km": haversine_km("seller_lat", "seller_lng", "cust_lat", "cust_lng"),
        }
    )
    return fact.select(*[c for c in DELIVERY_FACT_COLUMNS if c in fact.columns], *buyer_columns)


def seller_delivery_summary(fact: DataFrame) -> DataFrame:
    """Monthly seller delivery summary over delivery-fact rows.

    Every fact row weighs once in the means (an order with three items counts
    three times). Ratios are averaged per row, skipping null or zero divisors.
    Null is a group value, so orders without items form a null-seller group.
    The fact is dealt out by seller and month once, for the counts and the means.
    """
    keys = ["refym", "seller_state", "seller_city", "seller_id"]
    per_km = F.when(F.col("dlv_km") != 0, F.col("dlv_time") / F.col("dlv_km"))
    per_fv = F.when(
        F.col("freight_value") != 0, F.col("dlv_time") / F.col("freight_value").cast("double")
    )
    dealt = fact.repartition("refym", "seller_id").withColumns(
        {"_cust": first_of("customer_unique_id", keys), "_ord": first_of("order_id", keys)}
    )
    return dealt.groupBy(*keys).agg(
        F.avg("carrier_dif").alias("carrier_dif"),
        F.avg("estimate_dif").alias("estimate_dif"),
        F.avg("reliabl_dif").alias("reliabl_dif"),
        F.avg("dlv_time").alias("dlv_time"),
        F.avg(per_km).alias("dlv_time_km"),
        F.avg(per_fv).alias("dlv_time_fv"),
        F.sum("_cust").alias("cnt_cust"),
        F.sum("_ord").alias("cnt_ord"),
        F.sum("price").alias("sum_amt"),
        F.sum("price2").alias("sum_amt2"),
        F.sum("freight_value").alias("freight_value"),
    )


def open_order_lines(
    orders: DataFrame, items: DataFrame, as_of: dt.date, deduplicated: bool = False
) -> DataFrame:
    """Lines of orders purchased by ``as_of`` and not canceled or unavailable.

    Handover and delivery dated after ``as_of`` are treated as not having
    happened yet.
    """
    end = ntz(as_of + dt.timedelta(days=1))
    live = orders.filter(F.col("order_purchase_timestamp") < end).filter(
        ~F.col("order_status").isin(*EXCLUDED_STATUSES)
    )
    live = distinct_rows(live, deduplicated)
    seen = {
        c: F.when(F.col(c) < end, F.col(c))
        for c in ("order_delivered_carrier_date", "order_delivered_customer_date")
    }
    return order_lines(live, distinct_rows(items, deduplicated, by="order_id")).withColumns(seen)


def delivery_alerts(
    orders: DataFrame, items: DataFrame, as_of: dt.date, deduplicated: bool = False
) -> DataFrame:
    """Late or overdue handovers and deliveries as of ``as_of``.

    One row per (order, seller, reason) with the largest positive day count
    over the order's items of that seller. Item reasons compare the handover
    with the seller's deadline; order reasons compare the delivery with the
    estimate and are repeated for each seller of the order (null seller for
    an order without items).
    """
    today = day(as_of)
    carrier, delivered = "order_delivered_carrier_date", "order_delivered_customer_date"
    handed = F.col(carrier).isNotNull()
    arrived = F.col(delivered).isNotNull()
    days = {
        "late_handover": F.when(handed, day_diff(carrier, "shipping_limit_date")),
        "handover_overdue": F.when(~handed & ~arrived, F.datediff(today, as_date("shipping_limit_date"))),
        "late_delivery": F.when(arrived, day_diff(delivered, "order_estimated_delivery_date")),
        "delivery_overdue": F.when(~arrived, F.datediff(today, as_date("order_estimated_delivery_date"))),
    }
    reasons = F.array(
        *[F.struct(F.lit(r).alias("reason"), days[r].alias("days_late")) for r in ALERT_REASONS]
    )
    lines = open_order_lines(orders, items, as_of, deduplicated)
    exploded = lines.select("order_id", "seller_id", F.inline(reasons)).filter(F.col("days_late") > 0)
    return exploded.groupBy("order_id", "seller_id", "reason").agg(
        F.max("days_late").alias("days_late")
    )


def alert_intervals(orders: DataFrame, items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For each (order, seller, reason): the run dates in [start, end] on which it alerts.

    As the run date moves forward, each reason starts on one day and either
    stays (a late handover or delivery, once it happened) or stops when the
    awaited event happens (an overdue handover or delivery). Items of an
    order share those end points, so their intervals merge into one.
    Returns ``order_id, seller_id, reason, first_day, last_day``.
    """
    final = ntz(end + dt.timedelta(days=1))
    live = distinct_rows(
        orders.filter(F.col("order_purchase_timestamp") < final).filter(
            ~F.col("order_status").isin(*EXCLUDED_STATUSES)
        )
    )
    lines = order_lines(live, distinct_rows(items)).filter(F.col("seller_id").isNotNull())
    bought = as_date("order_purchase_timestamp")
    handed = as_date("order_delivered_carrier_date")
    arrived = as_date("order_delivered_customer_date")
    limit = as_date("shipping_limit_date")
    promised = as_date("order_estimated_delivery_date")
    open_end = F.lit(None).cast("date")
    spans = {
        "late_handover": (
            F.when(F.datediff(handed, limit) > 0, F.greatest(handed, bought)),
            open_end,
        ),
        # F.least skips nulls: an event that never happened does not end the span.
        "handover_overdue": (
            F.greatest(F.date_add(limit, 1), bought),
            F.least(F.date_sub(handed, 1), F.date_sub(arrived, 1)),
        ),
        "late_delivery": (
            F.when(F.datediff(arrived, promised) > 0, F.greatest(arrived, bought)),
            open_end,
        ),
        "delivery_overdue": (F.greatest(F.date_add(promised, 1), bought), F.date_sub(arrived, 1)),
    }
    rows = F.array(
        *[
            F.struct(F.lit(r).alias("reason"), lo.alias("lo"), hi.alias("hi"))
            for r, (lo, hi) in spans.items()
        ]
    )
    first, last = day(start), day(end)
    clipped = (
        lines.select("order_id", "seller_id", F.inline(rows))
        .filter(F.col("lo").isNotNull())
        .select(
            "order_id",
            "seller_id",
            "reason",
            F.greatest("lo", first).alias("lo"),
            F.least(F.coalesce("hi", last), last).alias("hi"),
        )
        .filter(F.col("lo") <= F.col("hi"))
    )
    return clipped.groupBy("order_id", "seller_id", "reason").agg(
        F.min("lo").alias("first_day"), F.max("hi").alias("last_day")
    )


def seller_alert_history(orders: DataFrame, items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Alerted orders per seller, run date and reason, for every run date in [start, end].

    Equivalent to running ``delivery_alerts`` once per day and counting, but
    computed in one pass: each alert interval adds +1 on its first day and -1
    after its last, and a running sum over each seller's calendar (one row
    per day of the range) gives the count per day.
    """
    spans = alert_intervals(orders, items, start, end)
    deltas = spans.select("seller_id", "reason", F.col("first_day").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select("seller_id", "reason", F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("d"))
    )
    per_day = deltas.groupBy("seller_id", "reason", "day").agg(F.sum("d").alias("d"))
    calendar = per_day.select("seller_id", "reason").distinct().select(
        "seller_id", "reason", F.explode(F.sequence(day(start), day(end))).alias("day")
    )
    running = Window.partitionBy("seller_id", "reason").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = calendar.join(per_day, ["seller_id", "reason", "day"], "left").select(
        "seller_id", "day", "reason", F.sum(F.coalesce("d", F.lit(0))).over(running).alias("orders")
    )
    return counted.filter(F.col("orders") > 0).withColumn("orders", F.col("orders").cast("bigint"))
