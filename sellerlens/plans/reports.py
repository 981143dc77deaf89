"""Operational reports built on the raw tables and the two facts.

Each report is a grouped aggregate. Where a report needs a per-order figure
(items, amount), it is aggregated per order first and joined to the orders
afterwards, so the shuffle carries one row per order and no exact distinct
count has to be expanded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerlens.functions.calendar import (
    as_date,
    day,
    day_diff,
    month_key,
    months_between_keys,
    next_month_key,
    ntz,
)
from sellerlens.operators.joins import distinct_rows
from sellerlens.operators.ranking import global_dense_rank, lower_quantile, top_n_per_group

from sellerlens.plans.delivery import ALERT_REASONS, EXCLUDED_STATUSES


def _delivered_with_date(orders: DataFrame) -> DataFrame:
    return distinct_rows(
        orders.filter(
            (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
        )
    )


def _live(orders: DataFrame) -> DataFrame:
    return orders.filter(~F.col("order_status").isin(*EXCLUDED_STATUSES))


def _buyer_states(customers: DataFrame) -> DataFrame:
    return distinct_rows(customers.select("customer_id", "customer_state"))


# -- delivery performance -----------------------------------------------------


def state_flow_matrix(fact: DataFrame) -> DataFrame:
    """Seller-state to buyer-state flows of delivered items; ``fact`` carries ``customer_state``."""
    rows = fact.filter(F.col("seller_id").isNotNull())
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("dlv_km").alias("mean_km"),
        F.avg("dlv_time").cast("double").alias("mean_days"),
    )


def seller_late_rate(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Share of each seller's delivered orders per purchase month that came late."""
    o = _delivered_with_date(orders).select(
        "order_id",
        month_key("order_purchase_timestamp").alias("refym"),
        (as_date("order_delivered_customer_date") > as_date("order_estimated_delivery_date")).alias("late"),
    )
    sellers_of_order = distinct_rows(items.select("order_id", "seller_id"))
    pairs = o.join(sellers_of_order, "order_id")
    return pairs.groupBy("seller_id", "refym").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("late").alias("late_orders"),
    ).withColumn("late_rate", (F.col("late_orders") / F.col("orders")).cast("double"))


def seller_scorecard(sales_fact: DataFrame, delivery_fact: DataFrame) -> DataFrame:
    """Seller monthly sales totals side by side with delivery performance."""
    sold = (
        sales_fact.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "refym")
        .agg(
            F.count_distinct("order_id").alias("sales_orders"),
            F.sum("price").alias("sales_amount"),
        )
    )
    late = F.when(F.col("estimate_dif").isNotNull(), (F.col("estimate_dif") > 0).cast("double"))
    shipped = (
        delivery_fact.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "refym")
        .agg(
            F.count_distinct("order_id").alias("delivered_orders"),
            F.avg("dlv_time").alias("mean_dlv_time"),
            F.avg(late).alias("late_share"),
        )
    )
    both = sold.join(shipped, ["seller_id", "refym"], "full")
    return both.select(
        "seller_id",
        "refym",
        F.coalesce("sales_orders", F.lit(0)).alias("sales_orders"),
        "sales_amount",
        F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
        "mean_dlv_time",
        "late_share",
    )


def delivery_time_quantiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the customer wait per buyer state."""
    waits = _delivered_with_date(orders).select(
        "customer_id", day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("wait")
    )
    rows = waits.join(_buyer_states(customers), "customer_id")
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        lower_quantile("wait", 0.5).cast("int").alias("p50"),
        lower_quantile("wait", 0.9).cast("int").alias("p90"),
    )


DISTANCE_BANDS = ((0, 50, "0-50"), (50, 200, "50-200"), (200, 500, "200-500"), (500, 1000, "500-1000"))


def distance_band(km: str) -> F.Column:
    band = F.when(F.col(km).isNull(), F.lit("unknown"))
    for lo, hi, label in DISTANCE_BANDS:
        band = band.when((F.col(km) >= lo) & (F.col(km) < hi), F.lit(label))
    return band.otherwise(F.lit("1000+"))


def distance_band_delivery(fact: DataFrame) -> DataFrame:
    """Delivered items, mean wait and late share per distance band."""
    late = F.when(F.col("estimate_dif").isNotNull(), (F.col("estimate_dif") > 0).cast("double"))
    return (
        fact.withColumn("band", distance_band("dlv_km"))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.avg("dlv_time").alias("mean_days"),
            F.avg(late).alias("late_share"),
        )
    )


def estimate_calibration_by_state_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How well promised delivery dates held per buyer state and purchase month."""
    o = _delivered_with_date(orders).select(
        "customer_id",
        month_key("order_purchase_timestamp").alias("refym"),
        day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("err"),
        day_diff("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised"),
    )
    rows = o.join(_buyer_states(customers), "customer_id")
    return rows.groupBy("customer_state", "refym").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("err").alias("mean_error"),
        F.avg((F.col("err") > 0).cast("double")).alias("late_share"),
        F.avg("promised").alias("promised_days"),
    )


def seller_geo_reach(fact: DataFrame) -> DataFrame:
    """Buyer states served and distance spread of each seller's items; ``fact`` carries ``customer_state``."""
    rows = fact.filter(F.col("seller_id").isNotNull())
    return rows.groupBy("seller_id").agg(
        F.count_distinct("customer_state").alias("buyer_states"),
        F.count(F.lit(1)).alias("items"),
        F.max("dlv_km").alias("max_km"),
        lower_quantile("dlv_km", 0.5).alias("median_km"),
    )


AGE_BUCKETS = ((7, "0-7"), (14, "8-14"), (30, "15-30"))


def open_order_backlog(orders: DataFrame, items: DataFrame, as_of: dt.date) -> DataFrame:
    """Undelivered open orders per seller as of a date, bucketed by age in days."""
    end = ntz(as_of + dt.timedelta(days=1))
    o = _live(orders.filter(F.col("order_purchase_timestamp") < end)).filter(
        F.col("order_delivered_customer_date").isNull() | (F.col("order_delivered_customer_date") >= end)
    )
    o = distinct_rows(
        o.select("order_id", F.datediff(day(as_of), as_date("order_purchase_timestamp")).alias("age"))
    )
    bucket = F.when(F.col("age") <= AGE_BUCKETS[0][0], AGE_BUCKETS[0][1])
    for limit, label in AGE_BUCKETS[1:]:
        bucket = bucket.when(F.col("age") <= limit, label)
    bucket = bucket.otherwise("31+")
    pairs = o.join(distinct_rows(items.select("order_id", "seller_id")), "order_id").filter(
        F.col("seller_id").isNotNull()
    )
    return pairs.groupBy("seller_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("orders"))


def seller_overdue_ranking(alerts: DataFrame) -> DataFrame:
    """Sellers ranked by alerted orders, then by their worst delay (dense rank)."""
    per_seller = (
        alerts.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count_distinct("order_id").alias("alerted_orders"),
            F.max("days_late").alias("max_days_late"),
        )
    )
    ranked = global_dense_rank(per_seller, ["alerted_orders", "max_days_late"])
    return ranked.select("seller_id", "alerted_orders", "max_days_late", "rank")


def purchase_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders per weekday (1 Monday .. 7 Sunday) and hour of purchase."""
    o = distinct_rows(orders.select("order_id", "order_purchase_timestamp"))
    ts = F.col("order_purchase_timestamp")
    return o.groupBy(
        (F.weekday(as_date(ts)) + 1).alias("weekday"), F.hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


# -- sellers and categories ---------------------------------------------------


def _active_months(orders: DataFrame, items: DataFrame, status_filter) -> DataFrame:
    o = distinct_rows(
        orders.filter(status_filter).select(
            "order_id", month_key("order_purchase_timestamp").alias("refym")
        )
    )
    return distinct_rows(o.join(items.select("order_id", "seller_id"), "order_id").select("seller_id", "refym"))


def seller_churn(orders: DataFrame, items: DataFrame, last_month: str = "201810") -> DataFrame:
    """Sellers with delivered sales in a month and none in the next calendar month."""
    active = _active_months(orders, items, F.col("order_status") == "delivered")
    following = active.select("seller_id", F.col("refym").alias("_next"))
    return (
        active.filter(F.col("refym") < last_month)
        .withColumn("_next", next_month_key("refym"))
        .join(following, ["seller_id", "_next"], "left_anti")
        .select("seller_id", "refym")
    )


def new_sellers_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Number of sellers whose first live order falls in each month."""
    active = _active_months(orders, items, ~F.col("order_status").isin(*EXCLUDED_STATUSES))
    first = active.groupBy("seller_id").agg(F.min("refym").alias("refym"))
    return first.groupBy("refym").agg(F.count(F.lit(1)).alias("new_sellers"))


def category_pair_copurchase(items: DataFrame, products: DataFrame, min_orders: int = 5) -> DataFrame:
    """Category pairs bought together in at least ``min_orders`` orders.

    Orders are first grouped by their set of categories; pairs are then
    generated once per distinct set, weighted by its order count, rather than
    once per order.
    """
    cats = (
        distinct_rows(items.select("order_id", "product_id"))
        .join(products.select("product_id", "product_category_name"), "product_id")
        .filter(F.col("product_category_name").isNotNull())
    )
    baskets = cats.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_category_name")).alias("cats")
    )
    sets = baskets.filter(F.size("cats") >= 2).groupBy("cats").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.flatten(
        F.transform(
            "cats",
            lambda a, i: F.transform(
                F.slice("cats", i + 2, F.size("cats")),
                lambda b: F.struct(a.alias("cat_a"), b.alias("cat_b")),
            ),
        )
    )
    exploded = sets.select(F.inline(pairs), "n")
    return (
        exploded.groupBy("cat_a", "cat_b")
        .agg(F.sum("n").alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def seller_category_share(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Each seller's share of category revenue and the category's concentration (HHI)."""
    delivered = distinct_rows(orders.filter(F.col("order_status") == "delivered").select("order_id"))
    rows = (
        distinct_rows(items)
        .join(delivered, "order_id", "left_semi")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .filter(
            F.col("seller_id").isNotNull()
            & F.col("product_category_name").isNotNull()
            & F.col("price").isNotNull()
        )
    )
    per_seller = rows.groupBy("product_category_name", "seller_id").agg(F.sum("price").alias("revenue"))
    totals = per_seller.groupBy("product_category_name").agg(F.sum("revenue").alias("_total"))
    shared = per_seller.join(totals, "product_category_name").withColumn(
        "share", (F.col("revenue").cast("double") / F.col("_total").cast("double"))
    )
    hhi = shared.groupBy("product_category_name").agg(F.sum(F.col("share") * F.col("share")).alias("hhi"))
    return shared.join(hhi, "product_category_name").select(
        "product_category_name", "seller_id", "revenue", "share", "hhi"
    )


def seller_monthly_growth(sales_fact: DataFrame) -> DataFrame:
    """Month-over-month revenue change per seller; gaps are not bridged."""
    monthly = (
        sales_fact.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "refym")
        .agg(F.sum("price").alias("revenue"))
    )
    previous = monthly.select(
        "seller_id",
        next_month_key("refym").alias("refym"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = monthly.join(previous, ["seller_id", "refym"], "left")
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return joined.select("seller_id", "refym", "revenue", "prev_revenue", growth.alias("growth"))


def top_sellers_by_state_month(sales_fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue sellers per seller state and month."""
    zero = F.lit(0).cast("decimal(12,2)")
    revenue = (
        sales_fact.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_state", "refym", "seller_id")
        .agg(F.sum(F.coalesce("price", zero)).alias("revenue"))
    )
    ranked = top_n_per_group(
        revenue, ["seller_state", "refym"], [F.col("revenue").desc(), F.col("seller_id")], n
    )
    return ranked.select("seller_state", "refym", F.col("rank").cast("int"), "seller_id", "revenue")


def category_monthly_sales(sales_fact: DataFrame) -> DataFrame:
    """Orders, items, persons, revenue and freight per month and category."""
    return (
        sales_fact.filter(F.col("order_item_id").isNotNull())
        .groupBy("refym", "product_category_name")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("customer_unique_id").alias("persons"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
    )


def _item_totals(items: DataFrame) -> DataFrame:
    """Per order: item rows and the sum of price plus freight, nulls as zero."""
    zero = F.lit(0).cast("decimal(12,2)")
    amount = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    return distinct_rows(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(amount).alias("amount")
    )


def daily_gmv(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Gross merchandise value, orders, cancellations and items per purchase day."""
    o = distinct_rows(orders.select("order_id", "order_status", "order_purchase_timestamp"))
    per_order = o.join(_item_totals(items), "order_id", "left")
    zero = F.lit(0).cast("decimal(23,2)")
    return per_order.groupBy(as_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("amount"), zero).cast("decimal(23,2)").alias("gmv"),
    )


def seller_mtd_running_total(sales_fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-to-date revenue per seller and day, from the 1st of ``as_of``'s month.

    Each seller's calendar is generated with ``sequence`` (at most 31 days),
    not by crossing all sellers with all days.
    """
    month = as_of.strftime("%Y%m")
    first = as_of.replace(day=1)
    rows = sales_fact.filter(F.col("seller_id").isNotNull() & (F.col("refym") == month))
    daily = rows.groupBy("seller_id", as_date("order_purchase_timestamp").alias("day")).agg(
        F.sum("price").alias("_rev")
    )
    by_day = F.map_from_entries(F.collect_list(F.struct("day", "_rev"))).alias("_by_day")
    calendar = daily.groupBy("seller_id").agg(by_day).select(
        "seller_id", "_by_day", F.explode(F.sequence(day(first), day(as_of))).alias("day")
    )
    zero = F.lit(0).cast("decimal(22,2)")
    filled = calendar.select(
        "seller_id", "day", F.coalesce(F.try_element_at("_by_day", F.col("day")), zero).alias("day_revenue")
    )
    w = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "seller_id", "day", "day_revenue", F.sum("day_revenue").over(w).cast("decimal(22,2)").alias("mtd_revenue")
    )


# -- buyers -----------------------------------------------------------------


def _person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    people = distinct_rows(customers.select("customer_id", "customer_unique_id"))
    return orders.join(people, "customer_id")


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again k calendar months later."""
    o = distinct_rows(
        _live(orders).select("order_id", "customer_id", month_key("order_purchase_timestamp").alias("refym"))
    )
    months = distinct_rows(_person_orders(o, customers).select("customer_unique_id", "refym"))
    first = months.groupBy("customer_unique_id").agg(F.min("refym").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(first, "customer_unique_id")
        .withColumn("month_offset", months_between_keys("refym", "cohort").cast("int"))
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort").select(
        "cohort",
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("share"),
    )


def customer_rfm(orders: DataFrame, items: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency in days, frequency in orders and monetary value per person as of a date."""
    end = ntz(as_of + dt.timedelta(days=1))
    o = distinct_rows(
        _live(orders.filter(F.col("order_purchase_timestamp") < end)).select(
            "order_id", "customer_id", "order_purchase_timestamp"
        )
    )
    per_order = _person_orders(o, customers).join(_item_totals(items), "order_id", "left")
    zero = F.lit(0).cast("decimal(23,2)")
    return per_order.groupBy("customer_unique_id").agg(
        F.datediff(day(as_of), F.max(as_date("order_purchase_timestamp"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), zero).cast("decimal(23,2)").alias("monetary"),
    )


def repeat_customer_share_by_seller(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller, persons served and those who came back in a second order."""
    o = distinct_rows(orders.filter(F.col("order_status") == "delivered").select("order_id", "customer_id"))
    o = _person_orders(o, customers)
    pairs = distinct_rows(
        o.join(items.select("order_id", "seller_id"), "order_id").select(
            "seller_id", "customer_unique_id", "order_id"
        )
    )
    per_person = pairs.groupBy("seller_id", "customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(F.col("n") >= 2).alias("repeat_persons"),
    ).withColumn("repeat_share", (F.col("repeat_persons") / F.col("persons")).cast("double"))


def freight_ratio_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight over price per category, and the share of free-shipping items."""
    rows = distinct_rows(items).join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    agg = rows.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("freight_value") == 0).alias("free_items"),
        F.sum(F.when(both, F.col("freight_value"))).alias("_fv"),
        F.sum(F.when(both, F.col("price"))).alias("_price"),
    )
    ratio = F.when(F.col("_price") != 0, F.col("_fv").cast("double") / F.col("_price").cast("double"))
    return agg.select("product_category_name", "items", "free_items", ratio.alias("freight_ratio"))


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders per purchase month and number of distinct items."""
    o = distinct_rows(orders.select("order_id", month_key("order_purchase_timestamp").alias("refym")))
    sizes = distinct_rows(items.select("order_id", "order_item_id")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_order = o.join(sizes, "order_id", "left").withColumn(
        "basket_size", F.coalesce("_n", F.lit(0)).cast("int")
    )
    return per_order.groupBy("refym", "basket_size").agg(F.count(F.lit(1)).alias("orders"))


def seller_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per seller: alerted orders and the number of orders under each alert reason.

    Alerts are first reduced to one row per seller and order, then counted.
    """
    orders = alerts.filter(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.max("days_late").alias("days_late"), *[F.bool_or(F.col("reason") == r).alias(r) for r in ALERT_REASONS]
    )
    return orders.groupBy("seller_id").agg(
        F.count("order_id").alias("alerted_orders"),
        F.max("days_late").alias("max_days_late"),
        *[F.count_if(r).alias(r) for r in ALERT_REASONS],
    )


def seller_delivery_summary_by_category(fact: DataFrame) -> DataFrame:
    """Monthly delivery performance per seller and product category.

    Item-weighted like the seller delivery summary: every delivered item
    counts once in the means. Rows without a seller are left out.
    """
    late = F.when(F.col("estimate_dif").isNotNull(), (F.col("estimate_dif") > 0).cast("double"))
    return (
        fact.filter(F.col("seller_id").isNotNull())
        .groupBy("refym", "seller_id", "product_category_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("order_id").alias("orders"),
            F.avg("carrier_dif").alias("carrier_dif"),
            F.avg("reliabl_dif").alias("reliabl_dif"),
            F.avg("dlv_time").alias("dlv_time"),
            F.avg(late).alias("late_share"),
            F.avg("dlv_km").alias("mean_km"),
        )
    )
