"""How sellers do against their own past and against each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.calendar import as_date, day, day_diff, month_key
from sellerlens.operators.joins import distinct_rows, with_product
from sellerlens.operators.ranking import rows_below
from sellerlens.plans.delivery import EXCLUDED_STATUSES, delivered_lines

# Handovers that a seller needs before its past tells what is usual.
LEAST_HANDOVERS = 30
# In standard deviations: what each day forgives, and the score that warns.
SLACK = 0.5
WARNING = 5.0


def seller_slowdown_watch(orders: DataFrame, items: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Per seller: usual days from approval to handover, and a score that rises while they take longer.

    The score is a cumulative sum (CUSUM): from ``since`` on, each day adds how
    far its mean lies above the usual, in standard errors, less ``SLACK``, and
    the score never falls below zero. ``slow_since`` is the day on which a score
    above ``WARNING`` began to rise. Handovers are first added up by seller
    and day, so what is folded for one seller has one entry a day at most.
    """
    carrier = "order_delivered_carrier_date"
    live = orders.where(~F.col("order_status").isin(*EXCLUDED_STATUSES)).where(
        (as_date(carrier) <= day(as_of)) & (as_date("order_approved_at") <= day(as_of))
    )
    live = distinct_rows(live.select("order_id", as_date(carrier).alias("on"), day_diff(carrier, "order_approved_at").cast("long").alias("days")))
    handovers = live.join(items.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct(), "order_id")
    daily = handovers.groupBy("seller_id", "on").agg(
        F.count("*").alias("n"), F.sum("days").alias("days"), F.sum(F.col("days") * F.col("days")).alias("squares")
    )
    is_past = F.col("on") < day(since)
    sellers = daily.groupBy("seller_id").agg(
        *(F.sum(F.when(is_past, F.col(c))).alias(c) for c in ("n", "days", "squares")),
        F.coalesce(F.sum(F.when(~is_past, F.col("n"))), F.lit(0)).alias("recent"),
        F.array_sort(F.collect_list(F.when(~is_past, F.struct("on", "n", "days")))).alias("lately"),
    )
    # From whole numbers, so that a seller that never varies has a spread of exactly zero.
    spread = F.sqrt(F.col("n") * F.col("squares") - F.col("days") * F.col("days")) / F.col("n")
    sellers = sellers.where(F.col("n") >= LEAST_HANDOVERS).withColumns({"usual_days": F.col("days") / F.col("n"), "spread": spread})

    def add(so_far, today):
        above = (today["days"] / today["n"] - F.col("usual_days")) / F.col("spread") * F.sqrt(today["n"])
        score = F.greatest(so_far["score"] + above - SLACK, F.lit(0.0))
        return F.struct(score.alias("score"), F.when(score > 0, F.coalesce(so_far["since"], today["on"])).alias("since"))

    start = F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("date").alias("since"))
    watched = sellers.where("spread > 0").withColumn("sum", F.aggregate("lately", start, add))
    slow_since = F.when(F.col("sum.score") > WARNING, F.col("sum.since"))
    return watched.select("seller_id", "usual_days", "recent", "sum.score", slow_since.alias("slow_since"))


def seller_peer_benchmark(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and seller of delivered goods: the share of its peers that do worse.

    Peers sell mostly the same category that month. They are compared by
    revenue, by the share of items that came after the promised date, and by
    the mean days from approval to handover; equal peers do not do worse, and
    those without a value are left out.
    """
    lines = with_product(delivered_lines(orders, items).where("seller_id IS NOT NULL"), products).select(
        month_key("order_purchase_timestamp").alias("refym"),
        "seller_id",
        F.col("product_category_name").alias("category"),
        "price",
        day_diff("order_delivered_customer_date", "order_estimated_delivery_date").alias("late"),
        day_diff("order_delivered_carrier_date", "order_approved_at").alias("dispatch"),
    )
    by_category = lines.groupBy("refym", "seller_id", "category").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.count_if(F.col("late") > 0).alias("late"),
        F.count("late").alias("arrived"),
        F.sum("dispatch").alias("dispatch"),
        F.count("dispatch").alias("dispatched"),
    )
    main = F.min(F.struct(-F.col("revenue"), F.col("category").isNull(), "category"))["category"]
    sellers = by_category.groupBy("refym", "seller_id").agg(
        main.alias("category"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.try_divide(F.sum("late"), F.sum("arrived")).alias("late_share"),
        F.try_divide(F.sum("dispatch"), F.sum("dispatched")).alias("dispatch_days"),
    )
    # For each measure, more is better.
    measures = {"revenue": F.col("revenue").cast("double"), "late": -F.col("late_share"), "dispatch": -F.col("dispatch_days")}
    each = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items())))
    ranked = rows_below(sellers.select("*", each), ["refym", "category", "measure"], "value")
    share = F.try_divide(F.col("below"), F.col("among") - 1)
    return ranked.groupBy(*sellers.columns).agg(
        (F.max(F.when(F.col("measure") == "revenue", F.col("among"))) - 1).alias("peers"),
        *(F.max(F.when(F.col("measure") == name, share)).alias(f"ahead_{name}") for name in measures),
    )
