"""Expected late handovers, from open orders and each seller's own history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.calendar import as_date, day
from sellerlens.plans.delivery import open_order_lines

DAYS = 7


def seller_sla_breach_forecast(orders: DataFrame, items: DataFrame, as_of: dt.date, days: int = DAYS) -> DataFrame:
    """Per seller: past handovers, how many were late, those due within ``days`` days, and how many of these to expect late.

    A handover is an order with one of its sellers; its deadline is that
    seller's earliest shipping limit in the order. One that is still open s
    days before its deadline is as likely to be late as the seller's past
    handovers that were open at that time; without any, as those of all
    sellers. The past is counted once per seller and day s, so sellers of any
    size cost one aggregate with a partial step and a small join.
    """
    today = day(as_of)
    lines = open_order_lines(orders, items, as_of).where("seller_id IS NOT NULL")
    handovers = lines.groupBy("order_id", "seller_id").agg(
        F.min(as_date("shipping_limit_date")).alias("deadline"),
        F.min(as_date("order_purchase_timestamp")).alias("bought"),
        F.min(F.coalesce(as_date("order_delivered_carrier_date"), as_date("order_delivered_customer_date"))).alias("done"),
    )
    is_past = F.col("deadline") <= today
    late = F.col("done").isNull() | (F.col("done") > F.col("deadline"))
    left = F.datediff("deadline", today)
    is_due = F.col("done").isNull() & left.between(1, days)
    ahead = list(range(1, days + 1))

    def open_at(s: int):
        then = F.date_sub("deadline", s)
        return is_past & (F.col("bought") <= then) & (F.col("done").isNull() | (F.col("done") > then))

    counts = handovers.groupBy("seller_id").agg(
        F.count_if(is_past).alias("past"),
        F.count_if(is_past & late).alias("past_late"),
        F.count_if(is_due).alias("due"),
        *(F.count_if(open_at(s)).alias(f"open_{s}") for s in ahead),
        *(F.count_if(open_at(s) & late).alias(f"late_{s}") for s in ahead),
        *(F.count_if(is_due & (left == s)).alias(f"due_{s}") for s in ahead),
    )
    shares = F.array(*(F.try_divide(F.sum(f"late_{s}"), F.sum(f"open_{s}")) for s in ahead))
    counts = counts.withColumn("everywhere", counts.select(shares).scalar())
    share = {s: F.coalesce(F.try_divide(F.col(f"late_{s}"), F.col(f"open_{s}")), F.col("everywhere")[s - 1], F.lit(0.0)) for s in ahead}
    expected = sum((F.col(f"due_{s}") * share[s] for s in ahead), F.lit(0.0))
    return counts.select("seller_id", "past", "past_late", "due", expected.alias("expected_late"))
