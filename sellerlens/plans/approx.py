"""Approximate answers for dashboards: sketches instead of exact shuffles.

Each function states the accuracy it gives. The sketches are merged with
partial aggregation, so their memory follows the sketch size, not the group
size, and one hot seller costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.calendar import month_key
from sellerlens.operators import sketches
from sellerlens.operators.joins import distinct_rows

# 2^13 registers: a standard error of about 1.1% keeps 99% of estimates well within 5%.
LOG_REGISTERS = 13
# Rank accuracy of the quantile sketch: errors stay below n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_seller_month(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimated distinct persons per seller and purchase month (HyperLogLog).

    The sketch of a group grows with its persons up to its full size. Most
    sellers have few buyers in a month, so a task can hold many groups.
    """
    o = distinct_rows(
        orders.filter(F.col("order_status") == "delivered").select(
            "order_id", "customer_id", month_key("order_purchase_timestamp").alias("refym")
        )
    )
    people = distinct_rows(customers.select("customer_id", "customer_unique_id"))
    rows = o.join(people, "customer_id").join(items.select("order_id", "seller_id"), "order_id")
    return rows.groupBy("seller_id", "refym").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", LOG_REGISTERS)).alias("approx_persons")
    )


def approx_delivery_time_quantiles(lead_times: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the customer wait per seller."""
    rows = lead_times.filter(F.col("seller_id").isNotNull() & F.col("dlv_time").isNotNull())
    q = F.percentile_approx("dlv_time", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        rows.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("seller_id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def approx_top_sellers(
    items: DataFrame, min_share: float = 0.0075, capacity: int = 2000
) -> DataFrame:
    """Sellers holding more than about ``min_share`` of all item rows, in one pass.

    With ``capacity`` counters per task an estimate falls short of the true
    count by at most N/(capacity+1) (0.05% of N for 2000), so with the default
    threshold every seller above 1% is reported and none below 0.5%.
    """
    summaries = sketches.heavy_hitter_summaries(items, "seller_id", capacity).checkpoint(eager=True)
    total = summaries.filter("is_total").agg(F.sum("n")).first()[0] or 0
    counts = sketches.merged_counts(summaries)
    return counts.filter(F.col("estimate") >= F.lit(min_share * total)).select(
        F.col("value").alias("seller_id"), F.col("estimate").alias("est_items")
    )


def sample_orders_by_month(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct order kept with probability ``fraction``, fixed by ``seed``.

    The draw is a hash of the order id, so every purchase month is sampled at
    the same rate and reruns keep the same orders. Copies of an order share
    its id and so its draw: the sample is taken first, in the scan, and only
    the kept rows are deduplicated.
    """
    rows = orders.select("order_id", "order_status", "order_purchase_timestamp")
    return distinct_rows(sketches.bernoulli_sample(rows, "order_id", fraction, seed))
