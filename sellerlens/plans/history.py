"""Every past state of the sales fact, kept as rows with the days on which they held.

The fact changes from day to day for two reasons only: an order moves on, and
it leaves the open period. So each order has at most six states, found from its
own dates, instead of one copy of the fact for each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.calendar import as_date, day, month_key
from sellerlens.operators.joins import ITEM_COLUMNS, distinct_rows, order_lines, with_customer
from sellerlens.plans.sales import SALES_FACT_COLUMNS, described_lines
from sellerlens.sources.sinks import PARQUET_CODEC

# The status that an order had once each of these happened, latest first.
MILESTONES = {
    "delivered": "order_delivered_customer_date",
    "shipped": "order_delivered_carrier_date",
    "approved": "order_approved_at",
}


def _runs(until: dt.date, tell_open: bool) -> Column:
    """The (order_status, is_open, valid_from, valid_to) of an order, one for each unbroken run of days.

    ``tell_open`` ends a run where the order leaves the open period, even if its status stays.
    """
    last_event = F.greatest(*(as_date(c) for c in MILESTONES.values()))

    def state(on: Column) -> Column:
        then = F.coalesce(*(F.when(as_date(c) <= on, F.lit(s)) for s, c in MILESTONES.items()), F.lit("created"))
        status = F.when(last_event > on, then).otherwise(F.col("order_status"))
        is_open = on <= F.col("open_to")
        flag = is_open if tell_open else F.lit(True)
        return F.when(is_open | (status == "delivered"), F.struct(status.alias("order_status"), flag.alias("is_open")))

    states = F.transform("turns", lambda on: F.struct(on.alias("on"), state(on).alias("state")))
    turns = F.filter(states, lambda s, i: (i == 0) | ~s["state"].eqNullSafe(F.get(states, i - 1)["state"]))
    runs = F.transform(
        turns,
        lambda s, i: F.struct(
            s["state"].alias("state"),
            s["on"].alias("valid_from"),
            F.coalesce(F.date_sub(F.get(turns, i + 1)["on"], 1), day(until)).alias("valid_to"),
        ),
    )
    return F.filter(runs, lambda r: r["state"].isNotNull())


def sales_lines_history(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, products: DataFrame, customers: DataFrame, until: dt.date
) -> DataFrame:
    """Described lines of all orders purchased by ``until``, with the dates that ``sales_fact_history`` needs."""
    kept = distinct_rows(
        orders.where(as_date("order_purchase_timestamp") <= day(until)).select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp", *MILESTONES.values()
        ),
        by="customer_id",
    )
    kept = with_customer(kept, distinct_rows(customers.select("customer_id", "customer_unique_id"), by="customer_id"), ["customer_unique_id"])
    lines = order_lines(kept, distinct_rows(items.select("order_id", *ITEM_COLUMNS), by="order_id"))
    return described_lines(lines, sellers, products)


def sales_fact_history(lines: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """The sales fact of every day from ``since`` to ``until``, with ``valid_from`` and ``valid_to``, from ``sales_lines_history``.

    The fact of a day counts that day as its last one, and its open period
    starts on the first day of the month before. An order then has the status
    that follows from what had happened by that day; once all its dates have
    passed, it has the status given. Items, sellers, products and buyers count as unchanged.
    """
    bought = F.greatest(as_date("order_purchase_timestamp"), day(since))
    open_to = F.last_day(F.add_months(as_date("order_purchase_timestamp"), 1))
    turns = F.array(bought, F.date_add("open_to", 1), *(as_date(c) for c in MILESTONES.values()))
    lines = lines.withColumn("open_to", open_to).withColumn(
        "turns", F.array_sort(F.array_distinct(F.filter(turns, lambda on: on.between(bought, day(until)))))
    )
    # The open period shows missing amounts as zero, so only those change when it ends.
    missing = F.col("price").isNull() | F.col("freight_value").isNull()
    lines = lines.withColumn("run", F.explode(F.when(missing, _runs(until, True)).otherwise(_runs(until, False))))
    zero = F.lit(0).cast("decimal(12,2)")
    amounts = {c: F.when(F.col("run.state.is_open"), F.coalesce(c, zero)).otherwise(F.col(c)) for c in ("price", "freight_value")}
    lines = lines.withColumns({**amounts, "order_status": F.col("run.state.order_status")})
    return lines.withColumn("price2", F.col("price") + F.col("freight_value")).select(
        *SALES_FACT_COLUMNS, "run.valid_from", "run.valid_to"
    )


def write_history(lines: DataFrame, path: str, since: dt.date, until: dt.date) -> None:
    """Store the history of ``lines`` under ``path``, partitioned by month of purchase.

    Each line is sent to its month once and only then becomes one row for each run of days.
    """
    history = sales_fact_history(lines.hint("rebalance", "refym"), since, until)
    history.write.mode("overwrite").option("compression", PARQUET_CODEC).partitionBy("refym").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.withColumn("refym", F.col("refym").cast("string")).select(*SALES_FACT_COLUMNS, "valid_from", "valid_to")


def sales_fact_on(spark: SparkSession, path: str, on: dt.date) -> DataFrame:
    """The sales fact as it stood at the end of the day ``on``, from the stored history.

    Months of purchase after that day are not read.
    """
    then = read_history(spark, path).where((F.col("refym") <= month_key(day(on))) & day(on).between(F.col("valid_from"), F.col("valid_to")))
    return then.drop("valid_from", "valid_to")
