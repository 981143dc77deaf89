"""Notifications to sellers: each delivery alert is announced once when it is raised and once when it clears."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.calendar import day
from sellerlens.plans.delivery import delivery_alerts
from sellerlens.sources.runs import list_parts, listed_parts, new_folder, read_parts

SCHEMA = "as_of date, order_id string, seller_id string, reason string, event string, days_late int"


def alert_changes(orders: DataFrame, items: DataFrame, as_of: dt.date, deduplicated: bool = False) -> DataFrame:
    """Alerts of ``as_of`` that the day before did not have, and those that only the day before had.

    ``days_late`` is the value of the day that has the alert. An alert of both
    days is no news, even if it grew. Alerts without a seller equal each other.
    """
    before = as_of - dt.timedelta(days=1)
    states = delivery_alerts(orders, items, as_of, deduplicated).withColumn("event", F.lit("raised")).unionByName(
        delivery_alerts(orders, items, before, deduplicated).withColumn("event", F.lit("cleared"))
    )
    alert = ["order_id", "seller_id", "reason"]
    changed = states.groupBy(*alert).agg(F.count("*").alias("days"), F.min("event").alias("event"), F.min("days_late").alias("days_late"))
    return changed.where("days = 1").select(day(as_of).alias("as_of"), *alert, "event", "days_late")


def notify_sellers(
    spark: SparkSession, orders: DataFrame, items: DataFrame, as_of: dt.date, path: str, deduplicated: bool = False
) -> DataFrame:
    """The daily job: adds the notifications of ``as_of`` to the table at ``path`` and returns them.

    A day that the table holds already is left as it is, whatever the raw
    tables say now, so a repeated run notifies nothing twice. A stopped run
    has announced nothing and can be started again. ``deduplicated`` says the
    orders and items hold no copies already.
    """
    part = str(as_of)
    held = {p.part: p.folder for p in listed_parts(spark, path)}
    if part not in held:
        held[part] = new_folder(path, as_of)
        alert_changes(orders, items, as_of, deduplicated).write.parquet(held[part])
        list_parts(spark, path, as_of, {part: held[part]})
    return read_parts(spark, [held[part]], SCHEMA)


def notifications(spark: SparkSession, path: str) -> DataFrame:
    """All notifications so far."""
    return read_parts(spark, [p.folder for p in listed_parts(spark, path)], SCHEMA)
