"""The daily incremental sales job: brings the written sales fact and summary up to a new day.

The job gets a date and the raw rows that have arrived since the last run. It
keeps those rows, finds the purchase months that they or the new date change,
and rebuilds only these, in the fact and then in the summary. The files of all
other months stay. A run becomes visible as a whole, together with its date, so
a stopped run can be started again and a repeated one changes nothing.

Compared with ``incremental``, which merges changed rows key by key, this job
relies on rows that never change once sent: arrivals are only ever added.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.calendar import month_key, ntz
from sellerlens.plans import dimensions, sales
from sellerlens.plans.incremental import SALES_TABLES, affected_orders
from sellerlens.schemas import RAW_TABLES
from sellerlens.sources.runs import list_parts, listed_parts, new_folder, read_parts
from sellerlens.sources.sinks import stored, write_parquet

FACT, SUMMARY = "sales_fact", "seller_sales_summary"
# One row of these concerns orders of many months, so rows that were sent before are told apart.
SHARED_TABLES = {"sellers", "products", "category_translation"}


def _folders(listed: dict[str, str | None], table: str) -> list[str | None]:
    return [folder for part, folder in listed.items() if part.split("/")[0] == table]


def _write_months(
    spark: SparkSession, df: DataFrame, folder: str, months: list[str], rebalance: bool = True
) -> dict[str, str | None]:
    """Write ``df`` with a folder for each month; the parts of ``months`` that this gives, None where no row is left."""
    write_parquet(df.withColumn("month", F.col("refym")), folder, ["month"], rebalance=rebalance)
    written = spark.read.schema("refym string, month string").parquet(folder)
    filled = {row.month for row in written.select("month").distinct().collect()}
    table = folder.rsplit("/", 1)[1]
    return {f"{table}/{m}": f"{folder}/month={m}" if m in filled else None for m in months}


def _changed_months(
    raw: dict[str, DataFrame], arrived: dict[str, DataFrame], last: dt.date | None, as_of: dt.date, work: str
) -> list[str]:
    """Purchase months whose fact rows the arrivals or the new date can change: at most one for each month of the data."""
    bought = F.col("order_purchase_timestamp")
    orders = raw["market_orders"].where(bought < ntz(as_of + dt.timedelta(days=1)))
    changed = orders
    if last is not None:
        # Orders that become visible, and those that now have to be delivered to stay.
        spans = [(last + dt.timedelta(days=1), as_of + dt.timedelta(days=1)), (sales.default_open_from(last), sales.default_open_from(as_of))]
        moved = reduce(lambda a, b: a | b, ((bought >= ntz(start)) & (bought < ntz(end)) for start, end in spans))
        touched = stored(affected_orders(arrived, orders, raw["order_items"], raw["products"], None), f"{work}/touched")
        changed = orders.join(touched, "order_id", "left_semi").unionByName(orders.where(moved))
    return sorted(row.month for row in changed.select(month_key(bought).alias("month")).distinct().collect())


def update_sales(spark: SparkSession, path: str, arrived: dict[str, DataFrame], as_of: dt.date) -> None:
    """One run: adds the raw rows ``arrived`` and rebuilds the months that change.

    The open period starts on the first day of the month before ``as_of``. A
    date that the last completed run has reached already changes nothing; rows
    that arrive later belong to the next date.
    """
    parts = listed_parts(spark, path)
    last = max((p.as_of for p in parts), default=None)
    if last is not None and last >= as_of:
        return
    listed = {p.part: p.folder for p in parts}
    base = new_folder(path, as_of)
    changes: dict[str, str | None] = {}
    for name in SALES_TABLES:
        if name in arrived:
            changes[f"{name}/{as_of}"] = f"{base}/{name}"
            # Copies are dropped where the rows are used.
            write_parquet(arrived[name].select(*RAW_TABLES[name].fieldNames()), f"{base}/{name}")
    known = listed | changes
    new = {name: read_parts(spark, [f"{base}/{name}"], RAW_TABLES[name]) for name in SALES_TABLES if name in arrived}
    for name in new.keys() & SHARED_TABLES:
        new[name] = stored(new[name].subtract(read_parts(spark, _folders(listed, name), RAW_TABLES[name])), f"{base}/new/{name}")
        if new[name].isEmpty():
            del new[name]
    raw = {name: read_parts(spark, _folders(known, name), RAW_TABLES[name]) for name in SALES_TABLES}
    months = _changed_months(raw, new, last, as_of, base)
    if months:
        bought = F.col("order_purchase_timestamp")
        first = ntz(dt.date(int(months[0][:4]), int(months[0][4:]), 1))
        orders = raw["market_orders"].where((bought >= first) & month_key(bought).isin(months))
        items, buyers = raw["order_items"], raw["customers"]
        if last is not None:
            # Few months: their orders are sent to the items and buyers of all months, not these to them.
            orders = stored(orders, f"{base}/orders_of_months")
            items = items.join(orders.select("order_id"), "order_id", "left_semi")
            buyers = buyers.join(orders.select("customer_id"), "customer_id", "left_semi")
        dim = stored(dimensions.product_dim(raw["products"].distinct(), raw["category_translation"].distinct()), f"{base}/product_dim")
        fact = sales.sales_fact(orders, items, raw["sellers"].distinct(), dim, buyers, sales.default_open_from(as_of), as_of)
        rebuilt = _write_months(spark, fact, f"{base}/{FACT}", months, rebalance=False)
        changes |= rebuilt
        summary = sales.seller_sales_summary(read_parts(spark, list(rebuilt.values()), fact.schema))
        changes |= _write_months(spark, summary, f"{base}/{SUMMARY}", months)
    list_parts(spark, path, as_of, changes | {"run": base})


def read_sales(spark: SparkSession, path: str, table: str = FACT) -> DataFrame:
    """The fact, or the summary, as the last completed run left it."""
    folders = [f for f in _folders({p.part: p.folder for p in listed_parts(spark, path)}, table) if f]
    if not folders:
        raise FileNotFoundError(f"{path} holds no rows of {table}")
    return spark.read.parquet(*folders)


def sales_state(spark: SparkSession, path: str) -> DataFrame:
    """One row: the last completed date, its open period, and what the written tables hold."""
    as_of = max(p.as_of for p in listed_parts(spark, path))
    return read_sales(spark, path).agg(
        F.lit(as_of).alias("as_of"),
        F.lit(sales.default_open_from(as_of)).alias("open_from"),
        F.count("*").alias("fact_rows"),
        F.lit(read_sales(spark, path, SUMMARY).count()).cast("long").alias("summary_rows"),
        F.sum("price").alias("revenue"),
    )
