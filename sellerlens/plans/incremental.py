"""Incremental refresh of the written sales fact.

Raw rows arrive in increments. The rows of each increment are kept as they
came, under the number of its run; where a key arrived again, the rows of its
last run count, identical copies once. Only the orders that the increment can
change are put into the fact anew:

* orders with new order or item rows;
* orders whose items name a seller, product or category label that arrived;
* orders whose buyer row arrived;
* when the run boundary moves, every order purchased between the earlier and
  the later boundary (they may enter, leave, or switch between the settled
  and the open rule).

Each joined row carries the number of the last run that brought a part of it,
so the joins that build the fact rows also tell which orders changed, and large
tables are sent over the network once for both. The rows of changed orders then
replace their old ones in the ``refym`` months these live in; the files of other
months stay.

A run's months count all at once, when they are listed at its end. An increment
that was stopped is simply applied again: nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.calendar import month_key, ntz
from sellerlens.operators.joins import ITEM_COLUMNS, order_lines
from sellerlens.plans import dimensions, sales
from sellerlens.schemas import RAW_TABLES, TABLE_KEYS
from sellerlens.sources.runs import list_parts, listed_parts, new_folder, read_parts
from sellerlens.sources.sinks import write_parquet
from sellerlens.sources.upsert import read_table

FACT_COLUMNS = sales.SALES_FACT_COLUMNS

# The raw tables the sales fact is built from.
SALES_TABLES = ("market_orders", "order_items", "sellers", "products", "category_translation", "customers")


@dataclass(frozen=True)
class Period:
    open_from: dt.date
    as_of: dt.date


def state_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Every row of a raw table that has arrived, with ``run``, the number of the run that brought it."""
    schema = T.StructType([*RAW_TABLES[name], T.StructField("run", T.LongType())])
    df = read_table(spark, f"{state_dir}/{name}", schema)
    return spark.createDataFrame([], schema) if df is None else df


def merge_increment(spark: SparkSession, state_dir: str, increment: dict[str, DataFrame]) -> int:
    """Add the raw rows of ``increment`` to those under ``state_dir``; returns the number of this run."""
    for name in increment:
        if name not in SALES_TABLES:
            raise ValueError(f"{name} is not an input of the sales fact")
    runs = [state_table(spark, state_dir, name).select("run") for name in SALES_TABLES]
    run = (reduce(DataFrame.unionByName, runs).agg(F.max("run")).first()[0] or 0) + 1
    for name, rows in increment.items():
        write_parquet(rows.select(*RAW_TABLES[name].fieldNames()), f"{state_dir}/{name}/run={run}", mode="append")
    return run


def latest(rows: DataFrame, key: list[str], run: str = "run") -> DataFrame:
    """The rows that each key's last run brought, identical copies once."""
    last = F.max(run).over(Window.partitionBy(*key))
    return rows.withColumn("_last", last).where(F.col(run) == F.col("_last")).drop("_last").distinct()


def affected_orders(
    increment: dict[str, DataFrame],
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    moved: tuple[dt.date, dt.date] | None,
) -> DataFrame:
    """Order ids whose fact rows the increment (or a boundary move) can change."""
    parts = []
    if "market_orders" in increment:
        parts.append(increment["market_orders"].select("order_id"))
    if "order_items" in increment:
        parts.append(increment["order_items"].select("order_id"))
    if "sellers" in increment:
        changed = increment["sellers"].select("seller_id")
        parts.append(items.join(changed, "seller_id", "left_semi").select("order_id"))
    changed_products = []
    if "products" in increment:
        changed_products.append(increment["products"].select("product_id"))
    if "category_translation" in increment:
        labels = increment["category_translation"].select("product_category_name")
        changed_products.append(products.join(labels, "product_category_name", "left_semi").select("product_id"))
    for changed in changed_products:
        parts.append(items.join(changed, "product_id", "left_semi").select("order_id"))
    if "customers" in increment:
        changed = increment["customers"].select("customer_id")
        parts.append(orders.join(changed, "customer_id", "left_semi").select("order_id"))
    if moved is not None:
        start, end = moved
        ts = F.col("order_purchase_timestamp")
        parts.append(orders.filter((ts >= ntz(start)) & (ts < ntz(end + dt.timedelta(days=1)))).select("order_id"))
    if not parts:
        return orders.select("order_id").limit(0)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.distinct()


def _orders_with_buyers(spark: SparkSession, state_dir: str, run: int) -> DataFrame:
    """Orders with their buyer's ``customer_unique_id``, dealt out by order.

    ``order_news`` is the last run that brought a part of the row, and
    ``homes`` holds the months where runs before ``run`` may have put the order.
    """
    buyers = state_table(spark, state_dir, "customers").select("customer_id", "customer_unique_id", F.col("run").alias("buyer_run"))
    buyers = latest(buyers.repartition("customer_id"), ["customer_id"], "buyer_run")
    orders = state_table(spark, state_dir, "market_orders").select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "run"
    )
    orders = orders.join(buyers, "customer_id", "left").withColumn("order_news", F.greatest("run", "buyer_run")).drop("buyer_run")
    before = F.when(F.col("run") < run, month_key("order_purchase_timestamp"))
    homes = F.collect_set(before).over(Window.partitionBy("order_id"))
    return latest(orders.repartition("order_id").withColumn("homes", homes), ["order_id"]).drop("run")


def _items_with_names(spark: SparkSession, state_dir: str, work: str) -> DataFrame:
    """Items with their seller's place and category names, dealt out by order, and ``item_news`` likewise."""
    sellers = latest(state_table(spark, state_dir, "sellers"), ["seller_id"])
    products = latest(state_table(spark, state_dir, "products"), ["product_id"])
    labels = latest(state_table(spark, state_dir, "category_translation"), ["product_category_name"])
    dim = dimensions.product_dim(
        products.withColumnRenamed("run", "product_run"), labels.withColumnRenamed("run", "label_run"), ["product_run", "label_run"]
    )
    # Read back from its files, the dimension has a known size: a small one is sent to the items, not they to it.
    write_parquet(dim, f"{work}/product_dim")
    dim = spark.read.schema(dim.schema).parquet(f"{work}/product_dim")
    items = (
        state_table(spark, state_dir, "order_items")
        .join(sellers.select("seller_id", "seller_city", "seller_state", F.col("run").alias("seller_run")), "seller_id", "left")
        .join(dim, "product_id", "left")
        .withColumn("item_news", F.greatest("run", "seller_run", "product_run", "label_run"))
        .drop("seller_run", "product_run", "label_run")
    )
    return latest(items.repartition("order_id"), TABLE_KEYS["order_items"]).drop("run")


def changed_lines(spark: SparkSession, state_dir: str, work: str, run: int, moved: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Lines of every order that run ``run``, or a boundary move, can change."""
    items = _items_with_names(spark, state_dir, work)
    more = [c for c in items.columns if c not in ("order_id", *ITEM_COLUMNS)]
    lines = order_lines(_orders_with_buyers(spark, state_dir, run), items, more)
    news = F.max(F.greatest("order_news", "item_news")).over(Window.partitionBy("order_id"))
    changed = F.col("_news") == run
    if moved is not None:
        start, end = moved
        ts = F.col("order_purchase_timestamp")
        changed = changed | ((ts >= ntz(start)) & (ts < ntz(end + dt.timedelta(days=1))))
    return lines.withColumn("_news", news).where(changed).drop("_news", "order_news", "item_news")


_WRITTEN = "order_id string, homes array<string>, counts boolean, month string"


def _months(df: DataFrame) -> set[str]:
    """The months in the only column of ``df``: a short list."""
    return {row[0] for row in df.distinct().collect()}


def refresh_sales_fact(
    spark: SparkSession,
    fact_path: str,
    state_dir: str,
    increment: dict[str, DataFrame],
    period: Period,
    previous: Period | None = None,
) -> None:
    """Apply one increment of raw rows to the written sales fact at ``fact_path``.

    ``period`` is the run boundary after this increment and ``previous`` the
    one the fact was last refreshed with (None for the first increment).
    """
    sales.check_period(period.open_from, period.as_of)
    run = merge_increment(spark, state_dir, increment)
    moved = None
    if previous is not None and previous != period:
        moved = (
            min(previous.open_from, period.open_from),
            max(previous.as_of, period.as_of),
        )
    # Runs follow each other by the day they are made on, since the boundary may also move back.
    today = dt.date.today()
    listed = {p.part: p.folder for p in listed_parts(spark, fact_path)}
    work = new_folder(fact_path, today)

    # Changed orders that no longer count are written as well: their old rows have to go.
    keep, is_open = sales.period_flags(period.open_from, period.as_of)
    lines = changed_lines(spark, state_dir, work, run, moved)
    fact = sales.fact_of_lines(lines.withColumns({"_open": is_open, "counts": F.coalesce(keep, F.lit(False))}), None, None, ["counts", "homes"])
    rows = f"{work}/rows"
    write_parquet(fact.withColumn("month", F.col("refym")), rows, ["counts", "month"], rebalance=False)
    schema = fact.drop("counts", "homes").schema

    written = read_table(spark, rows, _WRITTEN)
    if written is None:
        return
    filled = _months(written.where("counts").select("month"))
    months = filled | _months(written.select(F.explode("homes")))
    others = [folder for month, folder in listed.items() if month in months and folder]
    if others:
        same_order = F.col("f.order_id").eqNullSafe(F.col("c.order_id"))
        kept = read_parts(spark, others, schema).alias("f").join(written.select("order_id").alias("c"), same_order, "left_anti")
        write_parquet(kept.withColumn("month", F.col("refym")), f"{rows}/counts=true", ["month"], mode="append")
        filled = _months(read_table(spark, rows, _WRITTEN).where("counts").select("month"))
    if months:
        list_parts(spark, fact_path, today, {m: f"{rows}/counts=true/month={m}" if m in filled else None for m in months})


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The incrementally maintained fact, columns in the order of the full build."""
    folders = [p.folder for p in listed_parts(spark, fact_path) if p.folder]
    if not folders:
        raise FileNotFoundError(f"{fact_path} holds no rows of the sales fact")
    return spark.read.parquet(*folders).select(*FACT_COLUMNS)
