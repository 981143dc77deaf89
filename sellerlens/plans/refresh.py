"""Jobs that write datasets: full refreshes, keyed merges of raw feeds, exports.

A full refresh recomputes every dataset and overwrites it, so a rerun
replaces the earlier output and a stopped run, restarted with the same
arguments, converges to the same files. Dependent datasets are built from the
files written earlier in the same run (the summary from the written fact, the
delivery fact from the written centroids), not recomputed from the raw tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.calendar import month_key
from sellerlens.operators import geocode
from sellerlens.operators.joins import distinct_rows
from sellerlens.plans import delivery, dimensions, sales
from sellerlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RAW_TABLES
from sellerlens.sources.sinks import PARQUET_CODEC, read_csv, read_csv_text, remove_own_dir, run_dir, write_csv, write_parquet
from sellerlens.sources.tables import RawTables, TableLoadError, conform, find_tables, unparsable_counts
from sellerlens.sources.upsert import read_table, upsert

REPORT_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


def _written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


def _report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), REPORT_SCHEMA)


STAGE_KEYS = {"market_orders": "order_id", "order_items": "order_id", "customers": "customer_id"}


def _staged_name(table: str, out: str) -> str:
    return f"sellerlens_staged_{table}_{out.rsplit('-', 1)[-1]}"


def stage_raw_tables(
    spark: SparkSession,
    t: RawTables,
    buckets: int | None = None,
    out: str | None = None,
    names: Iterable[str] = tuple(STAGE_KEYS),
    lookups: dict[str, tuple[str, DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Write orders, items and buyers (or those of ``names``) once without copies, for all datasets of a run.

    Each dataset of the run then reads the staged tables and skips its own
    deduplication, so the raw tables are scanned and deduplicated once.
    Orders and items are bucketed and sorted by ``order_id`` into the same
    number of buckets (buyers by ``customer_id``), so every later join of
    orders to their items reads matching buckets side by side instead of
    shuffling the item table again. Rows are dealt out by bucket before the
    write, so each bucket is one file. ``lookups`` gives, for a staged table, a
    key and a table with one row for each value of it; its columns are added
    before staging, so the datasets need not join them again. The staged files are intermediate data:
    they go to ``out``, a new folder from ``run_dir``, and only their table
    names, unique to this run, are registered in the session catalog.
    ``drop_staged`` removes both.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = out or run_dir(spark, "staged")
    staged = {}
    for name in names:
        key, table = STAGE_KEYS[name], _staged_name(name, out)
        rows = t.read(name)
        if lookups and name in lookups:
            by, lookup = lookups[name]
            rows = rows.join(lookup, by, "left").select(*rows.columns, *[c for c in lookup.columns if c != by])
        (
            rows.repartition(buckets, key)
            .distinct()
            .write.bucketBy(buckets, key)
            .sortBy(key)
            .option("path", f"{out}/{name}")
            .option("compression", PARQUET_CODEC)
            .mode("errorifexists")
            .saveAsTable(table)
        )
        staged[name] = spark.table(table).select(*rows.columns)
    return staged


def drop_staged(spark: SparkSession, out: str) -> None:
    """Remove the tables and files that ``stage_raw_tables`` has put under ``out`` in this run."""
    for name in STAGE_KEYS:
        spark.sql(f"DROP TABLE IF EXISTS {_staged_name(name, out)}")
    remove_own_dir(spark, out)


def write_product_dim(spark: SparkSession, t: RawTables, out: str) -> DataFrame:
    """Write the product dimension under ``out``; returns it as written."""
    dim = dimensions.product_dim(t.products, t.category_translation)
    write_parquet(dim, f"{out}/product_dim")
    return _written(spark, f"{out}/product_dim", dim)


def write_sales_datasets(
    spark: SparkSession,
    t: RawTables,
    out: str,
    as_of: dt.date,
    open_from: dt.date | None = None,
    staged: dict[str, DataFrame] | None = None,
) -> dict[str, int]:
    """Write the product dimension, sales fact and seller sales summary under ``out``.

    The fact and the summary are partitioned by ``refym``. Returns the row
    count of each written dataset, read from the written files. ``staged``
    holds orders with their buyers and items with their category names, free of
    copies and laid out for their join; the product dimension is written then.
    """
    open_from = open_from or sales.default_open_from(as_of)
    sales.check_period(open_from, as_of)
    counts: dict[str, int] = {}

    if staged:
        counts["product_dim"] = spark.read.parquet(f"{out}/product_dim").count()
        fact = sales.sales_fact(
            staged["market_orders"], staged["order_items"], t.sellers, None, None, open_from, as_of, deduplicated=True
        )
    else:
        dim = write_product_dim(spark, t, out)
        counts["product_dim"] = dim.count()
        fact = sales.sales_fact(t.market_orders, t.order_items, t.sellers, dim, t.customers, open_from, as_of)
    write_parquet(fact, f"{out}/sales_fact", partition_by=["refym"], rebalance=not staged)
    fact = _written(spark, f"{out}/sales_fact", fact)
    counts["sales_fact"] = fact.count()

    summary = sales.seller_sales_summary(fact)
    write_parquet(summary, f"{out}/seller_sales_summary", partition_by=["refym"])
    counts["seller_sales_summary"] = _written(spark, f"{out}/seller_sales_summary", summary).count()
    return counts


def sales_refresh(
    spark: SparkSession, t: RawTables, out: str, as_of: dt.date, open_from: dt.date | None = None
) -> DataFrame:
    """The sales job for one ``as_of``: writes three datasets, returns their row counts."""
    return _report(spark, write_sales_datasets(spark, t, out, as_of, open_from))


def daily_refresh(
    spark: SparkSession, t: RawTables, out: str, as_of: dt.date, open_from: dt.date | None = None
) -> DataFrame:
    """Every reporting dataset for one ``as_of``, in dependency order.

    Orders with their buyers and items with their category names are staged
    once without copies, after the product dimension; then sales; then geocode cleaning, centroids from the written cleaned points, the
    delivery fact from the written centroids, its summary from the written fact, and the delivery alerts. The staged tables
    are removed at the end, also when a step fails.
    """
    work = run_dir(spark, "staged")
    try:
        buyers = t.customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
        lookups = {
            "market_orders": ("customer_id", distinct_rows(buyers, by="customer_id")),
            "order_items": ("product_id", write_product_dim(spark, t, out)),
        }
        staged = stage_raw_tables(spark, t, out=work, names=lookups, lookups=lookups)
        return _report(spark, _write_all_datasets(spark, t, staged, out, as_of, open_from))
    finally:
        drop_staged(spark, work)


def _write_all_datasets(
    spark: SparkSession, t: RawTables, staged: dict[str, DataFrame], out: str, as_of: dt.date, open_from: dt.date | None
) -> dict[str, int]:
    counts = write_sales_datasets(spark, t, out, as_of, open_from, staged)

    clean = geocode.clean_geolocation(t.geolocation)
    write_parquet(clean, f"{out}/clean_geolocation")
    clean = _written(spark, f"{out}/clean_geolocation", clean)
    counts["clean_geolocation"] = clean.count()

    centroids = geocode.zip_centroids(clean)
    write_parquet(centroids, f"{out}/zip_centroids")
    centroids = _written(spark, f"{out}/zip_centroids", centroids)
    counts["zip_centroids"] = centroids.count()

    fact = delivery.delivery_fact(
        staged["market_orders"], staged["order_items"], t.sellers, None, None, centroids, deduplicated=True
    )
    write_parquet(fact, f"{out}/delivery_fact", partition_by=["refym"], rebalance=False)
    fact = _written(spark, f"{out}/delivery_fact", fact)
    counts["delivery_fact"] = fact.count()

    summary = delivery.seller_delivery_summary(fact)
    write_parquet(summary, f"{out}/seller_delivery_summary", partition_by=["refym"])
    counts["seller_delivery_summary"] = _written(spark, f"{out}/seller_delivery_summary", summary).count()

    alerts = delivery.delivery_alerts(staged["market_orders"], staged["order_items"], as_of, deduplicated=True)
    write_parquet(alerts, f"{out}/delivery_alerts")
    counts["delivery_alerts"] = _written(spark, f"{out}/delivery_alerts", alerts).count()
    return counts


# -- raw table load -------------------------------------------------------------


def _check_values(df: DataFrame, schema: T.StructType, name: str) -> None:
    """Fail if a column that needs a cast holds values that do not fit its declared type."""
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    checks = unparsable_counts(df, T.StructType([f for f in schema if types.get(f.name.lower(), f.dataType) != f.dataType]))
    if checks:
        broken = [c for c, n in df.agg(*checks).first().asDict().items() if n]
        if broken:
            raise TableLoadError(f"table {name}: values that do not parse in {', '.join(broken)}")


def raw_table_load(spark: SparkSession, folder: str, register: bool = True) -> DataFrame:
    """Load every raw table found under ``folder`` and report what was read.

    Tables are found recursively and named after their files; each is read
    under its declared schema, matched by column name. A missing declared
    column, or a value that does not fit its declared type, fails
    with an error naming the table. With ``register`` each table becomes a
    temporary view of its name.
    """
    found = find_tables(spark, folder)
    parts = []
    for name, (paths, fmt) in sorted(found.items()):
        schema = RAW_TABLES.get(name)
        if schema is None:
            continue
        if fmt == "csv":
            texts = [read_csv_text(spark, path) for path in paths]
            as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
            text = reduce(DataFrame.unionByName, [conform(text, as_text, name) for text in texts])
            _check_values(text, schema, name)
            df = conform(text, schema, name)
        else:
            files = [spark.read.parquet(path) for path in paths]
            for file in files:
                _check_values(file, schema, name)
            df = reduce(DataFrame.unionByName, [conform(file, schema, name) for file in files])
        if register:
            df.createOrReplaceTempView(name)
        first = schema.fields[0].name
        parts.append(
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("_copies"))
            .agg(
                F.lit(name).alias("table"),
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_copies"))), F.lit(0))
                .cast("bigint")
                .alias("null_keys"),
            )
        )
    if not parts:
        raise TableLoadError(f"no raw table found under {folder}")
    return reduce(DataFrame.unionByName, parts)


# -- keyed merges of raw feeds -------------------------------------------------------


def merge_orders(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert a batch of raw order rows into the orders table at ``path`` by ``order_id``.

    Partitioned by purchase month, so a batch of recent orders rewrites only
    recent months. Status text is kept as given.
    """
    rows = batch.select(*ORDERS.fieldNames()).withColumn("refym", month_key("order_purchase_timestamp"))
    upsert(spark, path, rows, ["order_id"], "refym")


def merge_items(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert raw item rows by (``order_id``, ``order_item_id``), partitioned by deadline month."""
    rows = batch.select(*ORDER_ITEMS.fieldNames()).withColumn("ship_month", month_key("shipping_limit_date"))
    upsert(spark, path, rows, ["order_id", "order_item_id"], "ship_month")


CUSTOMER_BUCKETS = 64


def merge_customers(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert raw buyer rows by ``customer_id``, spread over hash buckets."""
    rows = batch.select(*CUSTOMERS.fieldNames()).withColumn(
        "bucket", F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")
    )
    upsert(spark, path, rows, ["customer_id"], "bucket")


def merged_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A merged table as written, without its partition column."""
    df = read_table(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


# -- CSV export ----------------------------------------------------------------------------


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back under ``df``'s schema."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
