"""Structured Streaming jobs over the raw feeds.

Every job reads a raw table as a file stream under its declared schema, keeps
its state in a checkpoint folder, and writes to a table in a way that a
replayed micro-batch cannot double count: the file sink's own commit log, or
a keyed upsert of the changed groups (``foreachBatch``). Stopping a job and
starting it again with the same checkpoint resumes where it stopped.

``trigger_once=True`` processes what is available and stops (an
``availableNow`` trigger), which is how scheduled runs and tests drive them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sellerlens.functions.calendar import as_date, month_key, ntz
from sellerlens.operators import geocode
from sellerlens.plans import delivery
from sellerlens.schemas import ORDER_ITEMS, ORDERS
from sellerlens.sources.tables import find_tables
from sellerlens.sources.upsert import read_table, upsert

INGEST_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def read_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    file_name: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """A file stream of Parquet files under ``source``.

    ``file_name`` restricts the stream to files of that name in a folder
    shared with other tables; without it every Parquet file in ``source``
    belongs to the stream.
    """
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A file stream of raw table ``name`` kept under ``folder``.

    The table is either a single file among other tables (the stream then
    watches its folder for files of that name) or a folder of part files (the
    stream watches that folder).
    """
    found = find_tables(spark, folder).get(name)
    if found is None:
        raise FileNotFoundError(f"no table {name} under {folder}")
    if len(found[0]) > 1:
        raise ValueError(f"table {name} lies in several places under {folder}; stream them one by one")
    location = found[0][0]
    files = spark.read.format("binaryFile").load(location).inputFiles()
    if list(files) == [location]:
        parent, leaf = location.rstrip("/").rsplit("/", 1)
        return read_stream(spark, parent, schema, file_name=leaf)
    return read_stream(spark, location, schema)


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_orders(
    orders: DataFrame, out: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep each order once in the Parquet table at ``out``, however late it arrives.

    Each micro-batch is merged by ``order_id``, so the table itself tells which
    orders are known and the stream keeps no state.
    """
    rows = orders.select(*INGEST_COLUMNS, month_key("order_purchase_timestamp").alias("refym"))

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert(batch.sparkSession, out, batch.dropDuplicates(["order_id"]), ["order_id"], "refym")

    return _start(rows.writeStream.foreachBatch(merge), checkpoint, trigger_once)


def seller_daily_sales(
    items: DataFrame, orders: DataFrame, out: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Keep per-seller, per-purchase-day item counts and revenue at ``out``.

    Both feeds are streams, folded into one state row per order: its purchase
    day and the set of its distinct items (so item copies count once, and an
    item arriving before its order waits in the state instead of being lost).
    Each micro-batch gets the orders it changed; their per-seller
    contributions replace the old ones in a keyed table beside the output
    (``{out}/_by_order``), and only the (seller, day) totals those orders touch
    are recomputed from it and upserted into month partitions. Items naming
    no order never reach the totals. A replayed batch writes the same rows.
    """
    order_rows = orders.select(
        "order_id",
        as_date("order_purchase_timestamp").alias("day"),
        F.lit(None).cast(_SALE_ITEM).alias("i"),
    )
    item_rows = items.select(
        "order_id",
        F.lit(None).cast("date").alias("day"),
        F.struct("order_item_id", "seller_id", "price").alias("i"),
    )
    state = order_rows.unionByName(item_rows).groupBy("order_id").agg(
        F.max("day").alias("day"), F.collect_set("i").alias("items")
    )
    by_order = f"{out}/_by_order"

    def merge(batch: DataFrame, _epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        changed = batch.filter(F.col("day").isNotNull())
        shares = (
            changed.select("order_id", "day", F.explode("items").alias("i"))
            .groupBy("order_id", "day", F.col("i.seller_id").alias("seller_id"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("i.price").alias("revenue"))
            .withColumn("month", month_key("day"))
        )
        upsert(spark, by_order, shares, ["order_id"], "month")
        touched = shares.select("seller_id", "day", "month").distinct()
        months = sorted({r[0] for r in touched.select("month").distinct().collect()})
        if not months:
            batch.unpersist()
            return
        current = read_table(spark, by_order, shares.schema).filter(F.col("month").isin(months))
        totals = (
            current.join(touched, ["seller_id", "day", "month"], "left_semi")
            .groupBy("seller_id", "day", "month")
            .agg(F.sum("items").alias("items"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
        )
        upsert(spark, out, totals, ["seller_id", "day"], "month")
        batch.unpersist()

    writer = state.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, trigger_once)


_SALE_ITEM = T.StructType(
    [
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)


_ORDER_STRUCT = T.StructType([f for f in ORDERS.fields if f.name != "order_id"])
_ITEM_STRUCT = T.StructType([f for f in ORDER_ITEMS.fields if f.name != "order_id"])


def delivery_alerts(
    orders: DataFrame,
    items: DataFrame,
    as_of: dt.date,
    out: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the delivery alerts as of ``as_of`` current as order and item rows stream in.

    Both streams are folded into one state row per order: the order's values
    and the set of its distinct items. Each micro-batch recomputes the alerts
    of the orders it changed with the batch alert rules and replaces that
    order's alert rows in the table, so a growing delay updates its row
    instead of adding one.
    """
    # Orders that can never alert (placed after as_of, canceled, unavailable)
    # keep no state.
    alertable = orders.filter(
        (F.col("order_purchase_timestamp") < ntz(as_of + dt.timedelta(days=1)))
        & ~F.col("order_status").isin(*delivery.EXCLUDED_STATUSES)
    )
    order_rows = alertable.select(
        "order_id",
        F.struct(*[F.col(f.name) for f in _ORDER_STRUCT.fields]).alias("o"),
        F.lit(None).cast(_ITEM_STRUCT).alias("i"),
    )
    item_rows = items.select(
        "order_id",
        F.lit(None).cast(_ORDER_STRUCT).alias("o"),
        F.struct(*[F.col(f.name) for f in _ITEM_STRUCT.fields]).alias("i"),
    )
    state = order_rows.unionByName(item_rows).groupBy("order_id").agg(
        F.max("o").alias("o"), F.collect_set("i").alias("items")
    )

    def merge(batch: DataFrame, _epoch: int) -> None:
        batch.persist()
        changed = batch.filter(F.col("o").isNotNull())
        o = changed.select("order_id", "o.*")
        i = changed.select("order_id", F.explode("items").alias("i")).select("order_id", "i.*")
        alerts = delivery.delivery_alerts(o, i, as_of)
        month = o.select("order_id", month_key("order_purchase_timestamp").alias("refym"))
        rows = alerts.join(month, "order_id")
        upsert(batch.sparkSession, out, rows, ["order_id"], "refym", drop_keys=month)
        batch.unpersist()

    writer = state.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, trigger_once)


def zip_city_counts(geo: DataFrame, out: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep raw point counts per (zip, city) at ``out``, upserting changed pairs."""
    counts = geocode.city_counts(geo)

    def merge(batch: DataFrame, _epoch: int) -> None:
        rows = batch.withColumn("zip_head", F.substring("geolocation_zip_code_prefix", 1, 2))
        upsert(batch.sparkSession, out, rows, ["geolocation_zip_code_prefix", "geolocation_city"], "zip_head")

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, trigger_once)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_output(spark: SparkSession, out: str, columns: list[str], schema: T.StructType) -> DataFrame:
    """The table a job wrote, with the given columns; empty when nothing was written yet."""
    df = read_table(spark, out)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*columns)

