"""Streams fed in several files and restarted from their checkpoints end where the batch jobs do."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellerlens.plans import delivery
from sellerlens.schemas import GEOLOCATION, ORDER_ITEMS, ORDERS
from sellerlens.sources.tables import RawTables
from sellerlens.streaming import jobs
from tests.support import assert_same_rows, rows

AS_OF = dt.date(2018, 9, 3)


def _split_into_files(df, folder, name, parts, in_file_order=False):
    """Cut ``df`` into ``parts`` files that arrive one by one in ``folder``.

    ``in_file_order`` keeps the row order of the table (contiguous chunks, as
    a feed arrives); otherwise rows are spread by a hash of their values.
    """
    os.makedirs(folder, exist_ok=True)
    table = df.toPandas()
    if in_file_order:
        bounds = np.linspace(0, len(table), parts + 1).astype(int)
        chunks = [table.iloc[bounds[k] : bounds[k + 1]] for k in range(parts)]
    else:
        part = df.select(F.pmod(F.xxhash64(*df.columns), F.lit(parts)).alias("p")).toPandas().p
        chunks = [table[part.to_numpy() == k] for k in range(parts)]
    return [(os.path.join(folder, f"{name}-{k:03d}.parquet"), c) for k, c in enumerate(chunks)]


def _arrive(spark, path, chunk, schema):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(path + ".dir")
    part = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".dir", part), path)


@pytest.fixture()
def small(spark, sf0001):
    return RawTables(spark, sf0001)


def test_zip_city_counts_over_restarts(spark, small, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    arrivals = _split_into_files(small.geolocation, src, "geolocation", 3)
    for path, chunk in arrivals:
        _arrive(spark, path, chunk, GEOLOCATION)
        geo = jobs.read_stream(spark, src, GEOLOCATION, files_per_batch=1)
        jobs.run_to_end(jobs.zip_city_counts(geo, out, ck))
    got = jobs.read_output(spark, out, ["geolocation_zip_code_prefix", "geolocation_city", "n"], None)
    from sellerlens.operators import geocode

    assert_same_rows(got, geocode.city_counts(small.geolocation).toPandas())


def test_order_ingest_over_restarts(spark, small, scratch_dir):
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    orders = small.market_orders
    # Re-sent copies of early orders arrive at the end of the feed.
    arrivals = _split_into_files(orders.unionAll(orders.limit(50)), src, "orders", 4, in_file_order=True)
    for path, chunk in arrivals:
        _arrive(spark, path, chunk, ORDERS)
        stream = jobs.read_stream(spark, src, ORDERS, files_per_batch=1)
        jobs.run_to_end(jobs.ingest_orders(stream, out, ck))
    got = jobs.read_output(spark, out, jobs.INGEST_COLUMNS, None)
    want = orders.select(*jobs.INGEST_COLUMNS).distinct()
    assert got.count() == want.count()
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_alerts_and_daily_sales_over_restarts(spark, small, scratch_dir):
    src = f"{scratch_dir}/src"
    orders, items = small.market_orders, small.order_items
    arrivals = _split_into_files(orders, f"{src}/orders", "orders", 3) + _split_into_files(
        items, f"{src}/items", "items", 3
    )
    ordered = [arrivals[3], arrivals[0], arrivals[4], arrivals[1], arrivals[5], arrivals[2]]
    for path, chunk in ordered:
        _arrive(spark, path, chunk, ORDER_ITEMS if "items" in path else ORDERS)
        o = jobs.read_stream(spark, f"{src}/orders", ORDERS, files_per_batch=1)
        i = jobs.read_stream(spark, f"{src}/items", ORDER_ITEMS, files_per_batch=1)
        jobs.run_to_end(jobs.delivery_alerts(o, i, AS_OF, f"{scratch_dir}/alerts", f"{scratch_dir}/ck1"))
    got = jobs.read_output(spark, f"{scratch_dir}/alerts", ["order_id", "seller_id", "reason", "days_late"], None)
    assert_same_rows(got, delivery.delivery_alerts(orders, items, AS_OF).toPandas())

    # Replay the same arrivals into the daily sales stream, restarting after each file.
    src2 = f"{scratch_dir}/src2"
    arrivals2 = _split_into_files(orders, f"{src2}/orders", "orders", 3) + _split_into_files(
        items, f"{src2}/items", "items", 3
    )
    for path, chunk in [arrivals2[3], arrivals2[0], arrivals2[4], arrivals2[1], arrivals2[5], arrivals2[2]]:
        _arrive(spark, path, chunk, ORDER_ITEMS if "items" in path else ORDERS)
        o = jobs.read_stream(spark, f"{src2}/orders", ORDERS, files_per_batch=1)
        i = jobs.read_stream(spark, f"{src2}/items", ORDER_ITEMS, files_per_batch=1)
        jobs.run_to_end(jobs.seller_daily_sales(i, o, f"{scratch_dir}/daily", f"{scratch_dir}/ck2"))
    got = jobs.read_output(spark, f"{scratch_dir}/daily", ["seller_id", "day", "items", "revenue"], None)
    days = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day")).distinct()
    want = items.distinct().join(days, "order_id").groupBy("seller_id", "day").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    assert_same_rows(got, want.toPandas())

