"""Jobs that write: keyed merges, refreshes, CSV round trip and the raw table load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sellerlens import datasets
from sellerlens.plans import refresh, sales
from sellerlens.schemas import ORDERS
from sellerlens.sources.sinks import read_csv, run_dir, write_csv
from sellerlens.sources.tables import RawTables, TableLoadError, read_raw
from sellerlens.sources.upsert import read_table
from tests.support import assert_same_rows, rows


def _orders(spark, data):
    return spark.createDataFrame(data, ORDERS)


def _order(i, status="delivered", month=7):
    """A made-up order row for the merge tests."""
    ts = dt.datetime(2018, month, 1 + i % 27, 10, 0, 0)
    return (f"o{i}", f"c{i}", status, ts, ts, None, None, dt.datetime(2018, month, 28))


def test_order_merge_is_idempotent_and_split_independent(spark, scratch_dir):
    base = [_order(i, month=6 + i % 3) for i in range(12)]
    copies = base + base[:3]  # identical copies re-sent
    df = _orders(spark, copies)
    one = f"{scratch_dir}/one"
    refresh.merge_orders(spark, one, df)
    split = f"{scratch_dir}/split"
    parts = [df.filter(F.col("order_id").isin(*[f"o{i}" for i in ids])) for ids in ([5, 1, 9], [0, 2, 3, 4], [6, 7, 8, 10, 11, 1])]
    for part in reversed(parts):
        refresh.merge_orders(spark, split, part)
    refresh.merge_orders(spark, split, parts[0])  # replayed batch
    a = refresh.merged_table(spark, one, ORDERS)
    b = refresh.merged_table(spark, split, ORDERS)
    assert a.count() == 12
    assert rows(a.toPandas()) == rows(b.toPandas())


def test_order_merge_takes_new_values(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    refresh.merge_orders(spark, path, _orders(spark, [_order(1, "shipped"), _order(2, "shipped")]))
    refresh.merge_orders(spark, path, _orders(spark, [_order(1, "delivered")]))
    got = {r.order_id: r.order_status for r in refresh.merged_table(spark, path, ORDERS).collect()}
    assert got == {"o1": "delivered", "o2": "shipped"}


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("zip", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("price", T.DecimalType(12, 2)),
            T.StructField("km", T.DoubleType()),
            T.StructField("day", T.DateType()),
            T.StructField("ts", T.TimestampNTZType()),
        ]
    )
    # Made-up rows covering empty text, nulls, quotes, commas and extreme doubles.
    data = [
        ("01037", "", dt.date(2018, 1, 1) and None, 0.1 + 0.2, dt.date(2018, 1, 31), dt.datetime(2018, 1, 1, 23, 59, 59)),
        ("00001", None, None, None, None, None),
        ("99999", 'quote "and", comma', None, 1e-300, dt.date(2016, 9, 4), dt.datetime(2016, 9, 4, 0, 0, 1)),
        ("  12 ", " padded city ", None, -0.0, None, None),
    ]
    df = spark.createDataFrame(data, schema).withColumn("price", F.lit("12.30").cast("decimal(12,2)"))
    path = f"{scratch_dir}/csv"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_delivery_fact_export_matches_fact(spark, sf0001):
    fact = datasets.delivery_fact(spark, sf0001).select(*datasets.CSV_EXPORT_COLUMNS)
    assert_same_rows(datasets.delivery_fact_csv_export(spark, sf0001), fact.toPandas(), rel=0)


def test_sales_fact_rejects_inverted_period(spark, sf0001):
    t = RawTables(spark, sf0001)
    with pytest.raises(ValueError):
        sales.sales_fact(
            t.market_orders, t.order_items, t.sellers, t.products, t.customers,
            dt.date(2018, 9, 4), dt.date(2018, 9, 3),
        )


def test_refresh_rerun_replaces_output(spark, sf0001, scratch_dir):
    t = RawTables(spark, sf0001)
    out = f"{scratch_dir}/out"
    first = {r.dataset: r.rows for r in refresh.sales_refresh(spark, t, out, dt.date(2018, 9, 3)).collect()}
    again = {r.dataset: r.rows for r in refresh.sales_refresh(spark, t, out, dt.date(2018, 9, 3)).collect()}
    assert first == again
    assert spark.read.parquet(f"{out}/sales_fact").count() == first["sales_fact"]
    assert set(first) == {"product_dim", "sales_fact", "seller_sales_summary"}


def test_raw_load_reads_csv_by_name_and_keeps_zip_text(spark, scratch_dir):
    folder = f"{scratch_dir}/raw/nested"
    os.makedirs(folder)
    # Made-up rows: columns out of declared order, an extra column and a byte-order mark.
    with open(f"{folder}/sellers.csv", "w", encoding="utf-8-sig") as fh:
        fh.write("seller_state,extra,seller_id,seller_zip_code_prefix,seller_city\n")
        fh.write("SP,x,s1,01037,sao paulo\nSP,x,s1,01037,sao paulo\n,y,,02000,\n")
    report = refresh.raw_table_load(spark, f"{scratch_dir}/raw")
    got = report.collect()
    assert [(r.table, r.rows, r.distinct_rows, r.null_keys) for r in got] == [("sellers", 3, 2, 1)]
    zips = sorted(r.seller_zip_code_prefix for r in spark.table("sellers").collect())
    assert zips == ["01037", "01037", "02000"]


def test_raw_load_fails_on_missing_column_or_bad_value(spark, scratch_dir):
    # Made-up broken files: a missing column, then a value that is not a number.
    bad_cols = f"{scratch_dir}/a"
    os.makedirs(bad_cols)
    with open(f"{bad_cols}/sellers.csv", "w") as fh:
        fh.write("seller_id,seller_city\ns1,x\n")
    with pytest.raises(TableLoadError, match="sellers"):
        refresh.raw_table_load(spark, bad_cols)
    bad_value = f"{scratch_dir}/b"
    os.makedirs(bad_value)
    with open(f"{bad_value}/order_items.csv", "w") as fh:
        fh.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n")
        fh.write("o1,one,p1,s1,2018-01-01 00:00:00,1.00,2.00\n")
    with pytest.raises(TableLoadError, match="order_items"):
        refresh.raw_table_load(spark, bad_value)


def test_declared_schema_reads_parquet_by_name(spark, sf0001):
    df = read_raw(spark, f"{sf0001}/products.parquet", "products")
    assert df.columns[:2] == ["product_id", "product_category_name"]


def test_load_tables_names_and_schemas(spark, scratch_dir):
    from sellerlens.sources.tables import load_tables

    folder = f"{scratch_dir}/mixed/sub"
    os.makedirs(folder)
    # Made-up files: one raw table under a prefixed name and one unrelated table.
    with open(f"{folder}/shop_sellers_dataset.csv", "w") as fh:
        fh.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,x,SP\n")
    with open(f"{folder}/notes.csv", "w") as fh:
        fh.write("a,b\n1,01037\n")
    tables = load_tables(spark, f"{scratch_dir}/mixed", register=True)
    assert set(tables) == {"shop_sellers", "notes"}
    assert tables["notes"].first().b == 1037  # inferred types drop the leading zero
    assert spark.table("notes").count() == 1


def test_daily_refresh_rerun_replaces_output(spark, sf0001, scratch_dir):
    t = RawTables(spark, sf0001)
    out = f"{scratch_dir}/daily"
    first = {r.dataset: r.rows for r in refresh.daily_refresh(spark, t, out, dt.date(2018, 9, 3)).collect()}
    again = {r.dataset: r.rows for r in refresh.daily_refresh(spark, t, out, dt.date(2018, 9, 3)).collect()}
    assert first == again and len(first) == 8
    assert spark.read.parquet(f"{out}/delivery_fact").count() == first["delivery_fact"]


def test_pipeline_from_csv_tables_matches_parquet(spark, sf0001, scratch_dir):
    """The same raw tables exported as CSV give the same facts as the Parquet originals."""
    from sellerlens.operators import geocode
    from sellerlens.plans import delivery, dimensions
    from sellerlens.schemas import RAW_TABLES

    parquet = RawTables(spark, sf0001)
    folder = f"{scratch_dir}/csv_tables"
    for name in RAW_TABLES:
        write_csv(parquet.read(name), f"{folder}/{name}.csv")
    csv = RawTables(spark, folder, fmt="csv")

    def facts(t):
        dim = dimensions.product_dim(t.products, t.category_translation)
        s = sales.sales_fact(t.market_orders, t.order_items, t.sellers, dim, t.customers,
                             dt.date(2018, 8, 1), dt.date(2018, 9, 3))
        d = delivery.delivery_fact(t.market_orders, t.order_items, t.sellers, dim, t.customers,
                                   geocode.chosen_centroids(t.geolocation))
        return s, d

    for a, b in zip(facts(parquet), facts(csv)):
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dataset_jobs_take_another_run_date(spark, sf0001):
    from sellerlens import datasets
    from sellerlens.plans import delivery, dimensions

    t = RawTables(spark, sf0001)
    as_of = dt.date(2018, 8, 20)
    dim = dimensions.product_dim(t.products, t.category_translation)
    want = sales.sales_fact(t.market_orders, t.order_items, t.sellers, dim, t.customers, dt.date(2018, 7, 1), as_of)
    got = datasets.sales_fact(spark, sf0001, as_of=as_of)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    alerts = datasets.delivery_alerts(spark, sf0001, as_of=as_of)
    assert alerts.exceptAll(delivery.delivery_alerts(t.market_orders, t.order_items, as_of)).count() == 0


def test_csv_export_keeps_line_breaks(spark, scratch_dir):
    # Made-up city spellings.
    rows = [("a\nb", 1), ("a\r\nb", 2), ("a\rb", 3), ('"\n",', 4), ("\n", 5), ("plain", 6)]
    df = spark.createDataFrame(rows, "city string, n int")
    write_csv(df, f"{scratch_dir}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch_dir}/csv", df.schema).collect())) == sorted(rows)


def test_parquet_load_names_the_table_of_a_bad_value(spark, sf0001, scratch_dir):
    sellers = spark.read.parquet(f"{sf0001}/order_items.parquet").limit(3)
    sellers.withColumn("price", F.lit("made-up price")).write.parquet(f"{scratch_dir}/order_items.parquet")
    with pytest.raises(TableLoadError, match="order_items.*price"):
        refresh.raw_table_load(spark, scratch_dir)


def test_missing_column_fails_the_read(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/order_items.parquet").drop("price").write.parquet(f"{scratch_dir}/order_items.parquet")
    with pytest.raises(TableLoadError, match="order_items.*price"):
        RawTables(spark, scratch_dir).order_items


def test_staged_tables_have_one_file_per_bucket_and_go(spark, sf0001):
    out = run_dir(spark, "staged")
    before = {t.name for t in spark.catalog.listTables()}
    staged = refresh.stage_raw_tables(spark, RawTables(spark, sf0001), buckets=3, out=out)
    assert all(len(df.inputFiles()) <= 3 for df in staged.values())
    refresh.drop_staged(spark, out)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert read_table(spark, out) is None
