"""Properties every build must keep, whatever the data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellerlens import datasets
from sellerlens.functions.calendar import calendar_parts, ntz
from sellerlens.functions.geo import haversine_km
from sellerlens.operators import geocode
from sellerlens.operators.joins import distinct_rows
from sellerlens.plans import delivery, dimensions, sales
from sellerlens.sources.tables import RawTables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_enrichment_keeps_row_count(spark, folder):
    t = RawTables(spark, folder)
    lines = delivery.delivered_lines(t.market_orders, t.order_items)
    assert datasets.delivery_fact(spark, folder).count() == lines.count()


def test_one_centroid_per_zip_under_both_rules(spark, folder):
    geo = RawTables(spark, folder).geolocation
    for rule in geocode.RULES:
        c = geocode.chosen_centroids(geo, rule)
        assert c.count() == c.select("geolocation_zip_code_prefix").distinct().count()
        clean = geocode.clean_geolocation(geo, rule)
        assert clean.groupBy("geolocation_zip_code_prefix").agg(F.count_distinct("geolocation_city").alias("k")).filter("k > 1").count() == 0


def test_fused_centroids_equal_centroids_of_cleaned_points(spark, folder):
    geo = RawTables(spark, folder).geolocation
    a = geocode.chosen_centroids(geo).toPandas().sort_values("geolocation_zip_code_prefix").reset_index(drop=True)
    b = geocode.zip_centroids(geocode.clean_geolocation(geo)).toPandas().sort_values("geolocation_zip_code_prefix").reset_index(drop=True)
    assert list(a.geolocation_city) == list(b.geolocation_city)
    assert ((a.geolocation_lat - b.geolocation_lat).abs() < 1e-9).all()
    assert ((a.geolocation_lng - b.geolocation_lng).abs() < 1e-9).all()


def test_summary_sums_equal_fact_sums(spark, folder):
    fact = datasets.delivery_fact(spark, folder)
    summary = delivery.seller_delivery_summary(fact)
    a = fact.agg(F.sum("price"), F.sum("price2"), F.sum("freight_value")).first()
    b = summary.agg(F.sum("sum_amt"), F.sum("sum_amt2"), F.sum("freight_value")).first()
    assert tuple(a) == tuple(b)


def test_distance_is_symmetric_and_zero_on_self(spark):
    # Made-up coordinates, including a null and two antipodal points.
    rows = [(-23.5, -46.6, -22.9, -43.2), (10.0, 20.0, 10.0, 20.0), (None, 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 180.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = df.select(
        haversine_km("a", "b", "c", "d").alias("ab"), haversine_km("c", "d", "a", "b").alias("ba")
    ).collect()
    assert abs(got[0].ab - got[0].ba) < 1e-9
    assert got[1].ab == 0.0
    assert got[2].ab is None
    assert abs(got[3].ab - 3.141592653589793 * 6371.0088) < 1e-6


def test_single_scan_equals_two_branch_union(spark, folder):
    """The fact built in one scan equals the settled branch unioned with the open branch."""
    t = RawTables(spark, folder)
    open_from, as_of = dt.date(2018, 8, 1), dt.date(2018, 9, 3)
    dim = dimensions.product_dim(t.products, t.category_translation)
    single = sales.sales_fact(t.market_orders, t.order_items, t.sellers, dim, t.customers, open_from, as_of)

    ts = F.col("order_purchase_timestamp")
    orders = distinct_rows(t.market_orders)
    items = distinct_rows(t.order_items)
    people = distinct_rows(t.customers.select("customer_id", "customer_unique_id"))

    def branch(kept, fill):
        lines = kept.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(
            items, "order_id", "left"
        )
        if fill:
            zero = F.lit(0).cast("decimal(12,2)")
            lines = lines.withColumn("price", F.coalesce("price", zero)).withColumn(
                "freight_value", F.coalesce("freight_value", zero)
            )
        lines = (
            lines.join(t.sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left")
            .join(dim, "product_id", "left")
            .join(people, "customer_id", "left")
            .withColumns(calendar_parts("order_purchase_timestamp"))
            .withColumn("price2", F.col("price") + F.col("freight_value"))
        )
        return lines.select(*sales.SALES_FACT_COLUMNS)

    settled = orders.filter((F.col("order_status") == "delivered") & (ts < ntz(open_from)))
    current = orders.filter((ts >= ntz(open_from)) & (ts < ntz(as_of + dt.timedelta(days=1))))
    union = branch(settled, False).unionByName(branch(current, True))
    assert single.count() == union.count()
    assert single.exceptAll(union).count() == 0 and union.exceptAll(single).count() == 0


def test_partition_count_changes_nothing(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = datasets.seller_sales_summary(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = datasets.seller_sales_summary(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=str) == sorted(b, key=str)


def test_alert_history_equals_one_alert_run_per_day(spark, folder):
    t = RawTables(spark, folder)
    start, end = dt.date(2018, 8, 28), dt.date(2018, 9, 3)
    got = delivery.seller_alert_history(t.market_orders, t.order_items, start, end)
    days = []
    d = start
    while d <= end:
        alerts = delivery.delivery_alerts(t.market_orders, t.order_items, d).filter(F.col("seller_id").isNotNull())
        days.append(
            alerts.groupBy("seller_id", "reason")
            .agg(F.count_distinct("order_id").alias("orders"))
            .select("seller_id", F.lit(d).alias("day"), "reason", "orders")
        )
        d += dt.timedelta(days=1)
    want = days[0]
    for part in days[1:]:
        want = want.unionByName(part)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("name", ["sales_fact", "delivery_fact", "delivery_alerts", "purchase_hour_heatmap", "daily_gmv"])
def test_session_time_zone_changes_nothing(spark, sf0001, name):
    """Zone-less timestamps: a zone with midnight daylight-saving switches gives the same rows."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = getattr(datasets, name)(spark, sf0001).collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        b = getattr(datasets, name)(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(a, key=str) == sorted(b, key=str)


@pytest.mark.parametrize(
    "name",
    ["seller_sales_summary", "seller_delivery_summary", "seller_monthly_growth", "seller_churn", "customer_cohort_retention"],
)
def test_ansi_setting_changes_nothing(spark, sf0001, name):
    """Guarded divisions and casts give the same rows with ANSI mode on or off."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        a = getattr(datasets, name)(spark, sf0001).collect()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        b = getattr(datasets, name)(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert sorted(a, key=str) == sorted(b, key=str)
