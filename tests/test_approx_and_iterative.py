"""Sketch answers against exact brute force, and the iterative centroids against a plain loop."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sellerlens import datasets
from sellerlens.functions.geo import EARTH_RADIUS_KM
from sellerlens.operators import geocode
from sellerlens.sources.tables import RawTables
from tests.support import duck, plan_of


def test_sketches_of_small_groups_are_small(spark, sf0001):
    # A hash aggregate would hold the full-size registers of every seller and month at once.
    plan = plan_of(datasets.approx_distinct_customers_by_seller_month(spark, sf0001))
    assert "ObjectHashAggregate(keys=[seller_id" in plan


def test_approx_distinct_within_bounds(spark, sf001):
    got = datasets.approx_distinct_customers_by_seller_month(spark, sf001).toPandas()
    exact = duck(
        sf001,
        """
        SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y%m') AS refym,
               count(DISTINCT c.customer_unique_id) AS exact
        FROM market_orders o JOIN customers c ON c.customer_id = o.customer_id
        JOIN order_items i ON i.order_id = o.order_id
        WHERE o.order_status = 'delivered' GROUP BY ALL
        """,
    )
    m = got.merge(exact, on=["seller_id", "refym"], how="outer")
    assert m["approx_persons"].notna().all() and m["exact"].notna().all()
    ok = (abs(m.approx_persons - m.exact) <= 0.05 * m.exact) | ((m.exact < 40) & (abs(m.approx_persons - m.exact) <= 2))
    assert ok.mean() >= 0.99
    assert (m.approx_persons <= 1.2 * m.exact + 2).all()


def test_approx_quantiles_rank_error(spark, sf001):
    got = datasets.approx_delivery_time_quantiles(spark, sf001).toPandas().set_index("seller_id")
    lead = datasets.delivery_lead_times(spark, sf001).toPandas()
    lead = lead[lead.seller_id.notna() & lead.dlv_time.notna()]
    for seller, grp in lead.groupby("seller_id"):
        values = np.sort(grp.dlv_time.to_numpy())
        n = len(values)
        row = got.loc[seller]
        assert row.n == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = np.searchsorted(values, row[col], "left")
            hi = np.searchsorted(values, row[col], "right") - 1
            assert lo <= hi, (seller, col)
            assert lo - tol <= q * n <= hi + 1 + tol, (seller, col, lo, hi, n)


def test_heavy_hitters_bounds(spark, sf001):
    got = datasets.approx_top_sellers(spark, sf001).toPandas().set_index("seller_id")
    items = RawTables(spark, sf001).order_items.toPandas()
    total = len(items)
    counts = items.seller_id.value_counts()
    for seller, n in counts.items():
        if n > 0.01 * total:
            assert seller in got.index
        if n < 0.005 * total:
            assert seller not in got.index
    for seller, row in got.iterrows():
        assert abs(row.est_items - counts[seller]) <= 0.001 * total


def test_heavy_hitters_with_tiny_capacity_still_exact_bound(spark):
    from sellerlens.operators import sketches

    # Made-up skewed keys: one value holds a third of the rows.
    keys = ["hot"] * 3000 + [f"k{i % 500}" for i in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "seller_id string").repartition(7)
    s = sketches.heavy_hitter_summaries(df, "seller_id", 20)
    est = {r.value: r.estimate for r in sketches.merged_counts(s).collect()}
    assert 3000 - len(keys) / 21 <= est["hot"] <= 3000


def test_sample_rate_per_month_and_repeatable(spark, sf001):
    a = datasets.sample_orders_by_month(spark, sf001)
    b = datasets.sample_orders_by_month(spark, sf001)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    kept = a.groupBy(F.date_format("order_purchase_timestamp", "yyyyMM").alias("m")).count().toPandas()
    orders = RawTables(spark, sf001).market_orders.select("order_id", "order_purchase_timestamp").distinct()
    per = orders.groupBy(F.date_format("order_purchase_timestamp", "yyyyMM").alias("m")).count().toPandas()
    m = per.merge(kept, on="m", how="left", suffixes=("_all", "_kept")).fillna(0)
    for _, r in m.iterrows():
        expect = r.count_all / 100
        assert abs(r.count_kept - expect) <= 4 * math.sqrt(expect) + 1
    assert a.select("order_id").distinct().count() == a.count()


def _haversine(lat1, lng1, lat2, lng2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _robust_by_loop(points: pd.DataFrame, max_km: float) -> pd.DataFrame:
    out = []
    for (z, city), grp in points.groupby(["geolocation_zip_code_prefix", "geolocation_city"]):
        keep = np.ones(len(grp), bool)
        lat, lng = grp.geolocation_lat.to_numpy(), grp.geolocation_lng.to_numpy()
        while True:
            mlat, mlng = lat[keep].mean(), lng[keep].mean()
            far = keep & (_haversine(lat, lng, mlat, mlng) > max_km)
            if not far.any() or far.sum() == keep.sum():
                break
            keep &= ~far
        out.append((z, city, lat[keep].mean(), lng[keep].mean(), int(keep.sum()), int((~keep).sum())))
    return pd.DataFrame(out, columns=["zip", "city", "lat", "lng", "kept", "dropped"])


def test_robust_centroids_match_plain_loop(spark, sf001):
    geo = RawTables(spark, sf001).geolocation
    clean = geocode.clean_geolocation(geo)
    got = geocode.robust_centroids(clean, 50.0).toPandas().sort_values("geolocation_zip_code_prefix")
    want = _robust_by_loop(clean.toPandas(), 50.0).sort_values("zip")
    assert list(got.geolocation_zip_code_prefix) == list(want.zip)
    assert list(got.kept) == list(want.kept)
    assert list(got.dropped) == list(want.dropped)
    assert np.allclose(got.geolocation_lat, want.lat) and np.allclose(got.geolocation_lng, want.lng)
    assert (got.dropped > 0).any()


def test_centroid_drift_is_zero_where_nothing_was_dropped(spark, sf001):
    got = datasets.zip_centroid_drift(spark, sf001).toPandas()
    assert got.geolocation_zip_code_prefix.is_unique
    still = got[got.dropped == 0]
    assert (still.drift_km.abs() < 1e-6).all()
    moved = got[got.dropped > 0]
    assert len(moved) > 0 and (moved.drift_km > 0).all()
