"""A small hand-worked marketplace: eight orders chosen to hit every edge.

The rows are made up for this test. Expected values were worked out by hand
from the dataset definitions.
"""

import datetime as dt
import math

import pytest

from sellerlens import datasets
from sellerlens.schemas import RAW_TABLES

D = dt.datetime


def ts(s):
    return None if s is None else D.fromisoformat(s)


ORDERS = [
    ("o1", "c1", "delivered", "2018-07-15 10:00:00", "2018-07-15 23:50:00", "2018-07-16 00:10:00", "2018-07-20 12:00:00", "2018-07-25 00:00:00"),
    ("o2", "c2", "delivered", "2018-07-20 09:00:00", None, "2018-07-27 08:00:00", "2018-08-01 15:00:00", "2018-07-30 00:00:00"),
    ("o3", "c3", "canceled", "2018-07-31 23:59:59", None, None, None, "2018-08-15 00:00:00"),
    ("o4", "c4", "shipped", "2018-08-01 00:00:00", "2018-08-05 13:00:00", "2018-08-07 09:00:00", None, "2018-08-20 00:00:00"),
    ("o5", "c5", "unavailable", "2018-08-20 08:00:00", None, None, None, "2018-09-10 00:00:00"),
    ("o6", "c6", "approved", "2018-09-03 23:59:59", "2018-09-04 01:00:00", None, None, "2018-09-20 00:00:00"),
    ("o7", "c7", "delivered", "2018-09-04 00:00:00", "2018-09-04 02:00:00", "2018-09-05 10:00:00", "2018-09-10 10:00:00", "2018-09-18 00:00:00"),
    ("o8", "c8", "delivered", "2018-06-01 07:00:00", "2018-06-01 08:00:00", "2018-06-03 10:00:00", "2018-06-09 10:00:00", "2018-06-15 00:00:00"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "2018-07-18 10:00:00", "100.00", "10.00"),
    ("o1", 2, "p1", "s1", "2018-07-18 10:00:00", "50.00", "0.00"),
    ("o2", 1, "p1", "s1", "2018-07-24 09:00:00", "30.00", "6.00"),
    ("o3", 1, "p1", "s1", "2018-08-04 11:00:00", "999.00", "9.00"),
    ("o4", 1, "p2", "s1", "2018-08-08 12:00:00", "200.00", "20.00"),
    ("o6", 1, "p3", "s2", "2018-09-07 00:00:00", "40.00", "4.00"),
    ("o7", 1, "p1", "s2", "2018-09-08 00:00:00", "70.00", "7.00"),
]
SELLERS = [("s1", "01000", "sao paulo", "SP"), ("s2", "99999", "nowhere", "XX")]
CUSTOMERS = [(f"c{i}", "u1" if i in (1, 2) else f"u{i}", "01000" if i == 2 else "20000", "city", "RJ") for i in range(1, 9)]
PRODUCTS = [("p1", "beleza_saude", None, None, None, None), ("p2", "pc_gamer", None, None, None, None), ("p3", None, None, None, None, None)]
LOOKUP = [("beleza_saude", "health_beauty")]
GEO = [
    ("01000", -23.50, -46.60, "sao paulo", "SP"),
    ("01000", -23.60, -46.66, "sao paulo", "SP"),
    ("01000", -10.00, -40.00, "aaa typo", "SP"),
    ("20000", -22.90, -43.20, "rio de janeiro", "RJ"),
    ("20000", -22.00, -43.00, "rj", "RJ"),
    ("20000", -5.00, -35.00, None, "RJ"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    from decimal import Decimal

    root = str(tmp_path_factory.mktemp("worked"))
    rows = {
        "market_orders": [(r[0], r[1], r[2], *[ts(x) for x in r[3:]]) for r in ORDERS],
        "order_items": [(a, b, c, d, ts(e), Decimal(f), Decimal(g)) for a, b, c, d, e, f, g in ITEMS],
        "sellers": SELLERS,
        "customers": CUSTOMERS,
        "products": PRODUCTS,
        "category_translation": LOOKUP,
        "geolocation": GEO,
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_sales_fact_rows(spark, folder):
    fact = {(r.order_id, r.order_item_id): r for r in datasets.sales_fact(spark, folder).collect()}
    assert sorted(k[0] for k in fact) == ["o1", "o1", "o2", "o4", "o5", "o6", "o8"]
    assert fact[("o5", None)].price == 0 and fact[("o8", None)].price is None
    assert fact[("o4", 1)].product_category_name_english is None
    assert fact[("o6", 1)].pur_time == "23:59:59" and fact[("o6", 1)].refym == "201809"
    late = datasets.sales_fact_tenth_boundary(spark, folder).collect()
    assert sorted(r.order_id for r in late) == ["o1", "o1", "o2", "o5", "o6", "o8"]


def test_clean_geolocation_and_centroids(spark, folder):
    clean = datasets.clean_geolocation(spark, folder).collect()
    assert sorted((r.geolocation_zip_code_prefix, r.geolocation_city) for r in clean) == [
        ("01000", "sao paulo"), ("01000", "sao paulo"), ("20000", "rio de janeiro")
    ]
    first = datasets.clean_geolocation_first_name(spark, folder).collect()
    assert {r.geolocation_city for r in first} == {"aaa typo", "rio de janeiro"}
    cents = {r.geolocation_zip_code_prefix: r for r in datasets.zip_centroids(spark, folder).collect()}
    assert math.isclose(cents["01000"].geolocation_lat, -23.55) and math.isclose(cents["01000"].geolocation_lng, -46.63)
    assert cents["20000"].geolocation_city == "rio de janeiro"


def test_seller_sales_summary(spark, folder):
    got = sorted(datasets.seller_sales_summary(spark, folder).collect(), key=lambda r: r.refym)
    assert [(r.refym, r.seller_id, r.order_status, r.id, r.cnt_order, r.cnt_cust, float(r.amt_1), float(r.amt_2), float(r.f_value), r.unit_amt) for r in got] == [
        ("201807", "s1", "delivered", "Sao Paulo", 2, 1, 180.0, 196.0, 16.0, 180.0),
        ("201808", "s1", "shipped", "Sao Paulo", 1, 1, 200.0, 220.0, 20.0, 200.0),
        ("201809", "s2", "approved", "CHK", 1, 1, 40.0, 44.0, 4.0, 40.0),
    ]
    assert got[1].product_category_name_english == "pc_gamer"
    assert got[2].product_category_name is None


def test_delivery_fact_and_summary(spark, folder):
    fact = datasets.delivery_fact(spark, folder).collect()
    assert len(fact) == 5
    o1 = [r for r in fact if r.order_id == "o1"]
    assert all(r.carrier_dif == 1 for r in o1)
    assert math.isclose(o1[0].dlv_km, 357.855699, rel_tol=1e-8)
    o2 = [r for r in fact if r.order_id == "o2"][0]
    assert o2.dlv_km == 0 and o2.carrier_dif is None
    o7 = [r for r in fact if r.order_id == "o7"][0]
    assert o7.dlv_km is None
    rows = {r.refym: r for r in datasets.seller_delivery_summary(spark, folder).collect()}
    assert rows["201806"].seller_id is None and rows["201806"].dlv_time == 8 and rows["201806"].sum_amt is None
    r = rows["201807"]
    assert (r.cnt_cust, r.cnt_ord, float(r.sum_amt), float(r.sum_amt2), float(r.freight_value)) == (1, 2, 180.0, 196.0, 16.0)
    assert math.isclose(r.estimate_dif, -8 / 3) and math.isclose(r.reliabl_dif, -1 / 3)
    assert math.isclose(r.dlv_time, 22 / 3) and math.isclose(r.dlv_time_fv, 1.25)
    assert math.isclose(r.dlv_time_km, 0.013972, rel_tol=1e-4)
    r = rows["201809"]
    assert r.dlv_time_km is None and math.isclose(r.dlv_time_fv, 6 / 7)


def test_delivery_alerts(spark, folder):
    got = sorted((r.order_id, r.seller_id, r.reason, r.days_late) for r in datasets.delivery_alerts(spark, folder).collect())
    assert got == [
        ("o2", "s1", "late_delivery", 2),
        ("o2", "s1", "late_handover", 3),
        ("o4", "s1", "delivery_overdue", 14),
    ]
