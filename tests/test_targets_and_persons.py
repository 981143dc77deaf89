"""Revenue targets against what was sold, and merged person counts against exact ones."""

import os

import pytest

from sellerlens import datasets
from sellerlens.plans import refresh
from sellerlens.plans.persons import persons_by_period, write_monthly_persons
from sellerlens.sources.sinks import write_csv
from sellerlens.sources.tables import RawTables, load_tables
from tests.support import duck

REVENUE = """
SELECT seller_id, sum(CASE WHEN m = '201807' THEN p ELSE 0 END)::DOUBLE AS july, sum(CASE WHEN m = '201808' THEN p ELSE 0 END)::DOUBLE AS august
FROM (
    SELECT i.seller_id, strftime(order_purchase_timestamp, '%Y%m') AS m, coalesce(i.price, 0) AS p
    FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM market_orders) o USING (order_id)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
)
GROUP BY seller_id HAVING min(m) < '201808'
"""


@pytest.mark.parametrize("size, bound", [("sf0.001", 1.2), ("sf0.1", 0.9)])
def test_forecast_beats_repeating_last_month(spark, size, bound):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    sold = duck(folder, REVENUE).set_index("seller_id")
    forecast = datasets.seller_revenue_forecast(spark, folder).toPandas().set_index("seller_id").pred_revenue
    assert set(forecast.index) == set(sold.index) and forecast.index.is_unique
    assert forecast.notna().all() and (forecast >= 0).all()
    assert (forecast - sold.august).abs().sum() <= bound * (sold.july - sold.august).abs().sum()


def test_persons_of_longer_periods_are_counted_once(spark, sf001):
    got = {(r.seller_id, r.period): r for r in datasets.seller_persons_by_period(spark, sf001).collect()}
    fact = datasets.sales_fact(spark, sf001).where("seller_id IS NOT NULL").select("seller_id", "refym", "price", "customer_unique_id").toPandas()
    fact["quarter"] = fact.refym.str[:4] + "Q" + ((fact.refym.str[4:].astype(int) + 2) // 3).astype(str)
    fact["year"], fact["all"] = fact.refym.str[:4], "all"
    seen = 0
    for period in ("refym", "quarter", "year", "all"):
        for by_seller in (True, False):
            for key, rows in fact.groupby(["seller_id", period] if by_seller else [period]):
                row = got[key if by_seller else (None, *key)]
                exact = rows.customer_unique_id.nunique()
                assert abs(row.approx_persons - exact) <= max(2, 0.05 * exact)
                assert row.revenue == (sum(rows.price.dropna()) if rows.price.notna().any() else None)
                seen += 1
    assert seen == len(got)


def test_a_month_of_persons_can_be_replaced_alone(spark, scratch_dir):
    # Made-up sales.
    schema = "refym string, seller_id string, price decimal(12,2), customer_unique_id string"
    write_monthly_persons(spark.createDataFrame([("201807", "s", None, "a"), ("201808", "s", None, "a"), ("201808", None, None, "z")], schema), scratch_dir)
    write_monthly_persons(spark.createDataFrame([("201808", "s", None, None)], schema), scratch_dir)
    got = {(r.seller_id, r.period): (r.approx_persons, r.unit_amt) for r in persons_by_period(spark, scratch_dir).collect()}
    assert got[("s", "201808")] == (0, None) and got[("s", "all")] == got[(None, "2018Q3")] == (1, None) and len(got) == 10


def test_csv_tables_may_hold_line_breaks(spark, sf0001, scratch_dir):
    # One made-up city spelling holds a line break, another is empty text.
    sellers = RawTables(spark, sf0001).sellers.limit(3).collect()
    rows = [(*r[:2], city, *r[3:]) for r, city in zip(sellers, ("Sao\nPaulo", "", " x "))]
    table = spark.createDataFrame(rows, RawTables(spark, sf0001).sellers.schema)
    write_csv(table.coalesce(1), f"{scratch_dir}/sellers.csv")
    for read in (RawTables(spark, scratch_dir, "csv").sellers, load_tables(spark, scratch_dir)["sellers"]):
        assert sorted(map(tuple, read.collect())) == sorted(rows)
    report = refresh.raw_table_load(spark, scratch_dir).collect()
    assert len(report) == 1 and 3 in tuple(report[0])
