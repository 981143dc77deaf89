"""Jobs that add to their tables day by day: repeated, stopped and restarted runs. All rows are made up."""

import datetime as dt

import pytest

from sellerlens import datasets
from sellerlens.plans import notifications, repair, sales, sales_job
from sellerlens.plans.dimensions import product_dim
from sellerlens.schemas import RAW_TABLES
from sellerlens.sources import runs
from sellerlens.sources.tables import RawTables
from tests.support import plan_of, rows

DAY = dt.date(2018, 8, 31)


def order(i, bought, status="delivered", carrier=None, delivered=None, promised=dt.datetime(2018, 8, 30)):
    return (f"o{i}", f"c{i}", status, bought, bought, carrier, delivered, promised)


def tables(spark, orders):
    """Raw tables with one item for each order, and one seller."""
    items = [(o[0], 1, "p", "s", o[3] + dt.timedelta(days=3), 10, 1) for o in orders]
    data = {
        "market_orders": orders,
        "order_items": items,
        "customers": [(o[1], o[1], "01001", "city", "SP") for o in orders],
        "sellers": [("s", "01001", "city", "SP")],
        "products": [("p", "toys", 1, 1, 1, 1)],
        "category_translation": [("toys", "toys")],
    }
    return {name: spark.createDataFrame(data[name], "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in RAW_TABLES[name]).replace("decimal(12,2)", "int") + ">").to(RAW_TABLES[name]) for name in data}


@pytest.fixture(scope="module")
def first(spark):
    months = [dt.datetime(2018, m, 5) for m in (5, 6, 7, 8)]
    return tables(spark, [order(i, m, "shipped" if i == 2 else "delivered") for i, m in enumerate(months)])


def full_build(raw, as_of):
    dim = product_dim(raw["products"].distinct(), raw["category_translation"].distinct())
    return sales.sales_fact(
        raw["market_orders"], raw["order_items"], raw["sellers"].distinct(), dim, raw["customers"], sales.default_open_from(as_of), as_of
    )


def test_sales_update_rebuilds_changed_months_only(spark, scratch_dir, first):
    def folders():
        return {p.part: p.folder for p in runs.listed_parts(spark, scratch_dir) if p.part.startswith("sales_fact/")}

    def same_as(raw, as_of):
        fact = sales_job.read_sales(spark, scratch_dir)
        want = full_build(raw, as_of).select(*fact.columns)
        assert rows(fact.toPandas()) == rows(want.toPandas())
        summary = sales_job.read_sales(spark, scratch_dir, sales_job.SUMMARY)
        assert rows(summary.toPandas()) == rows(sales.seller_sales_summary(want).select(*summary.columns).toPandas())

    sales_job.update_sales(spark, scratch_dir, first, DAY)
    same_as(first, DAY)
    before = folders()
    # A new day that closes July, with one late order of June and one row sent again.
    late = tables(spark, [order(9, dt.datetime(2018, 6, 7)), order(3, dt.datetime(2018, 8, 5))])
    # A run that was stopped before its end has written files and listed none.
    late["market_orders"].write.parquet(f"{runs.new_folder(scratch_dir, DAY + dt.timedelta(days=1))}/market_orders")
    sales_job.update_sales(spark, scratch_dir, late, DAY + dt.timedelta(days=1))
    same_as({name: first[name].union(late[name]) for name in first}, DAY + dt.timedelta(days=1))
    after = folders()
    assert after["sales_fact/201805"] == before["sales_fact/201805"]
    assert after["sales_fact/201806"] != before["sales_fact/201806"]
    assert after["sales_fact/201807"] is None
    sales_job.update_sales(spark, scratch_dir, first, DAY + dt.timedelta(days=1))
    assert folders() == after


def test_later_sales_updates_pick_the_items_of_their_months_where_they_lie(spark, scratch_dir, first, monkeypatch):
    build, plans = sales.sales_fact, []

    def noted(orders, items, sellers, products, customers, *period):
        plans.append((plan_of(items), plan_of(customers)))
        return build(orders, items, sellers, products, customers, *period)

    monkeypatch.setattr(sales, "sales_fact", noted)
    sales_job.update_sales(spark, scratch_dir, first, DAY)
    sales_job.update_sales(spark, scratch_dir, tables(spark, [order(9, dt.datetime(2018, 6, 7))]), DAY + dt.timedelta(days=1))
    for plan in plans[1]:
        assert "LeftSemi" in plan and "hashpartitioning" not in plan


def test_notifications_are_sent_once(spark, scratch_dir):
    bought = dt.datetime(2018, 8, 27)
    raw = tables(spark, [order(1, bought), order(2, bought, carrier=dt.datetime(2018, 8, 31, 9), delivered=dt.datetime(2018, 9, 1))])
    orders, items = raw["market_orders"], raw["order_items"]
    # The limit of both is 30 August, and so is the promised delivery.
    notifications.alert_changes(orders, items, DAY).write.parquet(runs.new_folder(scratch_dir, DAY))
    sent = {}
    for day in (DAY, DAY, DAY + dt.timedelta(days=1)):
        found = notifications.notify_sellers(spark, orders, items, day, scratch_dir)
        sent[day] = sorted((r.order_id, r.reason, r.event) for r in found.collect())
    assert sent[DAY] == [
        ("o1", "delivery_overdue", "raised"), ("o1", "handover_overdue", "raised"),
        ("o2", "delivery_overdue", "raised"), ("o2", "late_handover", "raised"),
    ]
    assert sent[DAY + dt.timedelta(days=1)] == [("o2", "delivery_overdue", "cleared"), ("o2", "late_delivery", "raised")]
    assert notifications.notifications(spark, scratch_dir).count() == 6
    # What is announced stays, also when the raw tables change and the day is run again.
    assert notifications.notify_sellers(spark, orders.limit(0), items, DAY, scratch_dir).count() == 4


def test_runs_of_a_week_read_the_raw_tables_once(spark, sf0001, monkeypatch):
    read, names = RawTables.read, []
    monkeypatch.setattr(RawTables, "read", lambda t, name: names.append(name) or read(t, name))
    assert datasets.alert_notifications(spark, sf0001).count() > 0
    assert sorted(names) == ["market_orders", "order_items"]


def test_repaired_tables_need_no_repair(spark, scratch_dir):
    statuses = ["delivered", "Delivered ", " SHIPPED", "lost", "", "delivered\t", None]
    zips = ["01001", "1001", " 7 ", "x1001", "123456", "", None]
    states = ["SP", "sp ", "XX", "ſp", None, "RJ", "rj"]
    orders = spark.createDataFrame([(s,) for s in statuses], "order_status string")
    customers = spark.createDataFrame(list(zip(zips, states)), "customer_zip_code_prefix string, customer_state string")
    found = repair.repair_feed(spark, {"market_orders": orders, "customers": customers}, scratch_dir)
    assert {(r.given, r.repaired) for r in found.collect()} == {
        ("Delivered ", "delivered"), (" SHIPPED", "shipped"), ("lost", None), ("", None), ("delivered\t", None),
        ("1001", "01001"), (" 7 ", "00007"), ("x1001", None), ("123456", None),
        ("sp ", "SP"), ("XX", None), ("ſp", None), ("rj", "RJ"),
    }
    again = {name: spark.read.parquet(f"{scratch_dir}/{name}.parquet") for name in ("market_orders", "customers")}
    assert again["market_orders"].count() == len(statuses)
    assert repair.repair_feed(spark, again, f"{scratch_dir}/again").where("repaired IS NOT NULL").isEmpty()
    assert rows(again["customers"].toPandas()) == rows(spark.read.parquet(f"{scratch_dir}/again/customers.parquet").toPandas())
    reasons = spark.read.parquet(f"{scratch_dir}/beyond_repair")
    assert reasons.where("given = 'lost'").first().reason == "not the name of a status"
