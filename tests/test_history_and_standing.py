"""The stored history gives back the fact of a day; ranks within groups agree with plain counting."""

import datetime as dt
import random

from sellerlens import datasets
from sellerlens.operators.ranking import rows_below
from sellerlens.plans import history
from tests.support import assert_same_rows, plan_of


def test_history_gives_back_the_fact_of_a_day(spark, sf0001, scratch_dir):
    datasets.sales_fact_history(spark, sf0001, out=scratch_dir)
    last = datasets.HISTORY_UNTIL
    # On the last day all orders are known as they stand in the tables.
    assert_same_rows(history.sales_fact_on(spark, scratch_dir, last), datasets.sales_fact(spark, sf0001, as_of=last).toPandas())
    early = history.sales_fact_on(spark, scratch_dir, dt.date(2018, 1, 31))
    assert early.count() > 0
    assert early.where("refym > '201801' OR (refym < '201712' AND order_status <> 'delivered')").isEmpty()


def test_lines_become_runs_of_days_after_all_joins(spark, sf0001):
    t = datasets.tables(spark, sf0001)
    lines = history.sales_lines_history(
        t.market_orders, t.order_items, t.sellers, datasets._product_dim(t), t.customers, datasets.HISTORY_UNTIL
    )
    plan = plan_of(history.sales_fact_history(lines.hint("rebalance", "refym"), datasets.HISTORY_SINCE, datasets.HISTORY_UNTIL))
    assert plan.count("Generate") == 1
    assert plan.index("Generate") < plan.index("Exchange") < plan.index("Join")


def test_slower_sellers_are_found(spark, scratch_dir):
    # Made-up handovers: one a day, after 1 or 3 days; from July on seller b needs 6 days.
    orders, items = [], []
    for seller in "ab":
        for n in range(60):
            on = dt.datetime(2018, 5, 20) + dt.timedelta(days=n)
            days = 6 if seller == "b" and on >= dt.datetime(2018, 7, 4) else 1 + 2 * (n % 2)
            orders.append((f"{seller}{n}", "delivered", on - dt.timedelta(days=days), on))
            items.append((f"{seller}{n}", seller))
    orders = spark.createDataFrame(orders, "order_id string, order_status string, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz")
    items = spark.createDataFrame(items, "order_id string, seller_id string")
    watch = datasets.standing.seller_slowdown_watch(orders.union(orders), items.union(items), dt.date(2018, 7, 1), dt.date(2018, 9, 3))
    got = {r.seller_id: r for r in watch.collect()}
    assert got["a"].slow_since is None and got["a"].usual_days == 2 and got["a"].recent == 18
    assert dt.date(2018, 7, 3) <= got["b"].slow_since <= dt.date(2018, 7, 4) and got["b"].score > 50


def test_rows_below_in_large_and_null_groups(spark):
    random.seed(5)
    rows = [(random.choice(["x", "x", "x", None, "y"]), random.choice([None, *range(40)]), n) for n in range(3000)]
    got = rows_below(spark.createDataFrame(rows, "g string, v int, n int"), ["g"], "v").collect()
    assert len(got) == len(rows)
    for r in random.sample(got, 300):
        others = [v for g, v, _ in rows if g == r.g and v is not None]
        assert (r.below, r.among) == ((None, None) if r.v is None else (sum(v < r.v for v in others), len(others)))
