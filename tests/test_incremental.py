"""The incremental sales fact equals a full build after any increments and boundary moves."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from sellerlens.plans import dimensions, incremental, sales
from sellerlens.sources.tables import RawTables
from tests.test_daily_jobs import order, tables


def _full(t, period):
    dim = dimensions.product_dim(t.products, t.category_translation)
    return sales.sales_fact(
        t.market_orders, t.order_items, t.sellers, dim, t.customers, period.open_from, period.as_of
    )


def test_increments_by_arrival_month_with_moving_boundary(spark, sf0001, scratch_dir):
    t = RawTables(spark, sf0001)
    fact, state = f"{scratch_dir}/fact", f"{scratch_dir}/state"
    # Orders arrive by purchase month; their items and dimensions with the last increment.
    ts = F.col("order_purchase_timestamp")
    cuts = [dt.datetime(2018, 1, 1), dt.datetime(2018, 8, 20), dt.datetime(2100, 1, 1)]
    periods = [
        incremental.Period(dt.date(2017, 11, 1), dt.date(2017, 12, 31)),
        incremental.Period(dt.date(2018, 7, 1), dt.date(2018, 8, 19)),
        incremental.Period(dt.date(2018, 8, 1), dt.date(2018, 9, 3)),
    ]
    lower = dt.datetime(1900, 1, 1)
    previous = None
    for k, (upper, period) in enumerate(zip(cuts, periods)):
        piece = {"market_orders": t.market_orders.filter((ts >= F.lit(lower).cast("timestamp_ntz")) & (ts < F.lit(upper).cast("timestamp_ntz")))}
        if k == 0:
            piece["order_items"] = t.order_items.filter(F.col("order_item_id") == 1)
            piece["customers"] = t.customers
        if k == 2:
            piece["order_items"] = t.order_items
            for name in ("sellers", "products", "category_translation"):
                piece[name] = t.read(name)
        incremental.refresh_sales_fact(spark, fact, state, piece, period, previous)
        previous, lower = period, upper
    got = incremental.read_fact(spark, fact)
    want = _full(t, periods[-1])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replaying_an_increment_changes_nothing(spark, sf0001, scratch_dir):
    t = RawTables(spark, sf0001)
    fact, state = f"{scratch_dir}/fact", f"{scratch_dir}/state"
    period = incremental.Period(dt.date(2018, 8, 1), dt.date(2018, 9, 3))
    piece = {name: t.read(name) for name in incremental.SALES_TABLES}
    incremental.refresh_sales_fact(spark, fact, state, piece, period)
    first = incremental.read_fact(spark, fact).collect()
    incremental.refresh_sales_fact(spark, fact, state, piece, period, period)
    again = incremental.read_fact(spark, fact).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert len(again) == _full(t, period).count()


def test_orders_that_change_replace_their_rows_and_no_kept_row_is_written_again(spark, scratch_dir):
    """All rows are made up: of three orders, one is canceled, one moves to another month and one stays."""
    fact, state = f"{scratch_dir}/fact", f"{scratch_dir}/state"
    period = incremental.Period(dt.date(2018, 8, 1), dt.date(2018, 9, 3))
    may, june = dt.datetime(2018, 5, 5), dt.datetime(2018, 6, 5)
    incremental.refresh_sales_fact(spark, fact, state, tables(spark, [order(1, may), order(2, may), order(3, may)]), period)
    before = set(glob.glob(f"{state}/**/*.parquet", recursive=True))
    later = tables(spark, [order(1, may, "canceled"), order(2, june)])
    incremental.refresh_sales_fact(spark, fact, state, {"market_orders": later["market_orders"]}, period, period)
    got = {(r.order_id, r.refym, r.seller_city) for r in incremental.read_fact(spark, fact).collect()}
    assert got == {("o2", "201806", "city"), ("o3", "201805", "city")}
    assert before < set(glob.glob(f"{state}/**/*.parquet", recursive=True))
