"""Plan shape: built-in expressions only, no cartesian products, filters at the scan."""

import contextlib
import io

import pytest

from sellerlens import datasets


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


CORE = [
    "sales_fact",
    "seller_sales_summary",
    "clean_geolocation",
    "zip_centroids",
    "delivery_fact",
    "seller_delivery_summary",
    "delivery_alerts",
    "category_pair_copurchase",
    "seller_mtd_running_total",
    "seller_overdue_ranking",
]


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, sf0001, name):
    text = plan_text(getattr(datasets, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_period_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(datasets.sales_fact(spark, sf0001))
    scan = [line for line in text.splitlines() if "market_orders" in line and "FileScan" in line][0]
    assert "PushedFilters" in scan and "order_purchase_timestamp" in scan.split("PushedFilters")[1]


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(datasets.seller_sales_summary(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan" in line and "geolocation" in line]
    assert not scans
    products = [line for line in text.splitlines() if "FileScan" in line and "products.parquet" in line][0]
    assert "product_weight_g" not in products


def test_staged_items_join_orders_without_a_shuffle(spark, sf0001):
    """With broadcasts off, as for large tables, the bucketed items feed the join directly."""
    import datetime as dt

    from sellerlens.plans import dimensions, refresh, sales
    from sellerlens.sources.tables import RawTables

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = RawTables(spark, sf0001)
        staged = refresh.stage_raw_tables(spark, t)
        dim = dimensions.product_dim(t.products, t.category_translation)
        fact = sales.sales_fact(
            staged["market_orders"], staged["order_items"], t.sellers, dim, staged["customers"],
            dt.date(2018, 8, 1), dt.date(2018, 9, 3), deduplicated=True,
        )
        lines = plan_text(fact).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "staged_order_items" in line)

    def depth(line: str) -> int:
        marks = [line.find(m) for m in ("+- ", ":- ") if line.find(m) >= 0]
        return min(marks) if marks else 0

    ancestors, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            ancestors.append(line)
            level = depth(line)
    first = next(line for line in ancestors if "Exchange" in line or "Join" in line)
    assert "SortMergeJoin" in first and "order_id" in first, first
