"""Every query with an SQL twin stays exact when keys are hot and rows are copied.

The tables are derived from the smallest table folder and then skewed on
purpose (made up for the test): one seller takes a third of all items, one
order row and one item row are each sent hundreds of times, and one zip
prefix takes a third of all geolocation points.
"""

import os

import pytest
from pyspark.sql import functions as F

from sellerlens import datasets
from sellerlens.plans.sql import names, query_sql
from sellerlens.schemas import RAW_TABLES
from sellerlens.sources.tables import RawTables
from tests.support import assert_same_rows, duck

JOBS = [name for name in names() if hasattr(datasets, name)]
# Queries whose work does not touch the skewed tables in an interesting way
# are still run; only the slow writing jobs are left to the other suites.
SKIP = {"daily_refresh", "sales_refresh", "raw_table_load"}


def copies(df, n):
    """``n`` copies of every row of ``df``."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_copy")


@pytest.fixture(scope="module")
def hot_folder(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("hot"))
    t = RawTables(spark, sf0001)
    hot_seller = t.order_items.select("seller_id").first()[0]
    items = t.order_items.withColumn(
        "seller_id",
        F.when(F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(3)) == 0, F.lit(hot_seller)).otherwise(
            F.col("seller_id")
        ),
    )
    items = items.unionByName(copies(items.limit(1), 400))
    orders = t.market_orders.unionByName(copies(t.market_orders.limit(1), 300))
    geo = t.geolocation
    hot_zip = geo.select("geolocation_zip_code_prefix").first()[0]
    geo = geo.unionByName(copies(geo.filter(F.col("geolocation_zip_code_prefix") == hot_zip).limit(1), 200))
    tables = {"order_items": items, "market_orders": orders, "geolocation": geo}
    for name in RAW_TABLES:
        df = tables.get(name, t.read(name))
        df.coalesce(2).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", [n for n in JOBS if n not in SKIP])
def test_twin_holds_on_hot_keys(spark, hot_folder, name):
    assert_same_rows(getattr(datasets, name)(spark, hot_folder), duck(hot_folder, query_sql(name)))
