"""Jobs over large tables send each row over the network as rarely as they can. All rows are made up."""

from sellerlens import datasets
from sellerlens.plans import delivery, refresh, sales
from sellerlens.sources.tables import RawTables
from tests.support import plan_of


def test_summaries_shuffle_each_fact_row_once(spark, sf0001, scratch_dir):
    for name, summary in (("sales_fact", sales.seller_sales_summary), ("delivery_fact", delivery.seller_delivery_summary)):
        getattr(datasets, name)(spark, sf0001).write.parquet(f"{scratch_dir}/{name}")
        plan = plan_of(summary(spark.read.parquet(f"{scratch_dir}/{name}")))
        assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_distinct_counts_of_the_summary_skip_nulls(spark):
    columns = [*sales.SUMMARY_KEYS, "order_id", "customer_unique_id", "price", "price2", "freight_value"]
    buyers = [("o1", "p"), ("o1", "p"), ("o2", "p"), ("o3", None), ("o3", None), ("o4", "q")]
    rows = [("201801", None, "delivered", None, None, None, None, order, person, 1, 1, 0) for order, person in buyers]
    fact = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c in columns[-3:] else 'string'}" for c in columns))
    (row,) = sales.seller_sales_summary(fact).collect()
    assert (row.cnt_order, row.cnt_cust, row.amt_1) == (4, 2, 6)


def test_facts_of_a_daily_refresh_share_their_joins(spark, sf0001, monkeypatch):
    write, joins = refresh.write_parquet, {}

    def noted(df, path, *args, **options):
        joins[path.rsplit("/", 1)[1]] = plan_of(df).count("Join ")
        write(df, path, *args, **options)

    monkeypatch.setattr(refresh, "write_parquet", noted)
    assert datasets.daily_refresh(spark, sf0001).count() == 8
    # Items and sellers; for deliveries also the places of buyer and seller.
    assert (joins["sales_fact"], joins["delivery_fact"]) == (2, 4)
