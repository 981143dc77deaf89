"""Every dataset and report as a job over a folder of raw tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(one Parquet file or directory per table, named after the table) and returns
the dataset as a lazy DataFrame built with the default run parameters:
``as_of`` 2018-09-03 and ``open_from`` 2018-08-01. The plan-building functions
they call take DataFrames and parameters, for use with other inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.functions.calendar import ntz
from sellerlens.operators import geocode, joins
from sellerlens.operators.joins import distinct_rows
from sellerlens.plans import (
    approx, deadlines, delivery, dimensions, history, learning, notifications, persons, quality, reconciliation, refresh, repair,
    reports, sales, standing, supply, targets,
)
from sellerlens.schemas import CUSTOMERS, GEOLOCATION, ORDER_ITEMS, ORDERS, RAW_TABLES
from sellerlens.sources.sinks import run_dir
from sellerlens.sources.tables import RawTables
from sellerlens.streaming import jobs as streams

AS_OF = dt.date(2018, 9, 3)
OPEN_FROM = dt.date(2018, 8, 1)
# A later open-period start, the tenth of the month, for reports cut that way.
OPEN_FROM_TENTH = dt.date(2018, 8, 10)
# Cleaned points farther than this from their zip centroid are reported as outliers.
OUTLIER_KM = 100.0
# Robust centroids drop points farther than this from the running mean.
ROBUST_KM = 50.0


def tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _product_dim(t: RawTables) -> DataFrame:
    return dimensions.product_dim(t.products, t.category_translation)


def _sales_fact(t: RawTables, open_from: dt.date | None = OPEN_FROM, as_of: dt.date = AS_OF) -> DataFrame:
    open_from = open_from or sales.default_open_from(as_of)
    return sales.sales_fact(
        t.market_orders, t.order_items, t.sellers, _product_dim(t), t.customers, open_from, as_of
    )


def _centroids(t: RawTables) -> DataFrame:
    return geocode.chosen_centroids(t.geolocation)


def _delivery_fact(t: RawTables) -> DataFrame:
    return delivery.delivery_fact(
        t.market_orders, t.order_items, t.sellers, _product_dim(t), t.customers, _centroids(t)
    )


def _delivery_routes(t: RawTables, *buyer_columns: str) -> DataFrame:
    """The delivery fact without products, for reports on places and times."""
    return delivery.delivery_fact(
        t.market_orders, t.order_items, t.sellers, None, t.customers, _centroids(t), buyer_columns=buyer_columns
    )


# -- dimensions and sales ---------------------------------------------------


def product_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _product_dim(tables(spark, folder))


def sales_fact(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, open_from: dt.date | None = None
) -> DataFrame:
    """Sales fact; ``open_from`` defaults to the first day of the month before ``as_of``."""
    return _sales_fact(tables(spark, folder), open_from, as_of)


def sales_fact_tenth_boundary(spark: SparkSession, folder: str) -> DataFrame:
    return _sales_fact(tables(spark, folder), OPEN_FROM_TENTH, AS_OF)


def seller_sales_summary(
    spark: SparkSession, folder: str, as_of: dt.date = AS_OF, open_from: dt.date | None = None
) -> DataFrame:
    return sales.seller_sales_summary(_sales_fact(tables(spark, folder), open_from, as_of))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    orders = distinct_rows(
        t.market_orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    )
    return joins.order_lines(orders, distinct_rows(t.order_items))


# -- geography --------------------------------------------------------------


def zip_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    return geocode.city_counts(tables(spark, folder).geolocation)


def clean_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return geocode.clean_geolocation(tables(spark, folder).geolocation, "most_frequent")


def clean_geolocation_first_name(spark: SparkSession, folder: str) -> DataFrame:
    return geocode.clean_geolocation(tables(spark, folder).geolocation, "first_name")


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _centroids(tables(spark, folder))


# -- delivery ---------------------------------------------------------------


def delivery_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return delivery.delivery_lead_times(t.market_orders, t.order_items)


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return delivery.seller_customer_distance(
        t.market_orders, t.order_items, t.sellers, t.customers, _centroids(t)
    )


def delivery_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _delivery_fact(tables(spark, folder))


def seller_delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.seller_delivery_summary(_delivery_fact(tables(spark, folder)))


def delivery_alerts(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return delivery.delivery_alerts(t.market_orders, t.order_items, as_of)


# -- delivery performance reports ------------------------------------------


def state_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.state_flow_matrix(_delivery_routes(t, "customer_state"))


def seller_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.seller_late_rate(t.market_orders, t.order_items)


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    sold = sales.sales_fact(t.market_orders, t.order_items, t.sellers, None, t.customers, OPEN_FROM, AS_OF)
    return reports.seller_scorecard(sold, _delivery_routes(t))


def delivery_time_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.delivery_time_quantiles_by_state(t.market_orders, t.customers)


def distance_band_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distance_band_delivery(_delivery_routes(tables(spark, folder)))


def estimate_calibration_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.estimate_calibration_by_state_month(t.market_orders, t.customers)


def seller_geo_reach(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.seller_geo_reach(_delivery_routes(t, "customer_state"))


def open_order_backlog(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return reports.open_order_backlog(t.market_orders, t.order_items, as_of)


def seller_overdue_ranking(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return reports.seller_overdue_ranking(delivery.delivery_alerts(t.market_orders, t.order_items, as_of))


def purchase_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_hour_heatmap(tables(spark, folder).market_orders)


# -- seller, category and buyer reports ------------------------------------


def seller_churn(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.seller_churn(t.market_orders, t.order_items)


def new_sellers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.new_sellers_by_month(t.market_orders, t.order_items)


def category_pair_copurchase(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.category_pair_copurchase(t.order_items, t.products)


def seller_category_share(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.seller_category_share(t.market_orders, t.order_items, t.products)


def seller_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_monthly_growth(_sales_fact(tables(spark, folder)))


def top_sellers_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sellers_by_state_month(_sales_fact(tables(spark, folder)))


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_monthly_sales(_sales_fact(tables(spark, folder)))


def daily_gmv(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.daily_gmv(t.market_orders, t.order_items)


def seller_mtd_running_total(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t, first = tables(spark, folder), as_of.replace(day=1)
    orders = t.market_orders.filter(F.col("order_purchase_timestamp") >= ntz(first))
    sold = sales.sales_fact(orders, t.order_items, t.sellers, None, t.customers, first, as_of)
    return reports.seller_mtd_running_total(sold, as_of)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.customer_cohort_retention(t.market_orders, t.customers)


def customer_rfm(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return reports.customer_rfm(t.market_orders, t.order_items, t.customers, as_of)


def repeat_customer_share_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.repeat_customer_share_by_seller(t.market_orders, t.order_items, t.customers)


def freight_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.freight_ratio_by_category(t.order_items, t.products)


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return reports.basket_size_distribution(t.market_orders, t.order_items)


# -- data quality -------------------------------------------------------------


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.orders_without_items(t.market_orders, t.order_items)


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.orphan_order_items(t.market_orders, t.order_items)


def duplicate_row_report(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.duplicate_row_report({name: t.read(name) for name in RAW_TABLES})


def status_timestamp_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_timestamp_conflicts(tables(spark, folder).market_orders)


def zip_city_variants(spark: SparkSession, folder: str) -> DataFrame:
    return geocode.zip_city_variants(tables(spark, folder).geolocation)


def unknown_zip_report(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.unknown_zip_report(t.customers, t.sellers, _centroids(t))


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.untranslated_categories(t.products, t.category_translation)


def geolocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    geo = tables(spark, folder).geolocation
    return geocode.outliers(geocode.clean_geolocation(geo), geocode.chosen_centroids(geo), OUTLIER_KM)


def invalid_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return quality.invalid_state_codes(t.sellers, t.customers, t.geolocation)


# -- jobs that write -------------------------------------------------------------


def raw_table_load(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.raw_table_load(spark, folder)


def sales_refresh(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = AS_OF,
    open_from: dt.date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write the three sales datasets under ``out`` (a new work folder if not given)."""
    out = out or run_dir(spark, "sales_refresh")
    return refresh.sales_refresh(spark, tables(spark, folder), out, as_of, open_from)


def daily_refresh(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = AS_OF,
    open_from: dt.date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write every reporting dataset under ``out`` (a new work folder if not given)."""
    out = out or run_dir(spark, "daily_refresh")
    return refresh.daily_refresh(spark, tables(spark, folder), out, as_of, open_from)


def order_dedupe_upsert(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "orders")
    refresh.merge_orders(spark, path, tables(spark, folder).market_orders)
    return refresh.merged_table(spark, path, ORDERS)


def order_items_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "order_items")
    refresh.merge_items(spark, path, tables(spark, folder).order_items)
    return refresh.merged_table(spark, path, ORDER_ITEMS)


def customer_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    path = run_dir(spark, "customers")
    refresh.merge_customers(spark, path, tables(spark, folder).customers)
    return refresh.merged_table(spark, path, CUSTOMERS)


CSV_EXPORT_COLUMNS = [
    "order_id",
    "refym",
    "seller_id",
    "seller_zip_code_prefix",
    "customer_zip_code_prefix",
    "price",
    "freight_value",
    "dlv_time",
    "dlv_km",
]


def delivery_fact_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    fact = _delivery_fact(tables(spark, folder))
    back = refresh.csv_round_trip(spark, fact, run_dir(spark, "delivery_fact_csv"))
    return back.select(*CSV_EXPORT_COLUMNS)


# -- robust geography, sketches and samples ---------------------------------------


def robust_zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geocode.robust_centroids(geocode.clean_geolocation(tables(spark, folder).geolocation), ROBUST_KM)


def approx_distinct_customers_by_seller_month(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return approx.approx_distinct_customers_by_seller_month(t.market_orders, t.order_items, t.customers)


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return approx.approx_delivery_time_quantiles(delivery.delivery_lead_times(t.market_orders, t.order_items))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_sellers(tables(spark, folder).order_items)


def sample_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.sample_orders_by_month(tables(spark, folder).market_orders)


# -- streams ----------------------------------------------------------------------------------


def _ddl(schema: str) -> T.StructType:
    return T.StructType.fromDDL(schema)


def _stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base = run_dir(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def stream_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_paths(spark, "stream_order_ingest")
    orders = streams.table_stream(spark, folder, "market_orders", ORDERS)
    streams.run_to_end(streams.ingest_orders(orders, out, checkpoint))
    schema = T.StructType([ORDERS[c] for c in streams.INGEST_COLUMNS])
    return streams.read_output(spark, out, streams.INGEST_COLUMNS, schema)


def stream_seller_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_paths(spark, "stream_seller_daily_sales")
    items = streams.table_stream(spark, folder, "order_items", ORDER_ITEMS)
    orders = streams.table_stream(spark, folder, "market_orders", ORDERS)
    streams.run_to_end(streams.seller_daily_sales(items, orders, out, checkpoint))
    schema = "seller_id string, day date, items bigint, revenue decimal(22,2)"
    return streams.read_output(spark, out, ["seller_id", "day", "items", "revenue"], _ddl(schema))


def stream_delivery_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_paths(spark, "stream_delivery_alerts")
    orders = streams.table_stream(spark, folder, "market_orders", ORDERS)
    items = streams.table_stream(spark, folder, "order_items", ORDER_ITEMS)
    streams.run_to_end(streams.delivery_alerts(orders, items, AS_OF, out, checkpoint))
    schema = "order_id string, seller_id string, reason string, days_late int"
    return streams.read_output(spark, out, ["order_id", "seller_id", "reason", "days_late"], _ddl(schema))


def stream_zip_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_paths(spark, "stream_zip_city_counts")
    geo = streams.table_stream(spark, folder, "geolocation", GEOLOCATION)
    streams.run_to_end(streams.zip_city_counts(geo, out, checkpoint))
    columns = ["geolocation_zip_code_prefix", "geolocation_city", "n"]
    schema = "geolocation_zip_code_prefix string, geolocation_city string, n bigint"
    return streams.read_output(spark, out, columns, _ddl(schema))


# -- learned reports --------------------------------------------------------------------------


def _order_features(t: RawTables) -> DataFrame:
    return learning.order_features(t.market_orders, t.order_items, t.customers, t.sellers, _centroids(t))


def late_delivery_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return learning.late_delivery_risk(_order_features(t), run_dir(spark, "late_delivery_model"))


def delivery_days_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return learning.delivery_days_forecast(_order_features(t), run_dir(spark, "delivery_days_model"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    rfm = reports.customer_rfm(t.market_orders, t.order_items, t.customers, AS_OF)
    return learning.customer_segments(rfm, run_dir(spark, "segment_model"))


def delivery_hub_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    destinations = learning.order_destinations(t.market_orders, t.customers, _centroids(t))
    return learning.delivery_hub_clusters(destinations, run_dir(spark, "hub_model"))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return learning.category_demand_forecast(t.market_orders, t.order_items, t.products, AS_OF)


# -- further seller reports -------------------------------------------------------------------


def seller_alert_summary(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = tables(spark, folder)
    return reports.seller_alert_summary(delivery.delivery_alerts(t.market_orders, t.order_items, as_of))


def seller_delivery_summary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_delivery_summary_by_category(_delivery_fact(tables(spark, folder)))


def zip_centroid_drift(spark: SparkSession, folder: str) -> DataFrame:
    geo = tables(spark, folder).geolocation
    robust = geocode.robust_centroids(geocode.clean_geolocation(geo), ROBUST_KM)
    return geocode.centroid_drift(geocode.chosen_centroids(geo), robust)


# The week of run dates ending on AS_OF, for the alert history.
HISTORY_DAYS = 7


def seller_alert_history(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = tables(spark, folder)
    start = as_of - dt.timedelta(days=HISTORY_DAYS - 1)
    return delivery.seller_alert_history(t.market_orders, t.order_items, start, as_of)


def seller_revenue_forecast(spark: SparkSession, folder: str, month: dt.date = OPEN_FROM) -> DataFrame:
    """Revenue to expect of each seller in ``month``, as a target for the dashboard."""
    t = tables(spark, folder)
    return targets.seller_revenue_forecast(t.market_orders, t.order_items, month)


def seller_persons_by_period(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Persons and revenue per person of each seller by month, quarter, year and in all; the monthly summaries stay under ``out``."""
    out = out or run_dir(spark, "monthly_persons")
    t = tables(spark, folder)
    fact = sales.sales_fact(t.market_orders, t.order_items, t.sellers, None, t.customers, OPEN_FROM, AS_OF)
    persons.write_monthly_persons(fact, out)
    return persons.persons_by_period(spark, out)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the raw revenue reaches the seller summary, and why the rest does not."""
    t = tables(spark, folder)
    return reconciliation.revenue_reconciliation(t.market_orders, t.order_items, t.products, OPEN_FROM, AS_OF)


# The days that the stored history of the sales fact covers.
HISTORY_SINCE = dt.date(2016, 9, 4)
HISTORY_UNTIL = dt.date(2018, 10, 31)


def sales_fact_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every past state of the sales fact, written under ``out``; ``history.sales_fact_on`` reads one day of it."""
    t = tables(spark, folder)
    out = out or run_dir(spark, "sales_history")
    lines = history.sales_lines_history(t.market_orders, t.order_items, t.sellers, _product_dim(t), t.customers, HISTORY_UNTIL)
    history.write_history(lines, out, HISTORY_SINCE, HISTORY_UNTIL)
    return history.read_history(spark, out)


# Handovers from this day on are compared with the earlier ones.
WATCHED_SINCE = dt.date(2018, 7, 1)


def seller_slowdown_watch(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Sellers whose handovers have become slower than their own past."""
    t = tables(spark, folder)
    return standing.seller_slowdown_watch(t.market_orders, t.order_items, WATCHED_SINCE, as_of)


def seller_peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Where each seller stands every month among sellers of the same main category."""
    t = tables(spark, folder)
    return standing.seller_peer_benchmark(t.market_orders, t.order_items, _product_dim(t))


# -- places and supply ------------------------------------------------------------------------


def zip_location_fill(spark: SparkSession, folder: str) -> DataFrame:
    """A location for every buyer and seller zip, so that deliveries there get a distance too."""
    t = tables(spark, folder)
    zips = t.customers.select(F.col("customer_zip_code_prefix").alias("zip"))
    zips = zips.unionByName(t.sellers.select(F.col("seller_zip_code_prefix").alias("zip")))
    return geocode.fill_locations(zips, _centroids(t))


def category_supply_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How far goods of each category travel to each buyer zip, and how near a seller of it is."""
    t = tables(spark, folder)
    return supply.category_supply_gaps(t.market_orders, t.order_items, t.products, t.customers, t.sellers, _centroids(t))


# -- alerts over time -------------------------------------------------------------------------


def alert_notifications(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """All notifications after one run for each day of the week that ends on ``as_of``, written under ``out``.

    The runs share orders and items that are staged once, laid out for their join.
    """
    out = out or run_dir(spark, "alert_notifications")
    work = run_dir(spark, "staged")
    try:
        raw = refresh.stage_raw_tables(spark, tables(spark, folder), out=work, names=("market_orders", "order_items"))
        for back in reversed(range(HISTORY_DAYS)):
            day = as_of - dt.timedelta(days=back)
            notifications.notify_sellers(spark, raw["market_orders"], raw["order_items"], day, out, deduplicated=True)
    finally:
        refresh.drop_staged(spark, work)
    return notifications.notifications(spark, out)


def seller_sla_breach_forecast(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Late handovers to expect of each seller in the week after ``as_of``."""
    t = tables(spark, folder)
    return deadlines.seller_sla_breach_forecast(t.market_orders, t.order_items, as_of)


def raw_feed_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Values of the raw tables that were misspelt; the repaired tables are written under ``out``."""
    t = tables(spark, folder)
    return repair.repair_feed(spark, {name: t.read(name) for name in repair.FIELDS}, out or run_dir(spark, "repaired"))
