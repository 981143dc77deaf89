"""Where demand is served from afar: per category and buyer zip, how far goods travel and how near a seller is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.geo import haversine_km
from sellerlens.operators.joins import distinct_rows, with_location
from sellerlens.operators.nearest import nearest_site


def category_supply_gaps(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """One row per category and buyer zip with delivered items, if the zip has a place.

    ``mean_km`` is the mean way of these items and ``nearest_km`` the way from
    the nearest seller that delivered anything of the category, to whomever. A
    large gap between the two shows sellers where they could sell more. Both
    are null where no seller has a place.

    Items are counted per pair of zips first, so the distances and all that
    follows grow with the number of trade routes, not of items.
    """
    delivered = distinct_rows(orders.filter(F.col("order_status") == "delivered").select("order_id", "customer_id"))
    buyers = distinct_rows(customers.select("customer_id", "customer_zip_code_prefix"))
    lines = delivered.join(buyers, "customer_id").join(distinct_rows(items, by="order_id"), "order_id")
    named = products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    lines = lines.join(named, "product_id").join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left")
    category, zip_code = "product_category_name", "customer_zip_code_prefix"
    routes = lines.groupBy(category, zip_code, "seller_zip_code_prefix").agg(F.count("*").alias("n"))
    routes = with_location(routes, centroids, zip_code, "cust")
    routes = with_location(routes, centroids, "seller_zip_code_prefix", "seller")

    km = haversine_km("seller_lat", "seller_lng", "cust_lat", "cust_lng")
    demand = routes.where("cust_lat IS NOT NULL").groupBy(category, zip_code).agg(
        F.first("cust_lat").alias("lat"),
        F.first("cust_lng").alias("lng"),
        F.sum("n").alias("items"),
        F.try_divide(F.sum(km * F.col("n")), F.sum(F.when(km.isNotNull(), F.col("n")))).alias("mean_km"),
    )
    sites = routes.select(category, F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng"))
    nearest = nearest_site(demand, sites, [category], [zip_code]).withColumnRenamed("km", "nearest_km")
    return demand.join(nearest, [category, zip_code], "left").select(category, zip_code, "items", "mean_km", "nearest_km")
