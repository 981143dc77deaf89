"""Declared schemas of the raw marketplace tables.

Every reader applies these by column name, so files may carry extra columns in
any order. Zip prefixes are text: a numeric type would drop leading zeros.
Money is DECIMAL(12,2) so sums do not depend on how rows are partitioned, and
timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _struct(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _struct(
    ("order_id", _S),
    ("order_item_id", T.IntegerType()),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _MONEY),
    ("freight_value", _MONEY),
)

CUSTOMERS = _struct(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

SELLERS = _struct(
    ("seller_id", _S),
    ("seller_zip_code_prefix", _S),
    ("seller_city", _S),
    ("seller_state", _S),
)

PRODUCTS = _struct(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_weight_g", T.IntegerType()),
    ("product_length_cm", T.IntegerType()),
    ("product_height_cm", T.IntegerType()),
    ("product_width_cm", T.IntegerType()),
)

CATEGORY_TRANSLATION = _struct(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", _S),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
    ("geolocation_city", _S),
    ("geolocation_state", _S),
)

# Table name -> declared schema. The table name is also the file name.
RAW_TABLES: dict[str, T.StructType] = {
    "market_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "geolocation": GEOLOCATION,
}

# Columns that identify a row of each table; identical copies share them.
TABLE_KEYS: dict[str, list[str]] = {
    "market_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "category_translation": ["product_category_name"],
    "geolocation": [],
}
