"""Where the revenue of the raw item rows goes: into the sales summary, or why not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.functions.calendar import month_key, ntz
from sellerlens.operators.joins import ITEM_COLUMNS, distinct_rows
from sellerlens.plans.sales import check_period


def revenue_reconciliation(orders: DataFrame, items: DataFrame, products: DataFrame, open_from: dt.date, as_of: dt.date) -> DataFrame:
    """(refym, reason, items, amount): every raw item row counted under one reason.

    In this order: ``repeated`` (a further copy of an item), ``unknown_order``,
    ``after_as_of``, ``misspelt_status`` and ``not_delivered`` (orders before
    ``open_from`` count only if delivered), ``not_summarised`` (its group has no
    revenue, so the seller summary leaves it out) and ``reported``. Missing
    prices count as 0; ``refym`` is null where the order is unknown.

    Copies are counted while they are removed, and the groups of the summary are
    added up before their reason is known, so no row is looked at twice.
    """
    check_period(open_from, as_of)
    price = F.coalesce("price", F.lit(0).cast("decimal(12,2)"))
    counted = items.groupBy("order_id", *ITEM_COLUMNS).agg(F.count("*").alias("copies"))
    known = distinct_rows(orders.select("order_id", "order_status", "order_purchase_timestamp"))
    lines = counted.join(known, "order_id", "left")
    bought, status = F.col("order_purchase_timestamp"), F.col("order_status")
    reason = (
        F.when(bought.isNull(), "unknown_order")
        .when(bought >= ntz(as_of + dt.timedelta(days=1)), "after_as_of")
        .when((bought >= ntz(open_from)) | (status == "delivered"), "reported")
        .when(F.translate(F.trim(status), "DELIVR", "delivr") == "delivered", "misspelt_status")
        .otherwise("not_delivered")
    )
    rows = F.array(F.struct(reason.alias("reason"), F.lit(1).cast("long").alias("n")), F.struct(F.lit("repeated").alias("reason"), (F.col("copies") - 1).alias("n")))
    lines = lines.select(month_key(bought).alias("refym"), "seller_id", "product_id", "order_status", price.alias("price"), F.inline(rows)).where("n > 0")
    lines = lines.join(products.select("product_id", "product_category_name"), "product_id", "left")
    # Seller places and English labels follow from the seller and the category, so these are the summary's groups.
    groups = lines.groupBy("refym", "reason", *(F.when(F.col("reason") == "reported", F.col(c)).alias(c) for c in ("seller_id", "order_status", "product_category_name")))
    groups = groups.agg(F.sum("n").alias("n"), F.sum(F.col("price") * F.col("n")).alias("amount"))
    final = F.when((F.col("reason") == "reported") & (F.col("amount") <= 0), "not_summarised").otherwise(F.col("reason"))
    return groups.groupBy("refym", final.alias("reason")).agg(F.sum("n").alias("items"), F.sum("amount").cast("decimal(22,2)").alias("amount"))
