"""Repairs misspelt statuses, zip prefixes and state codes of the raw tables.

Reports match these values exactly, so ``Delivered`` or a zip without its
leading zero silently drops out of them. Spaces at the ends and upper or lower
case are put right, and short zips get their zeros back. Anything else is
beyond repair: it stays as it is and is listed with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.functions.labels import VALID_STATE_CODES
from sellerlens.sources.sinks import write_parquet

STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]
FIELDS = {
    "market_orders": {"order_status": "status"},
    "customers": {"customer_zip_code_prefix": "zip", "customer_state": "state"},
    "sellers": {"seller_zip_code_prefix": "zip", "seller_state": "state"},
    "geolocation": {"geolocation_zip_code_prefix": "zip", "geolocation_state": "state"},
}
REASONS = {
    "status": "not the name of a status",
    "zip": "not a number of one to five digits",
    "state": "not the code of a state",
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def proper_value(column: str, kind: str) -> Column:
    """The proper spelling of a value; null if it is null or beyond repair."""
    bare = F.trim(F.col(column))
    if kind == "zip":
        return F.when(bare.rlike(r"\A[0-9]{1,5}\z"), F.lpad(bare, 5, "0"))
    # Letters other than A-Z never turn into one of these by a change of case.
    cased = F.translate(bare, _UPPER, _LOWER) if kind == "status" else F.translate(bare, _LOWER, _UPPER)
    return F.when(cased.isin(*(STATUSES if kind == "status" else VALID_STATE_CODES)), cased)


def repaired(table: DataFrame, name: str) -> DataFrame:
    """All rows of raw table ``name`` with repaired values; everything else stays."""
    return table.withColumns({c: F.coalesce(proper_value(c, kind), F.col(c)) for c, kind in FIELDS[name].items()})


def findings(table: DataFrame, name: str) -> DataFrame:
    """Each value of raw table ``name`` that isn't proper, with its repair, if any, and its number of rows."""
    cells = F.array(
        *(
            F.struct(F.lit(c).alias("field"), F.col(c).alias("given"), proper_value(c, kind).alias("repaired"), F.lit(REASONS[kind]).alias("reason"))
            for c, kind in FIELDS[name].items()
        )
    )
    wrong = table.select(F.inline(cells)).where("given IS NOT NULL AND NOT given <=> repaired")
    return wrong.groupBy("field", "given", "repaired", "reason").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), "*")


def repair_feed(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """The repair job: writes all tables repaired, and ``beyond_repair``, under ``out``.

    Returns every value changed or beyond repair. Repairing the repaired
    tables changes nothing.
    """
    for name, table in tables.items():
        write_parquet(repaired(table, name), f"{out}/{name}.parquet")
    found = reduce(DataFrame.unionByName, [findings(table, name) for name, table in tables.items()])
    write_parquet(found.where("repaired IS NULL").drop("repaired"), f"{out}/beyond_repair")
    return found.drop("reason")
