"""Persons per seller over any period, from monthly summaries that can be merged.

Distinct counts do not add up: who buys in July and in August is one person
of the quarter. So each month stores a sketch of its persons (HyperLogLog) beside
its revenue, and longer periods merge the sketches without going back to the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.sources.sinks import write_parquet

# 2^13 registers: a standard error of about 1.1%.
LOG_REGISTERS = 13


def write_monthly_persons(fact: DataFrame, path: str) -> None:
    """Store one row per seller and month of the sales fact under ``path``, partitioned by month.

    Only the months that ``fact`` holds are replaced, so a daily run passes the open months alone.
    """
    monthly = fact.where("seller_id IS NOT NULL").groupBy("refym", "seller_id").agg(
        F.sum("price").alias("revenue"), F.hll_sketch_agg("customer_unique_id", LOG_REGISTERS).alias("persons")
    )
    write_parquet(monthly, path, partition_by=["refym"], dynamic=True)


def persons_by_period(spark: SparkSession, path: str) -> DataFrame:
    """(seller_id, period, revenue, approx_persons, unit_amt) for months, quarters, years and all time.

    Reads only what ``write_monthly_persons`` has stored. A period is written
    like 201807, 2018Q3, 2018 or all; a null seller stands for all sellers together.
    """
    stored = spark.read.schema("seller_id string, revenue decimal(22,2), persons binary, refym string").parquet(path)
    year = F.substring("refym", 1, 4)
    quarter = F.ceil(F.substring("refym", 5, 2).cast("int") / 3).cast("string")
    periods = F.array("refym", F.concat(year, F.lit("Q"), quarter), year, F.lit("all"))

    def merged(summaries: DataFrame, *keys: str) -> DataFrame:
        return summaries.groupBy(*keys).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.hll_union_agg("persons").alias("persons"))

    # The totals merge one sketch per month instead of one per seller and period.
    total = merged(stored, "refym").withColumn("seller_id", F.lit(None).cast("string"))
    each = stored.unionByName(total).withColumn("period", F.explode(periods))
    persons = F.hll_sketch_estimate("persons")
    return merged(each, "seller_id", "period").select(
        "seller_id", "period", "revenue", persons.alias("approx_persons"), F.try_divide(F.col("revenue").cast("double"), persons).alias("unit_amt")
    )
