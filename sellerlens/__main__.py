"""Command line: run a job for one day.

    python -m sellerlens daily \\
        --input /data/raw --output /data/reports/2018-09-03 --as-of 2018-09-03

``daily`` writes every reporting dataset; ``sales`` writes the product
dimension, sales fact and seller sales summary. The row count of each written
dataset is printed when the job ends.

Two jobs add to what earlier runs have written to the same ``--output``:
``sales-update`` takes a folder with the raw rows that have arrived since the
last run, and ``notify`` announces the delivery alerts that changed since the
day before. Both can be started again after a stop.
"""

from __future__ import annotations

import argparse
import datetime as dt

from sellerlens import session
from sellerlens.plans import notifications, refresh, sales_job
from sellerlens.plans.incremental import SALES_TABLES
from sellerlens.sources.tables import RawTables, find_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sellerlens")
    parser.add_argument("job", choices=["daily", "sales", "sales-update", "notify"])
    parser.add_argument("--input", required=True, help="folder with one file or folder per raw table")
    parser.add_argument("--output", required=True, help="folder the datasets are written to")
    parser.add_argument("--as-of", required=True, type=dt.date.fromisoformat)
    parser.add_argument("--open-from", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    spark = session.builder(f"sellerlens-{args.job}").getOrCreate()
    tables = RawTables(spark, args.input, args.format)
    if args.job == "sales-update":
        arrived = {name: tables.read(name) for name in find_tables(spark, args.input) if name in SALES_TABLES}
        sales_job.update_sales(spark, args.output, arrived, args.as_of)
        print(sales_job.sales_state(spark, args.output).first())
        return
    if args.job == "notify":
        sent = notifications.notify_sellers(spark, tables.market_orders, tables.order_items, args.as_of, args.output)
        print(f"notifications\t{sent.count()}")
        return
    job = refresh.daily_refresh if args.job == "daily" else refresh.sales_refresh
    report = job(spark, tables, args.output, args.as_of, args.open_from)
    for row in report.collect():
        print(f"{row.dataset}\t{row.rows}")


if __name__ == "__main__":
    main()
