"""Tables that daily jobs add to, run by run.

A run writes its rows to a new folder and then lists that folder in the
table's record. Only listed folders are read. So a run counts as a whole or
not at all: what a stopped run left behind is never seen, and a restart writes
anew. The record also tells which runs a table holds.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellerlens.sources.upsert import read_table

_RECORD = "as_of date, part string, folder string, listed timestamp"


def new_folder(path: str, as_of: dt.date) -> str:
    """A folder that no other run writes to."""
    return f"{path}/{as_of}-{uuid.uuid4().hex[:12]}"


def list_parts(spark: SparkSession, path: str, as_of: dt.date, parts: dict[str, str | None]) -> None:
    """Make the parts of a finished run count, all at once; None drops a part that has no rows left."""
    rows = spark.createDataFrame([(as_of, part, folder) for part, folder in parts.items()], "as_of date, part string, folder string")
    rows.withColumn("listed", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/record")


def listed_parts(spark: SparkSession, path: str) -> list:
    """(as_of, part, folder) of every part, as its latest run left it. One row for each part: a short list."""
    record = read_table(spark, f"{path}/record", _RECORD)
    if record is None:
        return []
    latest = Window.partitionBy("part").orderBy(F.desc("as_of"), F.desc("listed"), "folder")
    return record.withColumn("rank", F.row_number().over(latest)).where("rank = 1").select("as_of", "part", "folder").collect()


def read_parts(spark: SparkSession, folders: list[str | None], schema) -> DataFrame:
    """The rows of these folders."""
    filled = [f for f in folders if f is not None]
    return spark.read.schema(schema).parquet(*filled) if filled else spark.createDataFrame([], schema)
