"""Keyed upserts into partitioned Parquet tables.

A batch replaces, key by key, the rows it carries: every existing row whose
key occurs in the batch is dropped, wherever it is stored, and the batch's rows
are added. Only partitions that hold such rows or get new ones are rewritten,
so a batch of recent orders rewrites recent months, and a batch that changes
nothing writes nothing. Replaying a batch yields the same table.

A merge survives being stopped. The new content of the partitions is written
beside the table first, then noted as pending, and only then put in place. The
next merge into the table first finishes a pending one.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sellerlens.sources.sinks import remove_own_dir, write_parquet

# Folders that begin with an underscore are invisible to readers of the table.
_PENDING = "_pending_merge"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet.

    Pass the schema to keep partition values typed as written (a ``yyyyMM``
    month key stays text rather than being inferred as a number).
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _same(left: str, right: str, columns: list[str]) -> Column:
    match = F.lit(True)
    for c in columns:
        match = match & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return match


def _is_any(column: str, values: list) -> Column:
    """Whether a partition value is one of ``values``, null included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(column).isNull() & F.lit(None in values))


def _partition_folder(column: str, value) -> str:
    """The folder name Spark gives to a partition."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    escaped = re.sub(r'[\x01-\x1f"#%\'*/:=?\\\x7f{\[\]^]', lambda m: f"%{ord(m[0]):02X}", str(value))
    return f"{column}={escaped}"


_NOTE = "merge string, partition_col string, emptied array<string>"


def _note(spark: SparkSession, path: str, *merge) -> None:
    noted = spark.createDataFrame([merge or (None, None, None)], _NOTE)
    noted.coalesce(1).write.mode("overwrite").parquet(f"{path}/{_PENDING}")


def finish_pending(spark: SparkSession, path: str) -> None:
    """Put the partitions of a stopped merge in place, if there is one."""
    noted = read_table(spark, f"{path}/{_PENDING}", _NOTE)
    row = noted.first() if noted is not None else None
    if row is None or row.merge is None:
        return
    rows = spark.read.parquet(f"{path}/{row.merge}/rows")
    write_parquet(rows, path, [row.partition_col], dynamic=True)
    # A dynamic overwrite passes over partitions that the merge has emptied.
    for folder in row.emptied:
        rows.drop(row.partition_col).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    _note(spark, path)


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: list[str],
    partition_col: str,
    drop_keys: DataFrame | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path`` by ``key``.

    ``batch`` must carry ``partition_col``. Rows of the table whose key is in
    ``batch`` or in ``drop_keys`` are removed before the batch's rows are
    added, also where the key now belongs to another partition. Null keys
    match each other. Identical copies within the batch count once.

    The values of the touched partitions are listed on the driver -- at most
    one per partition of the table, a short list by design. To find them, the
    key columns of the table are scanned; other columns are read from the
    touched partitions only.
    """
    finish_pending(spark, path)
    columns = [c for c in batch.columns if c != partition_col] + [partition_col]
    merge = f"_merge-{uuid.uuid4().hex[:12]}"
    batch.select(*columns).distinct().write.parquet(f"{path}/{merge}/batch")
    batch = spark.read.schema(batch.select(*columns).schema).parquet(f"{path}/{merge}/batch")
    gone = batch.select(*key)
    if drop_keys is not None:
        gone = gone.unionByName(drop_keys.select(*key))
    gone = gone.distinct().alias("g")
    existing = read_table(spark, path, batch.schema)
    homes = existing.alias("t").join(gone, _same("t", "g", key), "left_semi").select(partition_col)
    touched = homes.union(batch.select(partition_col)).distinct()
    values = [row[0] for row in touched.collect()]
    if not values:
        remove_own_dir(spark, f"{path}/{merge}")
        return
    current = existing.where(_is_any(partition_col, values)).alias("t")
    kept = current.join(gone, _same("t", "g", key), "left_anti")
    kept.unionByName(batch).write.parquet(f"{path}/{merge}/rows")
    filled = {row[0] for row in spark.read.parquet(f"{path}/{merge}/rows").select(partition_col).distinct().collect()}
    emptied = [_partition_folder(partition_col, v) for v in values if v not in filled]
    _note(spark, path, merge, partition_col, emptied)
    finish_pending(spark, path)
    remove_own_dir(spark, f"{path}/{merge}")
