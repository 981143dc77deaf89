"""Sinks: Parquet datasets, CSV exports and the shared work folder.

Datasets are written with an explicit save mode. A full refresh overwrites the
dataset (a rerun replaces rather than appends, and a restarted run converges to
the same files); an incremental refresh overwrites only the partitions it
rebuilt (dynamic partition overwrite).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint directory). Only a local-mode session without one gets a fresh
    private folder, which is then registered as its checkpoint directory; a
    cluster session without a shared folder is an error, since a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="sellerlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the calling job has made itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


# Most of a row is random identifiers: zstd halves them, Spark's default codec leaves them as they are.
PARQUET_CODEC = "zstd"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic: bool = False,
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps
    the others; otherwise ``overwrite`` replaces the whole dataset. A
    partitioned write is rebalanced on the partition columns first, so each
    output partition gets a few files of adaptive-execution target size
    (a large month is split across tasks, small ones are merged) instead of
    one small file per task and partition. ``rebalance=False`` spares large
    rows that were just joined this further way over the network, at the price
    of one file per task and partition.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", PARQUET_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: computed once, and of known size, so that joins can tell a small table."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_PER_CSV_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export ``df`` as UTF-8 CSV part files with a header row.

    Empty text is quoted and null is written as nothing, so the two stay
    apart on the way back. Leading and trailing spaces are kept (the writer
    would trim them by default, and a padded city spelling is a different
    spelling). Timestamps are written without a zone. Text may hold line
    breaks, so a reader cannot split a file; part files are kept small instead.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


# Stands in for a quoted empty text while parsing, so that it stays apart
# from an unquoted empty field, which is null.
_EMPTY_TEXT = "\u0001"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV table with a header row, all columns as text.

    Quoted text may hold line breaks. An unquoted empty field is null; a quoted one is empty text.
    """
    df = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT)
        .csv(path)
    )
    # Spark keeps a UTF-8 byte-order mark in the first header name.
    df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    return df.replace(_EMPTY_TEXT, "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back under a declared schema; malformed rows fail the read.

    An unquoted empty field is null; a quoted empty field is empty text.
    """
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("lineSep", "\n")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_TEXT)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return df.withColumns(
        {
            f.name: F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name))
            for f in schema.fields
            if isinstance(f.dataType, T.StringType)
        }
    )
