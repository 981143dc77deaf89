"""Intermediate tables of multi-step jobs, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sellerlens.sources.sinks import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    This cuts the lineage: whatever runs next reads files that survive the
    loss of an executor. The shuffle files of the write are no longer needed
    then, so Spark is told to remove them at once.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
