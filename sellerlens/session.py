"""Session settings the jobs are designed for.

The jobs do not change the settings of a session they are handed. These are
the settings to build a session with when running them at scale: adaptive
execution re-plans joins and partition counts from measured sizes and splits
skewed join partitions (one seller may hold a large share of all items), and
streaming state lives in RocksDB so deduplication state can exceed memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    # Re-plan from runtime sizes: broadcast small sides, coalesce small partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Split a join partition that is far larger than the median (hot sellers, hot zips).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Sides measured below this are broadcast; above it, sort-merge joins.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Scan splits sized for executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state that can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def builder(app_name: str = "sellerlens", shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder carrying ``RECOMMENDED_CONF``.

    ``shuffle_partitions`` sets the initial shuffle width; adaptive execution
    coalesces it down per stage, so size it for the largest shuffle (input
    bytes of the biggest stage divided by about 256 MB).
    """
    b = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        b = b.config(key, value)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
