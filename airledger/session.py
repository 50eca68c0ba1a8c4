"""Recommended Spark settings for the jobs. They don't affect results, so any session can be used."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state never expires because late rows must be counted, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Landing files are often tiny, so the default 4 MB open cost creates far too many tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # The default launches one task per file in a batch just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording a Python call site for every expression makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName("airledger").config(map=SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
