"""Spark session configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins rely on AQE to handle hot keys, which needs accurate sizes for skewed blocks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # Use a shuffled hash join when every lookup partition is small, to avoid sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates several hundred classes, and the next load needs the same ones.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Data can arrive arbitrarily late, so streaming state is never evicted and belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session configured with `SPARK_CONFIG` and any `overrides`.

    The master, the number of shuffle partitions and `spark.checkpoint.dir` are cluster-specific
    and should be set through `spark-submit`.
    """
    config = {**SPARK_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("tillhouse").config(map=config).getOrCreate()
