"""A Spark session tuned for these jobs. The settings affect performance only, never results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
_STARTUP_SETTINGS = {
    # Boosting sends thousands of tiny broadcasts, and each one allocates a whole block.
    "spark.broadcast.blockSize": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster configuration or ``spark-submit`` can override.
_SQL_DEFAULTS = {
    # A reading takes under three bytes in Parquet, so a default 128 MB split would assign
    # more than 50 million rows to one task and overflow its partial aggregate.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # A split holds thousands of yearly series; above the default of 128 groups, Spark falls
    # back to sort-based aggregation to collect their values.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    "spark.sql.session.timeZone": "UTC",
    # With one partition per year, listing on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tilth")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
