"""A Spark session configured for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The daemon checkpoints every cycle; let Spark delete checkpoint files that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One cycle compiles more stages than the default codegen cache holds, and the next cycle reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because streaming queries keep state for every key they have seen.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` to use the value from ``spark-submit``."""
    builder = SparkSession.builder.appName("muster").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
