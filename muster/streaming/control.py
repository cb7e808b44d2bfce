"""Helpers for starting streaming queries and writing their output exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from muster.sources.snapshots import SnapshotStore
from muster.sources.tables import write_table

# Compact a table after this many micro-batches have written only incremental changes.
CHANGES_PER_REWRITE = 16


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table. Each micro-batch appends its changes, and ``merge`` reduces them to one row per key."""

    spark: SparkSession
    out: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        return self.merge(self._snapshots().read_since("whole", "changes", self.schema))

    def sink(
        self, compute_changes: Callable[[DataFrame], DataFrame]
    ) -> Callable[[DataFrame, int], None]:
        """Return a ``foreachBatch`` function that appends changes and compacts periodically to keep reads cheap."""
        snapshots = self._snapshots()

        def write_batch(batch: DataFrame, folder: str) -> None:
            if snapshots.count_since("whole") < CHANGES_PER_REWRITE:
                write_table(compute_changes(batch), folder, "changes")
            else:
                stored_df = snapshots.read_since("whole", "changes", self.schema)
                write_table(
                    self.merge(compute_changes(batch).unionByName(stored_df)),
                    folder,
                    "whole",
                )

        return make_snapshot_writer(snapshots, write_batch)

    def _snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.out}/snapshots", replaced=["whole"])


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    out: str,
    interval_seconds: int | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``out``.

    The query triggers at the given interval. Without one, it processes all available data and stops. The number of
    state stores is fixed on the first start: one per shuffle partition if configured, otherwise one per core.
    """
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{out}/progress").trigger(**trigger)
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        return writer.start()
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.unset(conf_key)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late the duplicates arrive.

    There is no watermark, so the state store retains every key; RocksDB keeps them off-heap. Streaming
    deduplication has no map-side step and would send all rows of a hot key to one task. To avoid this skew,
    each input partition is deduplicated first, at the cost of storing each key twice.
    """
    pre_deduped_df = stream.withColumn("_split", F.spark_partition_id()).dropDuplicates(
        [key, "_split"]
    )
    return pre_deduped_df.drop("_split").dropDuplicates([key])


def make_snapshot_writer(
    snapshots: SnapshotStore, write_batch: Callable[[DataFrame, str], object]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` function that writes one snapshot per micro-batch with ``write_batch``.

    Spark replays the last micro-batch after a crash. The write is skipped if its snapshot was already committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if snapshots.covers(batch_id):
            # The rows must still be consumed, or upstream stateful operators would not commit their state.
            batch.write.format("noop").mode("append").save()
            return
        with snapshots.commit(batch_id) as folder:
            write_batch(batch, folder)

    return process_batch


def materialize_batch(batch: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Write a stateful micro-batch to Parquet and read it back through the application's own session.

    The result can be reused without accessing the state store again. It also benefits from adaptive query
    execution, which Spark disables in the session of a stateful stream.
    """
    batch.write.parquet(f"{folder}/batch")
    return spark.read.schema(batch.schema).parquet(f"{folder}/batch")
