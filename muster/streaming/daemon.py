"""Continuous sync that applies each cycle of API responses to both master tables exactly once, as it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.plans.resumable import ResumableSync
from muster.settings import SyncSettings
from muster.sources.tables import add_copy_number, read_table_stream
from muster.streaming.control import start


def start_sync_daemon(
    spark: SparkSession,
    settings: SyncSettings,
    payloads_df: DataFrame | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Start syncing from the landing table, or from ``payloads_df`` if given. With ``drain``, stop once caught up.

    Catalogs should arrive complete, in order and after their manifest row, as ``land_responses`` delivers them;
    anything else is reported as unused. The stream is stateless: payloads that already have a receipt are skipped,
    which covers both micro-batch replays and duplicate deliveries. Read the results with ``ResumableSync``.
    """
    if payloads_df is None:
        payloads_df = add_copy_number(
            read_table_stream(spark, settings.data_dir, "api_payloads")
        )
    sync = ResumableSync(spark, settings)
    writer = payloads_df.writeStream.foreachBatch(lambda batch, _: sync.catch_up(batch))
    return start(
        spark, writer, settings.out_dir, None if drain else settings.interval_seconds
    )
