"""Streaming validation of API responses as they land, without waiting for a complete cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.functions.columns import named_exprs
from muster.operators.payloads import (
    UNROUTED,
    UNUSABLE_STATES,
    explode_elements,
    inspect_bodies,
    route_feeds,
)
from muster.operators.validation import flag_rejects
from muster.sources.snapshots import SnapshotStore
from muster.sources.storage import scratch_folder
from muster.sources.tables import read_table, write_table
from muster.streaming.control import (
    materialize_batch,
    make_snapshot_writer,
    deduplicate_stream,
    start,
)

_COUNTS_SCHEMA = """
    cycle_no bigint, entity string, payloads bigint, unusable bigint, records bigint, rejects bigint,
    last_fetched_at timestamp_ntz"""
_QUARANTINE_SCHEMA = "cycle_no bigint, entity string, payload_id bigint, position int, reason string, raw string"


def start_payload_intake(
    payloads_df: DataFrame, data_dir: str, out: str, interval_seconds: int | None = None
) -> StreamingQuery:
    """Quarantine unusable payloads and rejected records, and maintain running counts per cycle and entity.

    Each payload is counted once, even if it arrives late or repeatedly. The manifest and the site master are
    reloaded from ``data_dir`` for each micro-batch.
    """
    spark = payloads_df.sparkSession

    def write_batch(batch: DataFrame, folder: str) -> None:
        with scratch_folder(spark) as scratch_dir:
            inspected_df = materialize_batch(inspect_bodies(batch), spark, scratch_dir)
            routed_df = route_feeds(
                inspected_df,
                read_table(spark, data_dir, "api_manifest"),
                keep_unrouted=True,
            )
            invalid_df = _build_quarantine_rows(
                routed_df, read_table(spark, data_dir, "site_master")
            )
            quarantine_df = write_table(invalid_df, folder, "quarantine")
            write_table(
                _accumulate_counts(
                    read_intake_counts(spark, out), routed_df, quarantine_df
                ),
                folder,
                "counts",
            )

    writer = deduplicate_stream(payloads_df, "payload_id").writeStream
    return start(
        spark,
        writer.foreachBatch(make_snapshot_writer(_snapshots(spark, out), write_batch)),
        out,
        interval_seconds,
    )


def read_intake_counts(spark: SparkSession, out: str) -> DataFrame:
    return _snapshots(spark, out).read_latest("counts", _COUNTS_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Read all quarantined rows. Payload-level rows have a null ``position`` and the payload state as ``reason``."""
    return _snapshots(spark, out).read_all("quarantine", _QUARANTINE_SCHEMA)


def _build_quarantine_rows(routed_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    key_cols = ("cycle_no", "entity", "payload_id")
    usable_df = routed_df.filter(f"state = 'ok' AND entity != '{UNROUTED}'").select(
        *key_cols, "records", "body"
    )
    # A record's ordinal in its catalog is unknown until the whole cycle has landed, and no check here depends on it.
    elements_df = explode_elements(usable_df).selectExpr("*", "position AS ord")
    rejects_df = flag_rejects(elements_df, sites_df).filter("reason IS NOT NULL")
    unusable_df = routed_df.filter(f"state IN {UNUSABLE_STATES}").select(
        *key_cols, *named_exprs(reason="state", raw="body")
    )
    return rejects_df.select(*key_cols, "position", "reason", "raw").unionByName(
        unusable_df, allowMissingColumns=True
    )


def _accumulate_counts(
    counts_df: DataFrame, routed_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    landed_df = routed_df.select(
        "cycle_no",
        "entity",
        "records",
        *named_exprs(payloads="1", last_fetched_at="fetched_at"),
    )
    quarantine_flags_df = quarantine_df.select(
        "cycle_no",
        "entity",
        *named_exprs(
            unusable="int(position IS NULL)", rejects="int(position IS NOT NULL)"
        ),
    )
    sum_exprs = {
        name: f"zeroifnull(sum({name}))"
        for name in ("payloads", "unusable", "records", "rejects")
    }
    return (
        counts_df.unionByName(landed_df, allowMissingColumns=True)
        .unionByName(quarantine_flags_df, allowMissingColumns=True)
        .groupBy("cycle_no", "entity")
        .agg(*named_exprs(**sum_exprs, last_fetched_at="max(last_fetched_at)"))
    )


def _snapshots(spark: SparkSession, out: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{out}/snapshots", replaced=["counts"])
