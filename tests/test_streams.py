"""Tests that the monitoring streams match their batch results regardless of arrival order and restarts."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from muster.plans.sql import load_statement
from muster.sources import snapshots
from muster.sources.tables import read_table, read_table_stream, table_path
from muster.streaming import control, intake, logs, points
from tests import by_hand, made_up, one_by_one
from tests.compare import assert_rows_equal, load, run_sql
from tests.result_columns import assert_columns


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that lands a table in three shuffled batches, restarting the stream for each.

    With ``crash``, the second run also fails right after committing its output, before Spark checkpoints the batch.
    """
    original_create_marker = snapshots.create_marker

    def commit_then_fail(*args):
        original_create_marker(*args)
        raise OSError("lost after the commit")

    def run(table, start_query, crash=True, rows=None):
        rows = list(rows or load(awkward_dir, table))
        landing_dir = Path(table_path(tmp_path, table))
        random.Random(0).shuffle(rows)
        landing_dir.mkdir()
        for batch_no in range(3):
            made_up.write_parquet_file(
                landing_dir / f"{batch_no}.parquet", table, rows[batch_no::3]
            )
            if crash and batch_no == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost after"
                ):
                    patch.setattr(snapshots, "create_marker", commit_then_fail)
                    start_query(
                        read_table_stream(spark, tmp_path, table)
                    ).awaitTermination()
            start_query(read_table_stream(spark, tmp_path, table)).awaitTermination()

    return run


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_masked_lines(spark, awkward_dir, replay, out):
    replay("sync_logs", lambda stream: logs.start_log_masking(stream, out), crash=False)
    assert_columns(logs.read_masked_lines(spark, out), "stream_mask_logs")
    assert_rows_equal(
        logs.read_masked_lines(spark, out),
        run_sql(awkward_dir, load_statement("mask_logs")),
    )


def test_error_windows(spark, awkward_dir, replay, out):
    replay("sync_logs", lambda stream: logs.start_error_windows(stream, out))
    assert_rows_equal(
        logs.read_error_windows(spark, out),
        run_sql(awkward_dir, load_statement("error_windows", logs.__package__)),
    )


def test_latest_points(spark, awkward_dir, replay, out):
    lookups = [
        read_table(spark, awkward_dir, table) for table in ("branches", "cities")
    ]
    replay(
        "point_feed", lambda stream: points.start_latest_points(stream, *lookups, out)
    )
    expected = run_sql(awkward_dir, load_statement("latest_points", points.__package__))
    assert_rows_equal(points.read_latest_points(spark, out), expected)


def test_payload_intake(spark, awkward_dir, replay, out):
    replay(
        "api_payloads",
        lambda stream: intake.start_payload_intake(stream, awkward_dir, out),
    )
    assert_columns(intake.read_intake_counts(spark, out), "stream_payload_intake")
    expected_counts, expected_reasons = one_by_one.compute_intake_counts(awkward_dir)
    assert_rows_equal(intake.read_intake_counts(spark, out), expected_counts)
    assert (
        Counter(row.reason for row in intake.read_quarantine(spark, out).collect())
        == expected_reasons
    )


def test_one_late_record_writes_one_window(spark, tmp_path, replay, out):
    late_row, *on_time_rows = by_hand.TABLES["sync_logs"]
    replay(
        "sync_logs",
        lambda stream: logs.start_error_windows(stream, out),
        crash=False,
        rows=on_time_rows,
    )
    made_up.write_parquet_file(
        Path(table_path(tmp_path, "sync_logs"), "late.parquet"), "sync_logs", [late_row]
    )
    logs.start_error_windows(
        read_table_stream(spark, tmp_path, "sync_logs"), out
    ).awaitTermination()

    assert (
        len(
            load(
                snapshots.SnapshotStore(spark, f"{out}/snapshots").latest().folder,
                "changes",
            )
        )
        == 1
    )
    assert (
        sorted(logs.read_error_windows(spark, out).collect())
        == by_hand.EXPECTED_ERROR_WINDOWS
    )
    assert_columns(logs.read_error_windows(spark, out), "stream_log_error_windows")


def test_changes_are_applied_once_across_compaction(
    spark, tmp_path, replay, out, monkeypatch
):
    monkeypatch.setattr(control, "CHANGES_PER_REWRITE", 1)
    data_dir = made_up.write_tables(tmp_path / "data", by_hand.TABLES)
    lookups = [read_table(spark, data_dir, table) for table in ("branches", "cities")]
    feed_rows = by_hand.TABLES["point_feed"]
    replay(
        "point_feed",
        lambda stream: points.start_latest_points(stream, *lookups, out),
        rows=feed_rows,
    )

    assert (
        snapshots.SnapshotStore(spark, f"{out}/snapshots").latest("whole").number == 1
    )
    assert sorted(points.read_latest_points(spark, out).collect()) == sorted(
        by_hand.EXPECTED_LATEST_POINTS
    )
    assert_columns(points.read_latest_points(spark, out), "stream_latest_points")
