"""Tests for stopping and restarting the sync in batch and daemon modes."""

from pathlib import Path

import pytest

from muster.plans.resumable import ResumableSync, sync_resume
from muster.settings import CommitPolicy, SyncSettings
from muster.sources.tables import read_table_stream, table_path
from muster.streaming.daemon import start_sync_daemon
from tests import made_up
from tests.compare import assert_rows_equal, load
from tests.one_by_one import ReferenceSync


def test_resumed_sync_ledger_matches_reference(spark, sample_dir):
    assert_rows_equal(sync_resume(spark, sample_dir), ReferenceSync(sample_dir).ledger)


def test_empty_input_produces_empty_ledger(spark, empty_dir):
    assert_rows_equal(sync_resume(spark, empty_dir), [])


def test_daemon_applies_each_cycle_once_across_restarts(spark, awkward_dir, tmp_path):
    settings = SyncSettings(
        awkward_dir, str(tmp_path / "out"), policy=CommitPolicy(batch_size=4)
    )
    payloads = load(awkward_dir, "api_payloads")
    for batch_no, cycles in enumerate([{1}, {1}, {1, 2, 3, 4}]):
        batch_dir = Path(table_path(tmp_path, "api_payloads"), f"delivery-{batch_no}")
        batch_dir.mkdir(parents=True)
        made_up.write_parquet_file(
            batch_dir / "0.parquet",
            "api_payloads",
            [p for p in payloads if p["cycle_no"] in cycles],
        )
        start_sync_daemon(
            spark,
            settings,
            read_table_stream(spark, tmp_path, "api_payloads"),
            drain=True,
        ).awaitTermination()

    expected = ReferenceSync(awkward_dir, batch_size=4)
    actual = ResumableSync(spark, settings)
    assert_rows_equal(actual.ledger(), expected.ledger)
    assert_rows_equal(actual.masters()["site_master"], expected.sites.rows)
    assert_rows_equal(actual.masters()["client_master"], expected.clients.values())
