"""Test incremental, idempotent landing of saved response files. All responses are synthetic."""

import json

import pytest

from muster.plans.landing import land_responses, read_landed
from muster.plans.resumable import ResumableSync
from muster.settings import SyncSettings
from muster.sources.storage import ManagedFolder
from muster.sources.tables import table_path
from muster.streaming.daemon import start_sync_daemon
from tests import made_up


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that saves the given files, lands all saved files in ``tmp_path`` and returns the report."""

    def save_and_land(files):
        for name, text in files.items():
            path = tmp_path / "saved + ñ" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
        return sorted(
            land_responses(spark, str(tmp_path / "saved + ñ"), str(tmp_path)).collect()
        )

    return save_and_land


def make_cycle_files(cycle_no, code):
    points = json.dumps([{"code": code}])
    return {
        f"{cycle_no}/manifest.json": made_up.manifest(cycle_no)["body"],
        f"{cycle_no}/points/1.json": points,
    }


def test_cycles_are_landed_and_applied_incrementally(spark, tmp_path, land):
    for table in ("client_master", "site_master", "branches", "cities"):
        made_up.write_parquet_file(table_path(tmp_path, table), table, [])
    settings = SyncSettings(str(tmp_path), str(tmp_path / "out"))
    sync = ResumableSync(spark, settings)
    assert land(make_cycle_files(1, "7-A")) == [] and sync.catch_up() == [1]
    assert land(make_cycle_files(2, "7-B")) == [] and sync.catch_up() == [2]
    assert land(make_cycle_files(3, "7-C")) == land({}) == []
    start_sync_daemon(spark, settings, drain=True).awaitTermination()
    sites = sync.masters()["site_master"].select("site_key", "serial").collect()
    assert sorted(sites) == [("7-A", "70001"), ("7-B", "70002"), ("7-C", "70003")]


def test_lands_raw_bodies_exactly_once_and_reports_skipped_files(spark, tmp_path, land):
    entry = {
        "kind": "payload",
        "response_id": 5,
        "cycle_no": 1,
        "url": "u",
        "saved_at": "2024-02-01T10:00:00",
    }
    journal = [json.dumps(entry | {"body": ' "é🏧"\r\n'})] * 2 + [
        "{",
        json.dumps(entry | {"kind": "note"}),
    ]
    files = {
        "1/points/1.json": "",
        "1/points/2.failed": "timed out",
        "journal/a.jsonl": "\n".join(journal),
    }
    ignored = [
        ("1/points/page-1.json", "not_a_response", 1),
        ("empty.txt", "not_a_response", 1),
    ]
    ignored += [("journal/a.jsonl", "not_a_response", 2)]
    assert land(files | {"1/points/page-1.json": "[]", "empty.txt": ""}) == ignored
    assert land({"1/points/1.json": "[1]", "1/points/0.json": "[0]"}) == [
        ("1/points/1.json", "differs", 1),
        *ignored,
    ]
    landed_rows = (
        read_landed(spark, str(tmp_path))
        .sort("response_id")
        .select("body", "landing_no")
        .collect()
    )
    assert landed_rows == [(' "é🏧"\r\n', 1), ("[0]", 2), ("", 1), (None, 1)]


def test_rerun_recovers_from_partial_landing_failure(
    spark, tmp_path, land, monkeypatch
):
    original_reveal = ManagedFolder.reveal

    def fail_on_payload_publish(folder):
        if "api_payloads" in folder.path:
            raise OSError("lost power")
        original_reveal(folder)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ManagedFolder, "reveal", fail_on_payload_publish)
        land(make_cycle_files(1, "7-A"))
    assert read_landed(spark, str(tmp_path)).select("kind").collect() == [("manifest",)]
    assert land({}) == []
    assert sorted(read_landed(spark, str(tmp_path)).select("kind").collect()) == [
        ("manifest",),
        ("payload",),
    ]
