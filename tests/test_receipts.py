"""Tests that no landed data is silently dropped: completeness reports, blocked codes, and unrouted or late payloads."""

import json
from collections import defaultdict
from dataclasses import replace

import pytest
from muster.plans.previews import blocked_codes
from muster.plans.resumable import ResumableSync
from muster.schemas import ENTITIES, FEEDS
from muster.settings import SyncSettings
from muster.sources.tables import read_table, table_path
from tests import made_up, one_by_one
from tests.compare import assert_rows_equal
from tests.made_up import manifest, payload

LANDING_TABLES = {
    "api_manifest": [
        manifest(1),
        manifest(2),
        manifest(3) | {"body": '{"clients": null, "Points": "x"}'},
        manifest(4) | {"body": manifest(4)["body"] + "}"},
    ],
    "api_payloads": [
        *[payload(1, 1, "clients", "[{}, 7]")] * 2,
        payload(2, 1, "points", "[{}]"),
        payload(3, 1, "points", "[{"),
        payload(4, 1, "points", None),
        payload(5, 1, "routes", None),
        payload(6, 2, "clients", "[]"),
        payload(7, 2, "points", "[]"),
        payload(8, 2, "points", "{}"),
        payload(9, 5, "atms", "[{}]"),
    ],
}
EXPECTED_COMPLETENESS = [
    (1, "clients", "complete", 1, 0, 0, 2, 1),
    (1, "points", "partial", 3, 1, 1, 1, 1),
    (1, "atms", "not_landed", 0, 0, 0, 0, 1),
    (2, "clients", "empty", 1, 0, 0, 0, 0),
    (2, "points", "unusable", 2, 0, 1, 0, 0),
    (2, "atms", "not_landed", 0, 0, 0, 0, 0),
    (3, "clients", "not_landed", 0, 0, 0, 0, 0),
    (3, "points", "not_listed", 0, 0, 0, 0, 0),
    (3, "atms", "not_listed", 0, 0, 0, 0, 0),
    *((4, entity, "no_manifest", 0, 0, 0, 0, 0) for entity in ENTITIES),
    *((5, entity, "no_manifest", 0, 0, 0, 0, 1) for entity in ENTITIES),
]
EXPECTED_UNUSED_REASONS = {
    3: "malformed",
    4: "failed",
    5: "unrouted",
    8: "not_array",
    9: "unrouted",
}


def collect_reasons(unused_df):
    return dict(unused_df.select("payload_id", "reason").collect())


def test_blocked_codes(spark, data_dir, sample_dir):
    batch_size = 1000 if data_dir == sample_dir else 4
    batches = one_by_one.ReferenceSync(data_dir, batch_size=batch_size).batches
    feeds = one_by_one.ingest(data_dir)
    records_by_code = defaultdict(list)
    for batch in batches:
        feed_key = batch["cycle_no"], batch["entity"]
        cause_batch = next(
            (
                b
                for b in batches
                if (b["cycle_no"], b["entity"]) == feed_key and b["reason"]
            ),
            batch,
        )
        for record in feeds[feed_key][batch["ord"] :][:batch_size]:
            if (code := record[FEEDS[feed_key[1]].code]) is not None:
                records_by_code[feed_key[1], one_by_one.fold(code[:50])].append(
                    cause_batch | record | {"outcome": batch["outcome"]}
                )

    expected = []
    for (_, code_key), records in records_by_code.items():
        committed_indices = [
            i for i, record in enumerate(records) if record["outcome"] == "committed"
        ]
        if missed_cycles := {
            record["cycle_no"]
            for record in records[max(committed_indices, default=-1) + 1 :]
        }:
            history = {
                "last_committed_cycle_no": (
                    records[committed_indices[-1]]["cycle_no"]
                    if committed_indices
                    else None
                )
            }
            expected.append(
                records[-1]
                | history
                | {"code_key": code_key, "missed_cycles": len(missed_cycles)}
            )
    assert_rows_equal(blocked_codes(spark, data_dir, batch_size=batch_size), expected)


class ResumableSyncHarness:
    """Test harness that lands single-record payloads between runs of a resumable sync."""

    def __init__(self, spark, base_dir):
        tables = {"api_manifest": [manifest(cycle_no) for cycle_no in (1, 2, 3)]}
        self.settings = SyncSettings(
            made_up.write_tables(base_dir / "data", tables), str(base_dir / "out")
        )
        self.stored = ResumableSync(spark, self.settings)
        self._spark = spark
        self._payloads = []

    def land(self, *records, entities=ENTITIES):
        for cycle_no, entity, code in records:
            body = json.dumps([{FEEDS[entity].code: code}])
            self._payloads.append(payload(len(self._payloads), cycle_no, entity, body))
        made_up.write_parquet_file(
            table_path(self.settings.data_dir, "api_payloads"),
            "api_payloads",
            self._payloads,
        )
        return ResumableSync(
            self._spark, replace(self.settings, entities=entities)
        ).catch_up()

    def serials(self):
        return sorted(
            self.stored.masters()["site_master"].select("serial", "site_key").collect()
        )


@pytest.fixture
def deliveries(spark, tmp_path):
    return ResumableSyncHarness(spark, tmp_path)


def test_unrouted_cycle_does_not_block_others_and_is_applied_once_routed(deliveries):
    assert deliveries.land((1, "points", "7-A"), (99, "points", "7-Z")) == [1, 99]
    assert deliveries.land((2, "points", "7-B")) == [2]
    assert deliveries.serials() == [("70001", "7-A"), ("70002", "7-B")]
    assert sorted(deliveries.stored.ledger().collect()) == [
        (1, 1, 0, 1, 0, 1),
        (2, 1, 0, 1, 0, 2),
        (99, 0, 0, 0, 0, 2),
    ]

    manifest_path = table_path(deliveries.settings.data_dir, "api_manifest")
    made_up.write_parquet_file(manifest_path, "api_manifest", map(manifest, (1, 2, 99)))
    assert deliveries.land() == [99]
    assert deliveries.serials()[2:] == [("70003", "7-Z")]


def test_newly_added_entity_is_backfilled(deliveries):
    assert deliveries.land(
        (1, "clients", "no number"), (1, "points", None), entities=("clients",)
    ) == [1]
    assert deliveries.serials() == []
    assert (deliveries.land(), deliveries.land()) == ([1], [])
    assert deliveries.stored.ledger().collect() == [(1, 2, 1, 1, 1, 1)]


def test_late_payloads_are_reported_with_reason_and_not_applied(deliveries):
    assert deliveries.land((2, "atms", "7-A")) == [2]
    assert deliveries.land(
        (2, "atms", "7-B"), (2, "points", "7-C"), (1, "atms", "7-D")
    ) == [1, 2]
    assert deliveries.serials() == [("70001", "7-A")]
    unused_df = deliveries.stored.report("unused_payloads")
    assert collect_reasons(unused_df) == {
        1: "late_chunk",
        2: "out_of_order",
        3: "out_of_order",
    }
    assert deliveries.land() == []
