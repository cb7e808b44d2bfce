"""Test client matching and upserts against the row-by-row reference implementation."""

import random
from collections import defaultdict

import pytest
from muster.plans import clients as jobs
from muster.schemas import CLIENT_VALUE_COLUMNS
from tests import one_by_one
from tests.compare import assert_rows_equal, load

CASES = {
    "document beats id": ({1: 100, 2: 200}, [(2, 100)], [1]),
    "lowest holder wins until it moves on": (
        {1: 100, 2: 100},
        [(3, 100), (1, None), (3, 100)],
        [1, 1, 2],
    ),
    "non-numeric code never matches": ({1: 100}, [(None, 100), (None, 100)], [2, 3]),
    "match on a client just inserted": ({}, [(5, 100), (6, 100)], [5, 5]),
    "match on a client just generated": (
        {},
        [(None, 100), (None, 100), (6, 100), (0, 100)],
        [7, 8, 7, 7],
    ),
    "document released mid-feed": ({1: 100}, [(1, 200), (2, 100)], [1, 2]),
    "document released too late": ({1: 100}, [(2, 100), (1, 200)], [1, 1]),
    "codes below one name stored clients only": (
        {-4: 1},
        [(-4, 2), (0, 3), (0, 4)],
        [-4, 1, 2],
    ),
}


def make_collision_case(seed, ids, records):
    rng = random.Random(seed)

    def random_key():
        return None if rng.random() < 0.08 else rng.randrange(-1, ids)

    documents = {
        client_id: random_key() for client_id in rng.sample(range(-1, ids), ids // 2)
    }
    return documents, [(random_key(), random_key()) for _ in range(records)]


def make_small_collision_groups():
    """Combine hundreds of small collision cases into one feed, each with its own ID and document range."""

    def offset_key(key, case):
        return key if key is None else key + 10 * case

    documents, feed = {}, []
    for case in range(1, 300):
        stored, records = make_collision_case(case, ids=5, records=12)
        documents |= {
            offset_key(client_id, case): offset_key(document, case)
            for client_id, document in stored.items()
        }
        feed += [
            (code and offset_key(code, case), offset_key(document, case))
            for code, document in records
        ]
    random.Random(0).shuffle(feed)
    return documents, feed


def make_placeholder_skew_case(seed):
    """Build a skewed case where documents 0 and 1 each appear in a third of the rows, but no stored client has 1."""
    documents, feed = make_collision_case(seed, ids=40, records=240)
    feed = [
        (code, i % 3 if i % 3 < 2 else None if i % 12 > 2 else document)
        for i, (code, document) in enumerate(feed)
    ]
    return dict.fromkeys(documents, 0) | {99: 0}, feed


def make_hot_code_case():
    """Build a case where client 1 gets other clients' documents just before they arrive, or occasionally a null."""
    feed = []
    for other_id in range(2, 60):
        feed += [
            (1, None if other_id % 9 == 0 else other_id),
            (other_id, other_id - other_id % 2),
        ]
    return {}, feed


def make_hot_document_case():
    """Build a case where clients clear a shared document in ascending ID order while new codes keep matching on it."""
    feed = []
    for client_id in range(1, 35):
        feed += [(500 + client_id, 0), (client_id, None)]
    return dict.fromkeys(range(1, 200), 0), feed


def make_dependency_chain_case():
    """Build a chain where each record has the previous client's document, with one record arriving early."""
    feed = [(client_id, client_id - 1) for client_id in range(1, 40)]
    return {client_id: client_id for client_id in range(1, 40)}, [feed.pop(30), *feed]


COLLISION_SCENARIOS = {
    "many small groups": make_small_collision_groups(),
    "one tangle": make_collision_case(5, ids=25, records=140),
    "placeholder": make_placeholder_skew_case(6),
    "hot code": make_hot_code_case(),
    "hot document": make_hot_document_case(),
    "chain": make_dependency_chain_case(),
}


def resolve_feed_targets(documents, feeds):
    documents, target_ids = dict(documents), []
    for feed in feeds:
        ids = [client_id for client_id, _ in one_by_one.match_clients(documents, feed)]
        documents |= {
            client_id: document for client_id, (_, document) in zip(ids, feed)
        }
        target_ids += ids
    return target_ids


@pytest.fixture(scope="module")
def passes(data_dir):
    """Return the stored master, the master after one and two feed loads, and the first load's matched records."""
    feed = sorted(
        load(data_dir, "client_feed"),
        key=lambda record: (record["cycle_no"], record["seq"]),
    )
    stored = {row["client_id"]: row for row in load(data_dir, "client_master")}
    matched_records = one_by_one.merge_clients(after_first_load := dict(stored), feed)
    one_by_one.merge_clients(after_second_load := dict(after_first_load), feed)
    return stored, after_first_load, after_second_load, matched_records


def diff_clients(before, after):
    for client_id, new in after.items():
        if (old := before.get(client_id, {})) != new:
            changed = (
                ",".join(
                    name for name in CLIENT_VALUE_COLUMNS if old[name] != new[name]
                )
                if old
                else None
            )
            values = {
                f"{prefix}_{name}": row.get(name)
                for prefix, row in (("old", old), ("new", new))
                for name in new
            }
            change_type = (
                {"action": "update", "drift": "changed"}
                if old
                else {"action": "insert", "drift": "inserted"}
            )
            yield {
                "client_id": client_id,
                "changed_fields": changed,
            } | values | change_type


def test_match_clients(spark, data_dir, passes):
    assert_rows_equal(jobs.match_clients(spark, data_dir), passes[3])


def test_upsert_clients(spark, data_dir, passes):
    assert_rows_equal(jobs.upsert_clients(spark, data_dir), passes[1].values())


def test_change_set(spark, data_dir, passes):
    assert_rows_equal(
        jobs.client_change_set(spark, data_dir), diff_clients(*passes[:2])
    )


def test_rerun_drift(spark, data_dir, passes):
    assert_rows_equal(
        jobs.client_rerun_drift(spark, data_dir), diff_clients(*passes[1:3])
    )


def test_overwrites(spark, data_dir, passes):
    records_by_target = defaultdict(list)
    for record in passes[3]:
        records_by_target[record["cycle_no"], record["client_id"]].append(record)
    expected = [
        group[-1]
        | {"records": len(group), "codes": code_count, "winning_seq": group[-1]["seq"]}
        | {"winning_code": group[-1]["code"]}
        for group in records_by_target.values()
        if (code_count := len({record["code"] for record in group} - {None})) > 1
    ]
    assert_rows_equal(jobs.client_overwrites(spark, data_dir), expected)
