"""Tests for the one-shot sync against the record-by-record reference implementation."""

import random

import pytest
from muster.schemas import INT_MAX
from muster.settings import CommitPolicy, SettingsError, SyncSettings, Target
from muster.sources.tables import read_table
from tests import made_up
from tests.one_by_one import ReferenceSync


@pytest.fixture
def batch_size(data_dir, sample_dir):
    return 1000 if data_dir == sample_dir else 4


def write_serial_exhaustion_tables(output_dir, seed):
    """Write tables in which owners have few serials left and their ATMs collide on the same new codes."""
    rng = random.Random(seed)

    def generate_code():
        return rng.choice([None] + [f"{rng.randrange(1, 7)}-{rng.randrange(5)}"] * 9)

    catalogs = {}
    for cycle_no in range(1, 5):
        catalogs[cycle_no, "points"] = [
            {"code": generate_code(), "name": f"p{cycle_no}"} for _ in range(10)
        ]
        catalogs[cycle_no, "atms"] = [
            {"internal_code": generate_code(), "client_code": rng.randrange(1, 8)}
            for _ in range(10)
        ]
    sites = [
        {"client_id": owner, "serial": str(INT_MAX - rng.randrange(1, 6))}
        for owner in range(1, 6)
    ]
    return made_up.write_tables(
        output_dir, made_up.make_landing_tables(catalogs) | {"site_master": sites}
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: SyncSettings("", "out"),
        lambda: SyncSettings("data", None),
        lambda: SyncSettings("data", "out", entities="clients"),
        lambda: SyncSettings("data", "out", entities=("routes",)),
        lambda: SyncSettings("data", "out", entities=()),
        lambda: SyncSettings("data", "out", interval_seconds=0),
        lambda: CommitPolicy(batch_size="1000"),
        lambda: CommitPolicy(batch_size=True),
        lambda: CommitPolicy(on_error="ignore"),
        lambda: Target(comparison="binary"),
        lambda: Target(fallback_city_id="11001"),
        lambda: SyncSettings("data", "out", copies_kept=0),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(SettingsError):
        build()
