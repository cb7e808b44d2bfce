"""Tests for snapshot commits and retention."""

import pytest

from muster.sources.snapshots import SNAPSHOTS_TO_RETAIN, SnapshotStore
from muster.sources.tables import write_table


def commit(spark, store, version):
    with store.commit(version) as snapshot_dir:
        for table in ("current", "journal"):
            write_table(
                spark.range(version, version + 1, numPartitions=1), snapshot_dir, table
            )


def test_uncommitted_snapshot_is_not_read(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    commit(spark, store, 9)
    with pytest.raises(OSError), store.commit(10) as snapshot_dir:
        write_table(spark.range(5), snapshot_dir, "current")
        raise OSError("lost before the commit")
    assert not store.covers(10)
    assert store.read_latest("current", "id bigint").collect() == [(9,)]


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    commit(spark, SnapshotStore(spark, str(tmp_path), replaced=["current"]), 0)
    store = SnapshotStore(spark, str(tmp_path), replaced=["current"])
    last_version = SNAPSHOTS_TO_RETAIN + 2
    for version in range(1, last_version + 1):
        commit(spark, store, version)
    retained_df = spark.read.parquet(*map(str, tmp_path.glob("*/current.parquet")))
    assert sorted(row.id for row in retained_df.collect()) == [
        0,
        *range(3, last_version + 1),
    ]
    assert store.read_all("journal", "id bigint").count() == last_version + 1
    assert [spark.read.parquet(path).first().id for path in store.superseded()] == [0]


def test_retention_count_is_configurable(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), replaced=["current"], copies_kept=1)
    for version in range(3):
        commit(spark, store, version)
    assert (
        len(list(tmp_path.glob("*/current.parquet"))) == 1 and store.superseded() == []
    )
