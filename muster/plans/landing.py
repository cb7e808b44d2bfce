"""Incrementally load saved API responses into the landing tables that the sync reads.

Each run adds one subfolder to ``api_manifest`` and then one to ``api_payloads``. Each is written under a hidden
name and then renamed, so it becomes visible to a running daemon atomically. New responses are identified by
comparing against the landed rows, so a run that fails partway through is completed by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.operators.joins import skew_safe_join
from muster.operators.pinning import materialize
from muster.schemas import LANDED_TABLES, TABLE_SCHEMAS, column_types
from muster.sources.responses import MANIFEST, PAYLOAD, read_saved_responses
from muster.sources.snapshots import SnapshotStore
from muster.sources.storage import ManagedFolder, scratch_folder
from muster.sources.tables import has_table, table_path, write_table

_TABLE_BY_KIND = dict(zip((MANIFEST, PAYLOAD), LANDED_TABLES))
# Maps landing table columns to response fields where their names differ.
_SOURCE_FIELD_BY_COLUMN = {
    "payload_id": "response_id",
    "started_at": "saved_at",
    "fetched_at": "saved_at",
}
_RESPONSE_KEY_COLUMNS = ("kind", "response_id")


def land_responses(spark: SparkSession, saved_dir: str, data_dir: str) -> DataFrame:
    """Append the saved responses not yet in ``data_dir``, then write and return a report of the rejected input.

    The report has ``(file, reason, responses)``. The reason is ``not_a_response``, or ``differs`` if a different
    response has been landed under the same id. Landed responses are immutable. Concurrent runs are not supported.
    """
    landing_store = SnapshotStore(spark, f"{data_dir}/landings")
    landing_no = landing_store.next_number()
    with scratch_folder(spark) as scratch, landing_store.commit(
        landing_no
    ) as snapshot_dir:
        content_hash = F.expr("xxhash64(cycle_no, url, body, body IS NULL)")
        incoming = materialize(
            read_saved_responses(spark, saved_dir).withColumn("content", content_hash),
            scratch,
        )
        landed_hashes = materialize(
            read_landed(spark, data_dir).select(*_RESPONSE_KEY_COLUMNS, "content")
        )
        # If files have conflicting content for a new response, keep the version whose file name sorts first.
        incoming_hashes = incoming.groupBy(*_RESPONSE_KEY_COLUMNS).agg(
            *named_exprs(content="min(struct(file, content)).content")
        )
        new_hashes = materialize(
            skew_safe_join(
                incoming_hashes.filter("kind IS NOT NULL"),
                landed_hashes,
                *_RESPONSE_KEY_COLUMNS,
                how="left_anti",
            )
        )
        new_responses = skew_safe_join(
            incoming, new_hashes, *_RESPONSE_KEY_COLUMNS, "content", how="left_semi"
        ).dropDuplicates(list(_RESPONSE_KEY_COLUMNS))
        for kind, table in _TABLE_BY_KIND.items():
            columns = named_exprs(
                **{
                    name: _SOURCE_FIELD_BY_COLUMN.get(name, name)
                    for name in column_types(table)
                },
                landing_no=landing_no,
            )
            rows = new_responses.filter(F.col("kind") == kind).select(
                *columns, "content"
            )
            staging_folder = ManagedFolder(
                spark, table_path(data_dir, table), f"_landing{landing_no}"
            )
            rows.write.parquet(staging_folder.path, mode="append")
            staging_folder.reveal()

        rejects = skew_safe_join(
            incoming,
            landed_hashes.unionByName(new_hashes),
            *_RESPONSE_KEY_COLUMNS,
            "content",
            how="left_anti",
        )
        reason = named_exprs(reason="IF(kind IS NULL, 'not_a_response', 'differs')")
        return write_table(
            rejects.groupBy("file", *reason).agg(*named_exprs(responses="count(*)")),
            snapshot_dir,
            "unplaced",
        )


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed responses as ``(kind, response_id, cycle_no, url, body, landing_no, content)``."""

    def read_or_empty(table: str) -> DataFrame:
        paths = (
            [table_path(data_dir, table)] if has_table(spark, data_dir, table) else []
        )
        reader = spark.read.schema(
            f"{TABLE_SCHEMAS[table]}, landing_no int, content bigint"
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    manifests = read_or_empty("api_manifest").selectExpr(
        f"'{MANIFEST}' AS kind", "cycle_no AS response_id", "*"
    )
    payloads = read_or_empty("api_payloads").selectExpr(
        f"'{PAYLOAD}' AS kind", "payload_id AS response_id", "*"
    )
    responses = manifests.unionByName(payloads, allowMissingColumns=True)
    return responses.select(
        *_RESPONSE_KEY_COLUMNS, "cycle_no", "url", "body", "landing_no", "content"
    )
