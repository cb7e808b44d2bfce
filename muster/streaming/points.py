"""Streaming job that maintains each point's current values from records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.functions.columns import named_exprs
from muster.operators.lookups import resolve_points
from muster.streaming.control import MergedTable, start

# Both structs start with (cycle_no, seq), so min and max select the first and last record in feed order.
_POINTS_SCHEMA = """
    code_key string,
    first struct<cycle_no: bigint, seq: bigint, site_key: string, client_id: bigint>,
    last struct<cycle_no: bigint, seq: bigint, name: string, address: string, branch_id: bigint, city_id: bigint>,
    records bigint"""


def start_latest_points(
    feed_df: DataFrame,
    branches_df: DataFrame,
    cities_df: DataFrame,
    out: str,
    interval_seconds: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of point records into the latest-points table.

    The table itself holds the state, which avoids duplicating it in a state store.
    """

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return _merge_points(
            resolve_points(batch, branches_df, cities_df)
            .filter("code_key IS NOT NULL")
            .selectExpr(
                "code_key",
                "struct(cycle_no, seq, site_key, client_id) AS first",
                "struct(cycle_no, seq, name, address, branch_id, city_id) AS last",
                "1L AS records",
            )
        )

    sink = MergedTable(feed_df.sparkSession, out, _POINTS_SCHEMA, _merge_points).sink(
        aggregate_batch
    )
    return start(
        feed_df.sparkSession,
        feed_df.writeStream.foreachBatch(sink),
        out,
        interval_seconds,
    )


def read_latest_points(spark: SparkSession, out: str) -> DataFrame:
    """Return one row per code, with the site key and owner of its first record and the attributes of its latest."""
    points_df = MergedTable(spark, out, _POINTS_SCHEMA, _merge_points).read()
    return points_df.select(
        "code_key",
        "first.site_key",
        "first.client_id",
        "last.name",
        "last.address",
        "last.branch_id",
        "last.city_id",
        *named_exprs(first_cycle_no="first.cycle_no", last_cycle_no="last.cycle_no"),
        "records",
    )


def _merge_points(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("code_key").agg(
        *named_exprs(first="min(first)", last="max(last)", records="sum(records)")
    )
