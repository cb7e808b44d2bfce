"""Jobs on landed API responses: routing, parsing, validation and schema drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.json_text import blank_string_values
from muster.operators import validation
from muster.operators.joins import skew_safe_join
from muster.operators.payloads import (
    explode_members,
    inspect_bodies,
    project_fields,
    route_feeds,
    scan_catalog,
    build_inventory,
    join_bodies,
)
from muster.operators.pinning import materialize
from muster.schemas import FEEDS
from muster.sources.tables import read_landing_tables, read_table, write_table


def route_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each response to an entity using its cycle's manifest, and report whether its body is usable."""
    inspected = inspect_bodies(
        route_feeds(*read_landing_tables(spark, data_dir), keep_unrouted=True)
    )
    # Deduplicate after the projection to avoid shuffling response bodies.
    return inspected.select(
        "payload_id", "entity", "cycle_no", "state", "records"
    ).distinct()


def ingest_clients(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the client responses and write an ordered, typed feed partitioned by cycle."""
    return _ingest(spark, data_dir, "clients", out)


def ingest_points(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the service-point responses and write an ordered, typed feed partitioned by cycle."""
    return _ingest(spark, data_dir, "points", out)


def ingest_atms(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse the ATM responses and write an ordered, typed feed partitioned by cycle."""
    return _ingest(spark, data_dir, "atms", out)


def flag_rejects(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List the landed records that the target would reject, and write them with their raw text."""
    records = scan_catalog(build_inventory(*read_landing_tables(spark, data_dir)))
    rejects = validation.flag_rejects(
        records, read_table(spark, data_dir, "site_master")
    ).filter("reason IS NOT NULL")
    return write_table(
        rejects.select("cycle_no", "entity", "ord", "reason", "raw"), out, "rejects"
    ).drop("raw")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys and value types that the API sends in each cycle, since the sync ignores unknown keys."""
    inventory = build_inventory(*read_landing_tables(spark, data_dir))
    elements = F.explode(F.from_json(blank_string_values("body"), "array<string>"))
    # Pre-aggregate objects by shape so that only the few distinct shapes need to be exploded.
    shape_counts = (
        join_bodies(inventory.usable(), inventory.payloads)
        .select("cycle_no", "entity", elements.alias("shape"))
        .filter("startswith(shape, '{')")
        .groupBy("cycle_no", "entity", "shape")
        .count()
    )
    field_counts = materialize(
        explode_members(shape_counts, "shape")
        .groupBy("cycle_no", "entity", "field", "json_type")
        .agg(
            *named_exprs(objects="sum(count)", ending_here="sum(IF(is_last, count, 0))")
        )
    )
    totals = field_counts.groupBy("cycle_no", "entity").agg(
        *named_exprs(all_objects="sum(ending_here)")
    )
    is_expected_expr = " OR ".join(
        f"entity = '{entity}' AND field IN {feed.fields}"
        for entity, feed in FEEDS.items()
    )
    return skew_safe_join(
        field_counts.filter(F.isnotnull("field")), totals, "cycle_no", "entity"
    ).select(
        "cycle_no",
        "entity",
        "field",
        "json_type",
        "objects",
        *named_exprs(
            share="objects / all_objects",
            expected=is_expected_expr,
            first_cycle_no="min(cycle_no) OVER (PARTITION BY entity, field, json_type)",
        ),
    )


def _ingest(
    spark: SparkSession, data_dir: str, entity: str, out: str | None
) -> DataFrame:
    inventory = build_inventory(*read_landing_tables(spark, data_dir), [entity])
    records = project_fields(scan_catalog(inventory), FEEDS[entity].fields)
    feed = records.select("cycle_no", "ord", "is_object", *FEEDS[entity].fields)
    return write_table(feed, out, entity, partition_by=["cycle_no"])
