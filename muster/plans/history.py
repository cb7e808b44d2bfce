"""Change history across cycles. The source sends full catalog snapshots and the masters keep only the latest values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muster.functions.codes import code_key
from muster.functions.columns import named_exprs
from muster.functions.text import is_uuid
from muster.operators.components import aggregate_components
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.keyed import last_per_key
from muster.plans.staged import read_points_with_location, point_records
from muster.schemas import FEEDS
from muster.sources.tables import read_table, write_table


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a change feed of the codes added, changed and removed in each snapshot, partitioned by entity and cycle."""
    records = reduce(
        DataFrame.unionByName,
        (_read_record_states(spark, data_dir, entity) for entity in FEEDS),
    )
    return write_table(
        _detect_changes(records), out, "changes", partition_by=("entity", "cycle_no")
    )


def point_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each point's name, address, branch and city, with cycles as validity ranges."""
    points = read_points_with_location(spark, data_dir).filter("code_key IS NOT NULL")
    point_states = points.withColumn(
        "state", F.struct("name", "address", "branch_id", "city_id")
    )
    # The window runs after deduplication, so each code has at most one row per cycle.
    code_window = Window.partitionBy("code_key").orderBy("cycle_no")
    versions = (
        last_per_key(point_states, ["code_key", "cycle_no"], ["state"], order="seq")
        .withColumn("previous", F.lag("state").over(code_window))
        .filter("NOT state <=> previous")
        .select(
            "code_key",
            F.row_number().over(code_window).alias("version_no"),
            F.col("cycle_no").alias("from_cycle"),
            F.lead("cycle_no").over(code_window).alias("to_cycle"),
            "state.*",
        )
    )
    return write_table(versions, out, "point_history")


def point_code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace points across code and source id changes, since the merge inserts each new code as a new site."""
    edges = (
        point_records(spark, data_dir)
        .filter("code_key IS NOT NULL")
        .groupBy("code_key", F.when(is_uuid("id"), F.lower("id")).alias("source_id"))
        .agg(*named_exprs(first_seen="min(arrival)", last_seen="max(arrival)"))
    )
    code_aggs = {
        "first_code": "min_by(code_key, first_seen)",
        "current_code": "max_by(code_key, last_seen)",
    }
    lineages = aggregate_components(edges, "code_key", "source_id", **code_aggs)
    return lineages.select(
        "code_key", *code_aggs, *named_exprs(codes="members", source_ids="links")
    )


def _read_record_states(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read a feed keyed by normalized code, with the values used for change detection in ``state``."""
    feed = FEEDS[entity]
    tracked_fields_sql = ", ".join(
        f"string({field})" for field in feed.fields if field not in ("id", feed.code)
    )
    records = read_table(spark, data_dir, feed.table).withColumn(
        "code_key", code_key(feed.code)
    )
    return records.select(
        "cycle_no",
        "seq",
        "code_key",
        *named_exprs(entity=f"'{entity}'", state=f"array({tracked_fields_sql})"),
    )


def _detect_changes(records: DataFrame) -> DataFrame:
    """Detect the codes added, changed or removed between consecutive snapshots of each catalog."""
    entity_window = Window.partitionBy("entity").orderBy("cycle_no")
    cycles = (
        records.select("entity", "cycle_no")
        .distinct()
        .withColumns(
            {
                "cycle_before": F.lag("cycle_no").over(entity_window),
                "cycle_after": F.lead("cycle_no").over(entity_window),
            }
        )
    )
    keyed_records = records.filter("code_key IS NOT NULL")
    code_window = Window.partitionBy("entity", "code_key").orderBy("cycle_no")
    snapshot_rows = (
        last_per_key(
            keyed_records,
            ["entity", "code_key", "cycle_no"],
            ["seq", "state"],
            order="seq",
        )
        .withColumn(
            "earlier", F.lag(F.struct("cycle_no", "seq", "state")).over(code_window)
        )
        .withColumn("seen_next", F.lead("cycle_no").over(code_window))
    )
    # Each row can emit two events: an addition or change in its own cycle, and a removal in the next.
    change_type_expr = """CASE
        WHEN earlier IS NULL OR earlier.cycle_no < cycle_before THEN 'added'
        WHEN NOT earlier.state <=> state THEN 'changed' END"""
    upsert_event_sql = f"cycle_no, code_key, {change_type_expr}, IF(earlier.cycle_no = cycle_before, earlier.seq, NULL), seq"
    removal_event_sql = "cycle_after, code_key, IF(seen_next <=> cycle_after, NULL, 'removed'), seq, NULL"
    stack_expr = f"stack(2, {upsert_event_sql}, {removal_event_sql}) AS (cycle_no, code_key, change_type, old_seq, new_seq)"
    with_adjacent_cycles = skew_safe_join(
        snapshot_rows, materialize_join_side(cycles), "entity", "cycle_no"
    )
    return with_adjacent_cycles.selectExpr("entity", stack_expr).filter(
        "change_type IS NOT NULL"
    )
