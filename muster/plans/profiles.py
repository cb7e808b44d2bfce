"""Data profiling for the staged feeds. Metrics are exact where cheap, otherwise estimated from mergeable sketches."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.codes import code_key
from muster.functions.columns import named_exprs
from muster.plans.staged import read_site_records
from muster.schemas import FEEDS
from muster.sources.tables import read_table

# 2 ** 15 registers give a standard error of about 0.6%.
_HLL_BITS = 15


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks and silent truncation in every text field of the three feeds, per cycle."""
    return (
        _field_lengths(spark, data_dir)
        .groupBy("entity", "cycle_no", "field")
        .agg(
            *named_exprs(
                records="count(*)",
                null_values="count_if(length IS NULL)",
                blank_values="count_if(is_blank)",
                over_width="count_if(length > width)",
                lost_chars="sum(greatest(length - width, 0))",
                max_length="max(length)",
            )
        )
    )


def approx_field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length percentiles for each text field, for sizing the target's columns.

    Lengths have low cardinality, so an exact histogram is smaller and faster than a quantile sketch.
    """
    histogram = (
        _field_lengths(spark, data_dir)
        .dropna()
        .groupBy("entity", "field", "width", "length")
        .count()
    )
    partition_clause = "PARTITION BY entity, field"
    cumulative = histogram.withColumn(
        "share",
        F.expr(
            f"sum(count) OVER ({partition_clause} ORDER BY length) / sum(count) OVER ({partition_clause})"
        ),
    )
    percentile_aggs = {
        f"p{p}": f"min(length) FILTER (WHERE share >= {p / 100})" for p in (50, 90, 99)
    }
    return cumulative.groupBy("entity", "field", "width").agg(
        *named_exprs(
            value_count="sum(count)", max_length="max(length)", **percentile_aggs
        )
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalog's distinct codes per cycle and cumulatively, to monitor duplicates and growth."""
    feed_codes = (
        read_table(spark, data_dir, feed.table).select(
            F.lit(entity), "cycle_no", code_key(feed.code)
        )
        for entity, feed in FEEDS.items()
    )
    # Hash the codes first, since the HLL sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(IF(code IS NULL, NULL, xxhash64(code)), {_HLL_BITS})"
    return (
        reduce(DataFrame.union, feed_codes)
        .toDF("entity", "cycle_no", "code")
        .groupBy("entity", "cycle_no")
        .agg(*named_exprs(records="count(*)", sketch=sketch_expr))
        .withColumn(
            "so_far",
            F.expr(
                "hll_union_agg(sketch) OVER (PARTITION BY entity ORDER BY cycle_no)"
            ),
        )
        .select(
            "entity",
            "cycle_no",
            "records",
            *named_exprs(
                approx_codes="hll_sketch_estimate(sketch)",
                approx_codes_so_far="hll_sketch_estimate(so_far)",
            ),
        )
    )


def approx_heavy_owners(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: owners with at least ``share`` of all site records, whose serial ranges run out first.

    Uses a single-pass frequent-items sketch with an error below ``share / 4``, so there are no false negatives
    and no owner below ``share / 2`` is reported.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    return (
        read_site_records(spark, data_dir)
        .filter("client_id IS NOT NULL")
        .select(
            *named_exprs(
                top=f"approx_top_k(client_id, {top_k}, {max_items_tracked})",
                total_records="count(*)",
            )
        )
        .selectExpr("inline(top) AS (client_id, approx_records)", "total_records")
        .filter(F.col("approx_records") >= F.col("total_records") * (0.75 * share))
    )


def _field_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feeds to one row per record and text field, with the raw value's length."""

    def unpivot_feed(entity: str) -> DataFrame:
        widths = FEEDS[entity].widths
        stack_args = ", ".join(
            f"'{name}', {width}, length({name}), rtrim({name}) = ''"
            for name, width in widths.items()
        )
        return read_table(spark, data_dir, FEEDS[entity].table).selectExpr(
            f"'{entity}' AS entity",
            "cycle_no",
            f"stack({len(widths)}, {stack_args}) AS (field, width, length, is_blank)",
        )

    return reduce(DataFrame.unionByName, map(unpivot_feed, FEEDS))
