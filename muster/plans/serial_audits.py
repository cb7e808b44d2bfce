"""Audits of the per-owner serial counters: capacity, collisions and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold, integer
from muster.operators import serials
from muster.operators.ordered import max_before
from muster.plans.staged import read_site_records
from muster.schemas import SERIALS_PER_OWNER
from muster.sources.tables import read_table


def serial_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored or staged owner's high-water mark and next serial, with range and 32-bit overflow checks."""
    sites = read_table(spark, data_dir, "site_master")
    staged_owners = read_site_records(spark, data_dir).selectExpr(
        "client_id", "0 AS sites"
    )
    owners = (
        sites.selectExpr("client_id", "1 AS sites")
        .unionByName(staged_owners)
        .filter("client_id IS NOT NULL")
        .groupBy("client_id")
        .agg(*named_exprs(sites="sum(sites)"))
    )
    range_offset = (
        f"try_subtract(high_water + 1, try_multiply(client_id, {SERIALS_PER_OWNER}))"
    )
    return serials.serial_high_water(owners, sites).select(
        "client_id",
        "sites",
        "high_water",
        "seeded",
        *named_exprs(
            next_serial="high_water + 1",
            in_range=f"seeded OR ({range_offset} BETWEEN 1 AND {SERIALS_PER_OWNER - 1}) IS TRUE",
            overflows="serials_left = 0",
        ),
    )


def serial_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serials shared by multiple stored sites, e.g. when a counter overflows into the next owner's range."""
    sites = read_table(spark, data_dir, "site_master")
    return (
        sites.select(
            integer("serial").alias("serial_number"),
            fold("site_key").alias("code_key"),
            "client_id",
        )
        .filter("serial_number IS NOT NULL")
        .groupBy("serial_number")
        .agg(
            *named_exprs(
                sites="count(*)",
                codes="count(DISTINCT code_key)",
                owners="count(DISTINCT client_id)",
                lowest_owner="min(client_id)",
                highest_owner="max(client_id)",
            )
        )
        .filter("sites > 1")
    )


def serial_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the unused ranges between each owner's lowest and highest serial."""
    sites = read_table(spark, data_dir, "site_master")
    used_serials = (
        sites.select("client_id", integer("serial").alias("number")).dropna().distinct()
    )
    return (
        max_before(
            used_serials,
            ["client_id"],
            ["number"],
            F.col("number"),
            "previous",
            at_most=sites,
        )
        .filter("number > previous + 1")
        .select(
            "client_id",
            *named_exprs(
                gap_start="previous + 1",
                gap_end="number - 1",
                missing="number - previous - 1",
            ),
        )
    )
