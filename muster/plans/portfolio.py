"""Reports on site ownership and geographic coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold
from muster.operators.conform import is_ownerless
from muster.operators.joins import skew_safe_join
from muster.operators.keyed import last_per_key, mark_latest_cycle
from muster.operators.pinning import materialize
from muster.plans.staged import atm_records
from muster.schemas import ATM, POINT
from muster.sources.tables import read_table


def client_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each master client's points and ATMs, and rank clients by site count; ties share a rank."""
    count_aggs = {
        "sites": "count(*)",
        "points": f"count_if(site_type = {POINT})",
        "atms": f"count_if(site_type = {ATM})",
        "active_sites": "count_if(active)",
        "city_count": "count(DISTINCT city_id)",
    }
    sites = read_table(spark, data_dir, "site_master")
    site_stats = sites.groupBy("client_id").agg(
        *named_exprs(**count_aggs, last_added_on="max(added_on)")
    )
    clients = read_table(spark, data_dir, "client_master").select("client_id", "name")
    portfolios = materialize(
        clients.join(site_stats, "client_id", "left").fillna(0, list(count_aggs))
    )
    # Rank distinct site counts rather than clients: n sites yield at most sqrt(2n) + 1 distinct counts.
    ranks = (
        portfolios.groupBy("sites")
        .count()
        .selectExpr(
            "sites", "1 + sum(count) OVER (ORDER BY sites DESC) - count AS size_rank"
        )
    )
    return portfolios.join(F.broadcast(ranks), "sites").select(
        *portfolios.columns, "size_rank"
    )


def site_coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up master site and owner counts by branch, city and type. ``depth`` is a row's number of grouping keys."""
    dimensions = ("branch_id", "city_id", "site_type")
    owner_counts = (
        read_table(spark, data_dir, "site_master")
        .groupBy(*dimensions, "client_id")
        .agg(*named_exprs(sites="count(*)", active_sites="count_if(active)"))
    )
    total_aggs = named_exprs(
        sites="zeroifnull(sum(sites))",
        active_sites="zeroifnull(sum(active_sites))",
        owners="count(DISTINCT client_id)",
    )
    subtotals = owner_counts.groupingSets(
        [dimensions[:1], dimensions[:2], dimensions], *dimensions
    ).agg(*named_exprs(depth="3 - bit_count(grouping_id())"), *total_aggs)
    # Compute the grand total separately, since rollup() would omit it when the master is empty.
    totals = subtotals.unionByName(
        owner_counts.agg(*named_exprs(depth="0"), *total_aggs), allowMissingColumns=True
    )
    branches = read_table(spark, data_dir, "branches").toDF("branch_id", "branch_name")
    with_branch_names = skew_safe_join(totals, branches, "branch_id")
    return with_branch_names.select(
        "depth", *dimensions, "branch_name", "sites", "active_sites", "owners"
    )


def atm_fleet_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each owner's ATMs by brand and model, which are in the feed but not in the master."""
    records = mark_latest_cycle(atm_records(spark, data_dir)).filter(
        ~is_ownerless() & F.isnotnull("code_key")
    )
    dimensions = [
        F.coalesce(fold(name), F.lit("")).alias(name) for name in ("brand", "model")
    ]
    model_counts = materialize(
        last_per_key(
            records, ["code_key"], ["client_id", "brand", "model", "is_latest"]
        )
        .groupBy("client_id", *dimensions)
        .agg(*named_exprs(atms="count(*)", listed_atms="count_if(is_latest)"))
    )
    owner_totals = model_counts.groupBy("client_id").agg(
        *named_exprs(owned="sum(atms)")
    )
    return skew_safe_join(model_counts, owner_totals, "client_id").select(
        *model_counts.columns, *named_exprs(share="atms / owned")
    )
