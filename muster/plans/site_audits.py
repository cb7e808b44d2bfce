"""Data quality audits for issues the site merge misses, as it never deletes sites or validates or updates owners."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.codes import code_prefix
from muster.functions.columns import named_exprs
from muster.functions.text import fold, integer, normalize_text
from muster.operators.conform import (
    is_ownerless,
    resolve_atm_owners,
    split_point_codes,
    union_sites,
)
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.keyed import last_per_key, mark_latest_cycle
from muster.operators.lookups import lookup_branch_and_city
from muster.operators.site_merge import match_sites, aggregate_stored_codes
from muster.plans.staged import (
    atm_records,
    read_client_records,
    point_records,
    read_site_records,
)
from muster.schemas import POINT
from muster.settings import COMPARISONS, Target
from muster.sources.tables import read_lookups, read_table


def collation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged site records whose match or location lookup changes under a non-default collation.

    Run this before choosing ``Target.comparison``. Returns one row per record for each collation that changes its
    action, branch or city, alongside the values under the default collation.
    """
    sites = read_table(spark, data_dir, "site_master")
    lookups = read_lookups(spark, data_dir)
    records = read_site_records(spark, data_dir).filter(~is_ownerless())

    def compute_outcomes(target: Target) -> DataFrame:
        matched = match_sites(
            records.withColumn("code_key", fold("site_key", target.comparison)),
            sites,
            target,
        )
        location_exprs = (
            f"IF(entity = 'points', {name}, NULL) AS {name}"
            for name in ("branch_id", "city_id")
        )
        outcome_expr = f"struct(IF(action = 'insert', action, 'update') AS action, {', '.join(location_exprs)}) AS outcome"
        with_location = lookup_branch_and_city(matched, *lookups, target)
        return with_location.selectExpr(
            f"'{target.comparison}' AS comparison", "entity", "seq", outcome_expr
        )

    baseline, *alternatives = (
        compute_outcomes(Target(comparison)) for comparison in COMPARISONS
    )
    baseline = baseline.selectExpr("entity", "seq", "outcome AS usual")
    joined = reduce(DataFrame.union, alternatives).join(baseline, ["entity", "seq"])
    baseline_cols = named_exprs(
        **{
            f"default_{name}": f"usual.{name}"
            for name in ("action", "branch_id", "city_id")
        }
    )
    return joined.filter("outcome != usual").select(
        "comparison", "entity", "seq", "outcome.*", *baseline_cols
    )


def reconcile_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per owner: codes in the latest catalogs, in the site master, and in both."""
    staged = (
        _read_sites_with_latest_flag(spark, data_dir)
        .filter("is_latest")
        .selectExpr("client_id", "code_key", "true AS listed")
    )
    stored = read_table(spark, data_dir, "site_master").select(
        "client_id", fold("site_key"), F.lit(False)
    )
    return (
        staged.union(stored)
        .dropna()
        .groupBy("client_id", "code_key")
        .agg(*named_exprs(is_listed="any(listed)", is_stored="any(NOT listed)"))
        .groupBy("client_id")
        .agg(
            *named_exprs(
                listed_codes="count_if(is_listed)",
                stored_codes="count_if(is_stored)",
                in_both="count_if(is_listed AND is_stored)",
                only_listed="count_if(NOT is_stored)",
                only_stored="count_if(NOT is_listed)",
            )
        )
    )


def stale_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active stored sites missing from both latest catalogs, with the cycle in which they were last seen."""
    last_seen = (
        _read_sites_with_latest_flag(spark, data_dir)
        .groupBy("code_key")
        .agg(*named_exprs(last_cycle_no="max(cycle_no)", still_listed="any(is_latest)"))
    )
    active = (
        read_table(spark, data_dir, "site_master")
        .filter("active")
        .withColumn("code_key", fold("site_key"))
    )
    stale = skew_safe_join(active, last_seen, "code_key").filter(
        "still_listed IS NOT TRUE"
    )
    return stale.select("site_key", "serial", "client_id", "site_type", "last_cycle_no")


def orphan_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sites whose owner is missing, inactive or not yet synced, or whose branch or city does not exist."""
    stored = read_table(spark, data_dir, "client_master").selectExpr(
        "client_id", "active IS FALSE AS owner_inactive"
    )
    staged = read_client_records(spark, data_dir).selectExpr("code_number AS client_id")
    owners = (
        stored.unionByName(staged, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            *named_exprs(
                owner_stored="count(owner_inactive) > 0",
                owner_inactive="any(owner_inactive)",
            )
        )
    )
    sites = skew_safe_join(
        read_table(spark, data_dir, "site_master"), owners, "client_id"
    )
    for prefix, table in (("branch", "branches"), ("city", "cities")):
        lookup = read_table(spark, data_dir, table).selectExpr(
            f"id AS {prefix}_id", f"true AS {prefix}_known"
        )
        sites = skew_safe_join(sites, materialize_join_side(lookup), f"{prefix}_id")

    owner_state = """CASE
        WHEN client_id IS NULL OR client_id = 0 THEN 'unassigned'
        WHEN owner_inactive AND active THEN 'inactive'
        WHEN owner_stored THEN 'ok'
        WHEN NOT owner_stored THEN 'pending'
        ELSE 'unknown' END"""
    checks = named_exprs(
        owner_state=owner_state,
        branch_known="branch_known IS TRUE",
        city_known="city_known IS TRUE",
    )
    checked = sites.select("site_key", "serial", "client_id", *checks)
    return checked.filter("NOT (owner_state = 'ok' AND branch_known AND city_known)")


def site_code_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes shared by a point and an ATM, which causes them to repeatedly overwrite each other's name."""
    collisions = (
        read_site_records(spark, data_dir)
        .filter("code_key IS NOT NULL")
        .groupBy("code_key", "cycle_no")
        .agg(
            *named_exprs(
                points="count_if(entity = 'points')",
                atms="count_if(entity = 'atms')",
                last="max(struct(arrival, entity, name))",
            )
        )
        .groupBy("code_key")
        .agg(
            *named_exprs(
                point_records="sum(points)",
                atm_records="sum(atms)",
                shared_cycles="count_if(points > 0 AND atms > 0)",
                last_entity="max(last).entity",
                last_name="max(last).name",
            )
        )
        .filter("point_records > 0 AND atm_records > 0")
    )
    stored = aggregate_stored_codes(read_table(spark, data_dir, "site_master"))
    return collisions.join(stored, "code_key", "left").fillna({"stored_rows": 0})


def truncation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct codes that collide when truncated to the target column width, and the one whose values are kept."""
    points = read_table(spark, data_dir, "point_feed").withColumn(
        "full_code", F.col("code")
    )
    atms = read_table(spark, data_dir, "atm_feed").withColumn(
        "full_code", F.col("internal_code")
    )
    return (
        union_sites(split_point_codes(points), resolve_atm_owners(atms))
        .filter("full_code IS NOT NULL")
        .groupBy("code_key")
        .agg(
            F.count_distinct(fold("full_code")).alias("full_codes"),
            *named_exprs(records="count(*)", winning_code="max_by(full_code, arrival)"),
        )
        .filter("full_codes > 1")
    )


def atm_owner_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ATMs whose stated owner, code prefix and stored owner do not all match."""
    records = atm_records(spark, data_dir).filter("code_key IS NOT NULL")
    latest = last_per_key(
        records, ["code_key"], ["seq", "client_code", "site_key"]
    ).select(
        "code_key",
        "seq",
        integer("client_code").alias("stated_id"),
        code_prefix("site_key").alias("prefix_id"),
    )
    stored = aggregate_stored_codes(
        read_table(spark, data_dir, "site_master"), stored_id="min(client_id)"
    )
    owner_cols = "stated_id, prefix_id, stored_id"
    return latest.join(stored, "code_key", "left").filter(
        f"least({owner_cols}) < greatest({owner_cols})"
    )


def duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where one owner has points under multiple codes, and report the oldest code."""
    group_cols = ("client_id", "city_id", "address_key")
    return (
        read_table(spark, data_dir, "site_master")
        .filter(
            f"site_type = {POINT} AND client_id > 0 AND site_key IS NOT NULL AND city_id IS NOT NULL"
        )
        .withColumns(
            {"address_key": normalize_text("address"), "code_key": fold("site_key")}
        )
        .filter("trim(address) != ''")
        .groupBy(*group_cols, "code_key")
        .agg(*named_exprs(active="any(active)", added_on="min(added_on)"))
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                codes="count(*)",
                active_codes="count_if(active)",
                oldest_code="min(struct(added_on IS NULL, added_on, code_key)).code_key",
            )
        )
        .filter("codes > 1")
    )


def _read_sites_with_latest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read site records with an ``is_latest`` flag, computed per feed because a poll may miss a catalog."""
    return union_sites(
        *(
            mark_latest_cycle(read(spark, data_dir))
            for read in (point_records, atm_records)
        )
    )
