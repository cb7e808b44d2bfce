"""Jobs that merge the staged point and ATM feeds into the site master, or preview that merge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.operators import serials, site_merge
from muster.operators.keyed import deduplicate_by_code
from muster.operators.site_merge import (
    UPDATE_COLUMNS,
    apply_site_updates,
    merge_sites,
    compute_net_changes,
    filter_new_sites,
)
from muster.plans.staged import (
    DEFAULT_RUN_DATE,
    atm_records,
    read_points_with_location,
    read_sites_with_location,
    prepare_for_merge,
    point_records,
    read_site_records,
)
from muster.schemas import SITE_CORE_COLUMNS
from muster.sources.tables import read_table, write_table


def resolve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point records truncated to the target widths, with owner, local code, branch, city and match flags."""
    return read_points_with_location(spark, data_dir).select(
        "seq",
        "site_key",
        "client_id",
        "local_code",
        "name",
        "address",
        "branch_id",
        "city_id",
        *named_exprs(branch_found="branch_matches > 0", city_found="city_matches > 0"),
    )


def resolve_atm_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ATM records truncated to the target widths, with local code, owner and owner source."""
    return atm_records(spark, data_dir).select(
        "seq", "site_key", "client_id", "owner_source", "local_code", "name"
    )


def collapse_point_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points by code per cycle, keeping the first record's ``site_key`` and the last record's values."""
    deduplicated = deduplicate_by_code(
        point_records(spark, data_dir),
        first=["site_key"],
        last=["name", "address", "branch"],
        within=["cycle_no"],
        first_seq="min(seq)",
        last_seq="max(seq)",
        records="count(*)",
    )
    return deduplicated.select(
        "first_seq",
        "cycle_no",
        "last_seq",
        "records",
        "site_key",
        "name",
        "address",
        "branch",
    )


def match_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each point and ATM record as an insert, an update or a skip."""
    matched = site_merge.match_sites(
        read_site_records(spark, data_dir), read_table(spark, data_dir, "site_master")
    )
    return matched.select("entity", "seq", "action", "matched_rows")


def allocate_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new point and ATM its owner's next serial, in feed order and without gaps."""
    sites = read_table(spark, data_dir, "site_master")
    records = prepare_for_merge(read_site_records(spark, data_dir))
    first_records = deduplicate_by_code(
        records, first=["arrival", "entity", "site_key", "client_id"]
    )
    allocated = serials.allocate_serials(
        filter_new_sites(first_records, sites).drop("code_key"), sites
    )
    return allocated.select("entity", "arrival.seq", "site_key", "client_id", "serial")


def upsert_points(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the point feed, write the full site master and return its core columns."""
    return _merge_and_write_sites(
        spark, data_dir, read_points_with_location(spark, data_dir), out, run_date
    )


def upsert_atms(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the ATM feed, write the full site master and return its core columns."""
    return _merge_and_write_sites(
        spark, data_dir, atm_records(spark, data_dir), out, run_date
    )


def backfill_sites(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert all staged point and ATM cycles at once, write the full site master and return its core columns."""
    return _merge_and_write_sites(
        spark, data_dir, read_sites_with_location(spark, data_dir), out, run_date
    )


def site_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill and return every stored value that it would overwrite, clear or reactivate."""
    records = prepare_for_merge(read_sites_with_location(spark, data_dir))
    sites = read_table(spark, data_dir, "site_master").select(
        *SITE_CORE_COLUMNS, F.struct(*UPDATE_COLUMNS).alias("old")
    )
    stack_args = ", ".join(
        f"'{name}', CAST(old.{name} AS string), CAST({name} AS string)"
        for name in UPDATE_COLUMNS
    )
    return (
        apply_site_updates(sites, compute_net_changes(records))
        .selectExpr(
            "site_key",
            "serial",
            f"stack({len(UPDATE_COLUMNS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def _merge_and_write_sites(
    spark: SparkSession,
    data_dir: str,
    records: DataFrame,
    out: str | None,
    run_date: date,
) -> DataFrame:
    merged = merge_sites(
        read_table(spark, data_dir, "site_master"), prepare_for_merge(records, run_date)
    )
    return write_table(merged, out, "site_master").select(*SITE_CORE_COLUMNS)
