"""Single steps of the sync, run on their own to see what they would do. None of them changes a master."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.functions.columns import named_exprs
from muster.operators import batches, client_merge, keyed, payloads
from muster.operators.joins import skew_safe_join
from muster.operators.site_merge import compute_net_changes, new_sites
from muster.plans.staged import (
    DEFAULT_RUN_DATE,
    read_client_records,
    read_sites_with_location,
    prepare_for_merge,
)
from muster.plans.sync import judged_landing
from muster.settings import CommitPolicy
from muster.sources.tables import read_landing_tables, read_table, write_table


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record of every entity as raw JSON at its position, with the keys that ingestion ignores."""
    return payloads.scan_catalog(
        payloads.build_inventory(*read_landing_tables(spark, data_dir))
    ).drop("started_at")


def committed_prefix(
    spark: SparkSession, data_dir: str, out: str | None = None, batch_size: int = 1000
) -> DataFrame:
    """The raw records that a full sync commits, with their batch: those before each feed's first failing batch."""
    with judged_landing(
        spark, data_dir, CommitPolicy(batch_size=batch_size)
    ) as verdicts:
        kept = batches.committed(verdicts).select(
            "cycle_no", "entity", "batch_no", "ord", "raw"
        )
        return write_table(kept, out, "committed_records")


def batch_outcomes(
    spark: SparkSession, data_dir: str, out: str | None = None, batch_size: int = 1000
) -> DataFrame:
    """Say of each batch whether a full sync commits it, rolls it back or never reaches it, and for which record."""
    with judged_landing(
        spark, data_dir, CommitPolicy(batch_size=batch_size)
    ) as verdicts:
        return write_table(batches.count_batches(verdicts), out, "batches")


def sync_counts(
    spark: SparkSession, data_dir: str, out: str | None = None, batch_size: int = 1000
) -> DataFrame:
    """How many records of each cycle and entity a full sync commits, rolls back and never reaches."""
    with judged_landing(
        spark, data_dir, CommitPolicy(batch_size=batch_size)
    ) as verdicts:
        return write_table(
            batches.sync_counts(batches.count_batches(verdicts)), out, "feed_counts"
        )


def blocked_codes(
    spark: SparkSession, data_dir: str, out: str | None = None, batch_size: int = 1000
) -> DataFrame:
    """The codes whose latest record a full sync never commits, each with the reject that must be fixed first.

    ``missed_cycles`` counts the cycles in which the code has had records since its last committed one.
    """
    with judged_landing(
        spark, data_dir, CommitPolicy(batch_size=batch_size)
    ) as verdicts:
        # What a feed commits is a prefix of it, so a code's last record tells whether the cycle missed any.
        fate = named_exprs(
            last="max(struct(cycle_no, ord, outcome))",
            commits="any(outcome = 'committed')",
        )
        per_cycle = (
            verdicts.filter("code_key IS NOT NULL")
            .groupBy("entity", "code_key", "cycle_no")
            .agg(*fate)
        )
        committed = "max(IF(commits, cycle_no, NULL)) OVER (PARTITION BY entity, code_key) AS last_committed_cycle_no"
        blocked = (
            per_cycle.selectExpr("*", committed)
            .filter(
                "last.outcome != 'committed' AND (cycle_no < last_committed_cycle_no) IS NOT TRUE"
            )
            .groupBy("entity", "code_key", "last_committed_cycle_no")
            .agg(*named_exprs(last="max(last)", missed_cycles="count(*)"))
            .select("*", "last.*")
        )
        causes = verdicts.filter("ord = failed_ord").select(
            "cycle_no", "entity", "failed_ord", "reason"
        )
        record = (
            "entity",
            "code_key",
            "cycle_no",
            "ord",
            "outcome",
            "failed_ord",
            "reason",
        )
        listed = skew_safe_join(blocked, causes, "cycle_no", "entity")
        return write_table(
            listed.select(*record, "last_committed_cycle_no", "missed_cycles"),
            out,
            "blocked_codes",
        )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client that each stored document number matches: the lowest id of those that hold it."""
    clients = read_table(spark, data_dir, "client_master").filter(
        "doc_number IS NOT NULL"
    )
    return keyed.first_per_key(
        clients, ["doc_number"], ["client_id", "name", "legal_name"], order="client_id"
    )


def allocate_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of each client that the staged feed creates, with the record that creates it."""
    clients = read_table(spark, data_dir, "client_master")
    matched = client_merge.match_clients(read_client_records(spark, data_dir), clients)
    firsts = keyed.first_per_key(
        matched, ["client_id"], ["seq", "client_code", "code_number"]
    )
    created = firsts.join(clients, "client_id", "left_anti")
    return created.selectExpr(
        "client_id", "seq", "client_code", "NOT client_id <=> code_number AS generated"
    )


def apply_site_defaults(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """The sites that a backfill inserts, in all columns of the master, for staff to complete."""
    sites = read_table(spark, data_dir, "site_master")
    inserted = new_sites(
        sites,
        compute_net_changes(
            prepare_for_merge(read_sites_with_location(spark, data_dir), run_date)
        ),
    )
    return sites.filter("false").unionByName(inserted, allowMissingColumns=True)
