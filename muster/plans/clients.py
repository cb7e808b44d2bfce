"""Jobs that merge the staged client feed into the client master, or preview that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muster.functions.columns import named_exprs
from muster.operators import client_merge
from muster.operators.client_merge import diff_clients, explain_matches, merge_clients
from muster.operators.pinning import materialize
from muster.plans.staged import read_client_records
from muster.schemas import CLIENT_VALUE_COLUMNS
from muster.sources.tables import read_table, write_table


def conform_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each raw client record to the client master's value columns."""
    return read_client_records(spark, data_dir).select(
        "seq", "code_number", *CLIENT_VALUE_COLUMNS
    )


def match_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing or new client id that each record resolves to, with the match rule applied."""
    clients = read_table(spark, data_dir, "client_master")
    records = read_client_records(spark, data_dir).select(
        "arrival", "code_number", "doc_number"
    )
    matches = explain_matches(client_merge.match_clients(records, clients), clients)
    return matches.select("arrival.seq", "client_id", "match_rule")


def upsert_clients(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert all staged cycles as one feed and write the resulting client master."""
    merged = merge_clients(
        read_table(spark, data_dir, "client_master"),
        read_client_records(spark, data_dir),
    )
    return write_table(merged, out, "client_master")


def client_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and return the clients it would insert or update, with the changed columns."""
    clients = read_table(spark, data_dir, "client_master")
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in CLIENT_VALUE_COLUMNS
    )
    return diff_clients(
        clients, merge_clients(clients, read_client_records(spark, data_dir))
    ).select(
        "client_id",
        *named_exprs(
            action="IF(old IS NULL, 'insert', 'update')",
            changed_fields=f"IF(old IS NULL, NULL, concat_ws(',', {changed_columns_sql}))",
            old_doc_number="old.doc_number",
            new_doc_number="new.doc_number",
        ),
    )


def client_rerun_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that reloading the same feed would insert or update. The client merge is not idempotent."""
    records = read_client_records(spark, data_dir)
    first_merge = materialize(
        merge_clients(read_table(spark, data_dir, "client_master"), records)
    )
    return diff_clients(first_merge, merge_clients(first_merge, records)).select(
        "client_id",
        *named_exprs(
            drift="IF(old IS NULL, 'inserted', 'changed')",
            old_name="old.name",
            new_name="new.name",
            old_doc_number="old.doc_number",
            new_doc_number="new.doc_number",
        ),
    )


def client_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master clients matched by multiple source clients in one cycle, e.g. due to shared or blank tax ids."""
    matched = client_merge.match_clients(
        read_client_records(spark, data_dir),
        read_table(spark, data_dir, "client_master"),
    )
    return (
        matched.groupBy("cycle_no", "client_id")
        .agg(
            *named_exprs(
                records="count(*)",
                codes="count(DISTINCT code_number)",
                winning_seq="max(seq)",
                winning_code="max_by(code_number, seq)",
            )
        )
        .filter("codes > 1")
    )
