"""Client identity audits: lost or shared document numbers, and duplicate clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import normalize_text
from muster.operators.components import aggregate_components
from muster.operators.joins import skew_safe_join
from muster.operators.similarity import similar_pairs
from muster.plans.staged import read_client_records
from muster.schemas import PLACEHOLDER_DOCUMENTS
from muster.sources.tables import read_table


def tax_id_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client records whose tax id is lost in the integer cast, with the document number they overwrite."""
    cause_expr = """CASE
        WHEN tax_id IN ('', '+', '-') THEN 'blank'
        WHEN tax_id RLIKE r'\\A[0-9]+-[0-9]\\z' THEN 'check_digit'
        WHEN tax_id RLIKE r'\\A[0-9]{1,3}(\\.[0-9]{3})+\\z' THEN 'dots'
        WHEN tax_id RLIKE r'\\A[+-]?[0-9]+\\z' THEN 'too_large'
        ELSE 'other' END"""
    repaired_expr = """CASE cause
        WHEN 'check_digit' THEN substring_index(tax_id, '-', 1)
        WHEN 'dots' THEN replace(tax_id, '.', '') END"""
    losses = (
        read_client_records(spark, data_dir)
        .withColumn("tax_id", F.trim("tax_identification"))
        .filter("tax_id IN ('', '+', '-') OR tax_id IS NOT NULL AND doc_number IS NULL")
        .select(
            "seq", "code_number", *named_exprs(cause=cause_expr, repaired=repaired_expr)
        )
    )
    master_documents = read_table(spark, data_dir, "client_master").select(
        *named_exprs(code_number="client_id", stored_doc_number="doc_number")
    )
    return skew_safe_join(losses, master_documents, "code_number").drop("code_number")


def consolidate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map clients sharing a non-placeholder document number to the surviving client, and count the sites to move.

    The survivor is the lowest client id, which is the one that document matching selects.
    """
    site_counts = (
        read_table(spark, data_dir, "site_master")
        .groupBy("client_id")
        .agg(*named_exprs(sites="count(*)"))
    )
    clients = (
        read_table(spark, data_dir, "client_master")
        .filter(~F.col("doc_number").isin(*PLACEHOLDER_DOCUMENTS))
        .join(site_counts, "client_id", "left")
        .fillna({"sites": 0})
    )
    groups = clients.groupBy("doc_number").agg(
        *named_exprs(
            survivor_id="min(client_id)",
            group_size="count(*)",
            survivor_name="min_by(name, client_id) FILTER (WHERE name IS NOT NULL)",
            group_sites="sum(sites)",
        )
    )
    return skew_safe_join(
        clients, groups.filter("group_size > 1"), "doc_number", how="inner"
    ).selectExpr(
        "client_id",
        "doc_number",
        "survivor_id",
        "group_size",
        "survivor_name",
        "IF(client_id = survivor_id, 0, sites) AS sites_to_move",
        "group_sites",
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of client ids linked by document number, whose records can overwrite each other."""
    master_edges = read_table(spark, data_dir, "client_master").selectExpr(
        "client_id", "doc_number", "0 AS records"
    )
    feed_edges = (
        read_client_records(spark, data_dir)
        .filter("code_number IS NOT NULL")
        .selectExpr("code_number AS client_id", "doc_number", "1 AS records")
    )
    edges = (
        master_edges.unionByName(feed_edges)
        .groupBy("client_id", "doc_number")
        .agg(*named_exprs(records="sum(records)"))
    )
    components = aggregate_components(
        edges,
        "client_id",
        "doc_number",
        group_id="min(client_id)",
        records="sum(records)",
    )
    return components.select(
        "client_id",
        "group_id",
        *named_exprs(
            group_ids="members", group_documents="links", group_records="records"
        ),
    )


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match master clients on legal name to find duplicate pairs that document matching misses."""
    clients = read_table(spark, data_dir, "client_master")
    normalized_names = clients.select(
        normalize_text("legal_name").alias("text"),
        *named_exprs(item="struct(client_id, doc_number)"),
    )
    return similar_pairs(normalized_names).selectExpr(
        "left.client_id AS left_id",
        "right.client_id AS right_id",
        "similarity",
        "(left.doc_number = right.doc_number) IS TRUE AS same_document",
    )
