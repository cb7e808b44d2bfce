"""Conform raw feed records to the values stored in the master tables.

Conforming also adds ``arrival``, the sort key for feed order: by cycle, then points before ATMs, then by
``seq``. Merges depend on that column and never on the physical order of rows. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.codes import atm_owner, code_prefix, local_code, point_owner
from muster.functions.text import truncate_text, fold, integer
from muster.schemas import ACRONYM_WIDTH, ATM, FEEDS, POINT
from muster.settings import Target

# Document types of the client master, and the identification type that marks a person.
FIRM, PERSON = 1, 2
PERSON_IDENTIFICATION = "CC"
# Every synced client gets this type, regardless of the source value.
CLIENT_TYPE = 1

SITE_CODE_FIELDS = ("code", "internal_code", "client_code")


def truncate_to_widths(feed: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Truncate text columns to the target's column widths. Truncation is silent and happens before any matching."""
    return feed.withColumns(
        {
            field: truncate_text(field, widths[field])
            for field in feed.columns
            if field in widths
        }
    )


def conform_clients(feed: DataFrame, target: Target = Target()) -> DataFrame:
    """Add ``code_number`` and the client master's value columns."""
    id_type = fold("identification_type", target.comparison)
    person_id_type = fold(F.lit(PERSON_IDENTIFICATION), target.comparison)
    return truncate_to_widths(feed, FEEDS["clients"].widths).withColumns(
        {
            "arrival": F.struct("cycle_no", "seq"),
            "code_number": integer("client_code"),
            "name": F.col("commercial_name"),
            "legal_name": F.col("business_name"),
            "acronym": truncate_text("acronym", ACRONYM_WIDTH),
            "doc_type": F.when(id_type == person_id_type, PERSON).otherwise(FIRM),
            "doc_number": integer("tax_identification"),
            "client_type": F.lit(CLIENT_TYPE),
            "active": F.col("is_active"),
        }
    )


def conform_sites(records: DataFrame, target: Target = Target()) -> DataFrame:
    """Add site identifier columns to records whose ``entity`` is points or ATMs. They are null for other entities.

    The columns are ``site_type``, ``site_key`` (the stored code), ``code_key`` (the normalized join key),
    ``client_id`` and ``local_code``.
    """
    missing_cols = {
        field: F.expr("string(NULL)")
        for field in SITE_CODE_FIELDS
        if field not in records.columns
    }
    truncated = truncate_to_widths(
        records, FEEDS["points"].widths | FEEDS["atms"].widths
    ).withColumns(missing_cols)
    keyed = truncated.withColumns(
        {
            "site_type": _by_entity(F.lit(POINT), F.lit(ATM)),
            "site_key": _by_entity(F.col("code"), F.col("internal_code")),
            "client_id": _by_entity(
                point_owner("code"), atm_owner("internal_code", "client_code")
            ),
        }
    )
    return keyed.withColumns(
        {
            "arrival": F.struct("cycle_no", "site_type", "seq"),
            "code_key": fold("site_key", target.comparison),
            "local_code": local_code("site_key"),
        }
    )


def split_point_codes(feed: DataFrame) -> DataFrame:
    """Conform a feed of points, deriving both the owner and the local code from ``code``."""
    return conform_sites(feed.withColumn("entity", F.lit("points")))


def resolve_atm_owners(feed: DataFrame) -> DataFrame:
    """Conform a feed of ATMs, adding ``owner_source`` to record how each owner was resolved."""
    source = (
        F.when(F.isnotnull(integer("client_code")), "client_code")
        .when(F.isnotnull(code_prefix("site_key")), "prefix")
        .otherwise(F.expr("IF(client_id IS NULL, 'ownerless', 'default')"))
    )
    return conform_sites(feed.withColumn("entity", F.lit("atms"))).withColumn(
        "owner_source", source
    )


def union_sites(points: DataFrame, atms: DataFrame) -> DataFrame:
    """Union points and ATMs into one feed, filling missing columns with nulls."""
    return points.unionByName(atms, allowMissingColumns=True)


def is_ownerless() -> Column:
    """Return whether a conformed record is an ATM without an owner. Unlike an ownerless point, it cannot be stored."""
    return F.expr(f"site_type = {ATM} AND client_id IS NULL")


def _by_entity(point_value: Column, atm_value: Column) -> Column:
    return F.when(F.expr("entity = 'points'"), point_value).when(
        F.expr("entity = 'atms'"), atm_value
    )
