"""Upsert points and ATMs into the site master, where they share one code namespace.

Site records do not need to be applied sequentially. A code's first record determines the insert-only columns,
and its latest records determine the updatable columns. Any number of cycles can therefore be merged with one
aggregation by code and one pass over the master.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold
from muster.operators.conform import is_ownerless
from muster.operators.joins import skew_safe_join, hint_sort_merge
from muster.operators.keyed import deduplicate_by_code
from muster.operators.pinning import materialize_with_count
from muster.operators.serials import allocate_serials
from muster.schemas import ATM, ATM_ADDRESS, POINT, SITE_CORE_COLUMNS, SITE_DEFAULTS
from muster.settings import Target

NAME_COLUMNS = ("name", "short_name", "billing_name")
LOCATION_COLUMNS = ("address", "branch_id", "city_id")
UPDATE_COLUMNS = (*NAME_COLUMNS, *LOCATION_COLUMNS, "active")

_NULL_LOCATION_SQL = (
    "CAST(NULL AS struct<address: string, branch_id: bigint, city_id: bigint>)"
)


def aggregate_stored_codes(
    sites: DataFrame, target: Target = Target(), **aggregates: str
) -> DataFrame:
    """Group the site master by ``code_key`` for joining, with the given SQL aggregates (default: ``stored_rows``)."""
    by_code = sites.filter("site_key IS NOT NULL").groupBy(
        fold("site_key", target.comparison).alias("code_key")
    )
    return hint_sort_merge(
        by_code.agg(*named_exprs(**(aggregates or {"stored_rows": "count(*)"})))
    )


def filter_new_sites(
    df: DataFrame, sites: DataFrame, target: Target = Target()
) -> DataFrame:
    """Return the rows whose code matches no existing site."""
    return skew_safe_join(
        df, aggregate_stored_codes(sites, target), "code_key", how="left_anti"
    )


def match_sites(
    records: DataFrame, sites: DataFrame, target: Target = Target()
) -> DataFrame:
    """Add each site record's merge ``action`` and the number of master rows it matches (``matched_rows``)."""
    code_occurrences = (
        records.filter(~is_ownerless())
        .select("code_key", "arrival")
        .unionByName(
            sites.select(fold("site_key", target.comparison).alias("code_key")),
            allowMissingColumns=True,
        )
    )
    code_stats = (
        code_occurrences.filter("code_key IS NOT NULL")
        .groupBy("code_key")
        .agg(
            *named_exprs(
                first_arrival="min(arrival)", stored_rows="count_if(arrival IS NULL)"
            )
        )
    )
    update_action = "CASE WHEN stored_rows > 0 THEN 'update_stored' WHEN arrival > first_arrival THEN 'update_new' END"
    match_count = "CASE action WHEN 'update_stored' THEN stored_rows WHEN 'update_new' THEN 1 ELSE 0 END"
    return (
        skew_safe_join(records, code_stats, "code_key")
        .withColumn(
            "action",
            F.coalesce(
                F.when(is_ownerless(), "skip"), F.expr(update_action), F.lit("insert")
            ),
        )
        .withColumn("matched_rows", F.expr(match_count))
        .drop("first_arrival", "stored_rows")
    )


def merge_sites(
    sites: DataFrame, records: DataFrame, target: Target = Target()
) -> DataFrame:
    """Upsert records, which must have ``added_on``, into the site master. Existing rows are never deleted or renumbered."""
    changes, change_count = materialize_with_count(compute_net_changes(records))
    inserts = new_sites(sites, changes, target, at_most=change_count)
    return apply_site_updates(sites, changes, target).unionByName(
        inserts, allowMissingColumns=True
    )


def new_sites(
    sites: DataFrame,
    changes: DataFrame,
    target: Target = Target(),
    at_most: int | None = None,
) -> DataFrame:
    """Build the rows to insert for net changes that match no existing site."""
    return apply_site_defaults(
        allocate_serials(filter_new_sites(changes, sites, target), sites, at_most),
        target,
    )


def compute_net_changes(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per code, with its first record's identity columns and the net change in ``effect``.

    Any record updates a site's name, only a point updates its location, and only an ATM reactivates it.
    """
    location = (
        f"struct({', '.join(LOCATION_COLUMNS)})"
        if "branch_id" in records.columns
        else _NULL_LOCATION_SQL
    )
    return deduplicate_by_code(
        records,
        first=(
            "arrival",
            "site_key",
            "client_id",
            "local_code",
            "site_type",
            "added_on",
        ),
        within=within,
        effect=f"""struct(
            max_by(name, arrival) AS name,
            max_by({location}, arrival) FILTER (WHERE site_type = {POINT}) AS place,
            any(site_type = {ATM}) AS reactivates)""",
    )


def apply_site_updates(
    sites: DataFrame, changes: DataFrame, target: Target = Target()
) -> DataFrame:
    """Apply net changes to every matching site. Nulls and fallback values also overwrite existing values."""
    updates = changes.filter("code_key IS NOT NULL").select("code_key", "effect")
    return (
        skew_safe_join(
            sites.withColumn("code_key", fold("site_key", target.comparison)),
            updates,
            "code_key",
        )
        .withColumns(
            {
                **{
                    name: F.expr(f"IF(effect IS NULL, {name}, effect.name)")
                    for name in NAME_COLUMNS
                },
                **{
                    name: F.expr(
                        f"IF(effect.place IS NULL, {name}, effect.place.{name})"
                    )
                    for name in LOCATION_COLUMNS
                },
                "active": F.expr("IF(effect.reactivates, true, active)"),
            }
        )
        .drop("code_key", "effect")
    )


def apply_site_defaults(
    new_sites: DataFrame, target: Target = Target(), extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map net changes with allocated serials to the master schema, omitting columns that default to null."""
    values = {
        **{name: F.col("effect.name") for name in NAME_COLUMNS},
        "address": F.expr(
            f"IF(effect.place IS NULL, '{ATM_ADDRESS}', effect.place.address)"
        ),
        "branch_id": F.expr(
            f"coalesce(effect.place.branch_id, {target.fallback_branch_id})"
        ),
        "city_id": F.expr(f"coalesce(effect.place.city_id, {target.fallback_city_id})"),
        "active": F.lit(True),
        **{name: F.lit(value) for name, value in SITE_DEFAULTS.items()},
    }
    return new_sites.withColumns(values).select(
        *extra_columns, *SITE_CORE_COLUMNS, *SITE_DEFAULTS
    )
