"""Resolve a point's branch name against the lookup tables. Lookups never duplicate input rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold
from muster.operators.conform import split_point_codes
from muster.operators.joins import skew_safe_join
from muster.settings import Target


def build_name_lookup(target: Target = Target(), **lookups: DataFrame) -> DataFrame:
    """Combine ``(id, name)`` tables, passed as ``kind=table``, into one row per normalized name (``branch_key``).

    ``<kind>_id`` is the lowest id with that name in a table, and ``<kind>_matches`` is the number of matching rows.
    """
    name_tables = (table.toDF(kind, "name") for kind, table in lookups.items())
    min_id_exprs = {f"{kind}_id": f"min({kind})" for kind in lookups}
    match_count_exprs = {f"{kind}_matches": f"count({kind})" for kind in lookups}
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), name_tables)
        .filter("name IS NOT NULL")
        .groupBy(fold("name", target.comparison).alias("branch_key"))
        .agg(*named_exprs(**min_id_exprs, **match_count_exprs))
    )


def lookup_branch_and_city(
    points: DataFrame, branches: DataFrame, cities: DataFrame, target: Target = Target()
) -> DataFrame:
    """Look up each row's truncated ``branch`` in the branch and city tables, each with its own fallback id.

    Source records have no city field, so the city is matched on the branch name.
    """
    keyed = points.withColumn("branch_key", fold("branch", target.comparison))
    joined = skew_safe_join(
        keyed, build_name_lookup(target, branch=branches, city=cities), "branch_key"
    )
    defaults = {
        "branch_id": target.fallback_branch_id,
        "city_id": target.fallback_city_id,
    }
    defaults |= {"branch_matches": 0, "city_matches": 0}
    return joined.withColumns(
        {name: F.expr(f"coalesce({name}, {value})") for name, value in defaults.items()}
    )


def resolve_points(
    feed: DataFrame, branches: DataFrame, cities: DataFrame
) -> DataFrame:
    """Conform a feed of points and add their branch and city."""
    return lookup_branch_and_city(split_point_codes(feed), branches, cities)
