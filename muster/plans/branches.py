"""Data quality checks for the branch lookup, which silently falls back to a default for unmatched names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.lookups import build_name_lookup, lookup_branch_and_city
from muster.operators.similarity import nearest_names
from muster.plans.staged import point_records
from muster.sources.tables import read_lookups, read_table


def branch_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and the branch and city match counts for each normalized branch name in the point feed."""
    points = point_records(spark, data_dir)
    name_counts = points.groupBy(fold("branch").alias("branch")).agg(
        *named_exprs(records="count(*)")
    )
    resolved = lookup_branch_and_city(name_counts, *read_lookups(spark, data_dir))
    share = (F.col("records") / points.select(F.count("*")).scalar()).alias("share")
    return resolved.select(
        "branch_key",
        "records",
        share,
        "branch_matches",
        "city_matches",
        "branch_id",
        "city_id",
    )


def branch_name_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest branch within ``max_edits``, if any, for each point record with an unmatched branch name."""
    branches = read_table(spark, data_dir, "branches")
    branch_names = materialize_join_side(
        build_name_lookup(branch=branches).select("branch_key", "branch_id")
    )
    source_names = (
        point_records(spark, data_dir)
        .select("seq", fold("branch").alias("text"))
        .filter("text != ''")
    )
    unmatched = skew_safe_join(
        source_names, branch_names.toDF("text", "id"), "text", how="left_anti"
    )
    suggestions = nearest_names(
        unmatched.select("text").distinct(), branch_names.toDF("name", "id"), max_edits
    )
    return skew_safe_join(unmatched, suggestions, "text").selectExpr(
        "seq", "text AS branch_key", "id AS suggested_id", "edits"
    )
