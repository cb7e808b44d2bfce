"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.operators.pinning import materialize_with_metrics

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to a lookup table with one row per key.

    Spark broadcasts ``lookup`` if its measured size is small. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only when both sides come directly from a shuffle and nothing downstream reuses their
    partitioning. An aggregation on the same key, before or after the join, would prevent that. Adding the key's
    hash to the join keys gives the join its own partitioning, so it can always be split.
    """
    key_hash = F.xxhash64(*join_keys)
    joined = df.withColumn("_hash", key_hash).join(
        lookup.withColumn("_hash", key_hash), ["_hash", *join_keys], how
    )
    return joined.drop("_hash")


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with a stored table.

    Spark estimates a narrow projection of a wide table as a small fraction of its compressed file size, and would
    otherwise broadcast millions of keys.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast by row count, since Spark cannot estimate materialized sizes. Assumes bounded row width."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def hint_broadcast_or_sort_merge(df: DataFrame, row_count: int) -> DataFrame:
    """Like ``broadcast_if_small``, but hint sort-merge for larger inputs instead of relying on Spark's estimate."""
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else hint_sort_merge(df)


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize a join side that is expected to be small, and hint a broadcast if it fits the row and byte limits."""
    size_exprs = (
        f"zeroifnull(sum(octet_length(string(`{name}`))))" for name in df.columns
    )
    materialized, metrics = materialize_with_metrics(
        df, count="count(*)", bytes=" + ".join(size_exprs)
    )
    return (
        broadcast_if_small(materialized, metrics["count"])
        if metrics["bytes"] <= BROADCAST_BYTES
        else materialized
    )
