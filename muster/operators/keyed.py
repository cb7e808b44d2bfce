"""Deduplication by key. Uses aggregations so that hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs


def first_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "arrival"
) -> DataFrame:
    """Return the given columns from the first row for each key, including null values."""
    return _select_row_per_key(
        df, keys, f"min_by(struct({', '.join(columns)}), {order})"
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "arrival"
) -> DataFrame:
    """Return the given columns from the last row for each key, including null values."""
    return _select_row_per_key(
        df, keys, f"max_by(struct({', '.join(columns)}), {order})"
    )


def deduplicate_by_code(
    feed: DataFrame,
    first: Sequence[str],
    last: Sequence[str] = (),
    within: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Deduplicate records by ``code_key`` and any additional ``within`` columns.

    The ``first`` columns come from the earliest record by ``arrival`` and the ``last`` columns from the latest.
    Pass additional SQL aggregates as keyword arguments. Records with a null code are never merged.
    """
    row_exprs = {"_first": f"min_by(struct({', '.join(first)}), arrival)"}
    if last:
        row_exprs["_last"] = f"max_by(struct({', '.join(last)}), arrival)"
    return (
        feed.groupBy(
            "code_key",
            *within,
            *named_exprs(_uncoded="IF(code_key IS NULL, arrival, NULL)"),
        )
        .agg(*named_exprs(**row_exprs, **aggregates))
        .select(
            "code_key", *within, *(f"{alias}.*" for alias in row_exprs), *aggregates
        )
    )


def mark_latest_cycle(records: DataFrame) -> DataFrame:
    """Add ``is_latest``, which is true for records with the feed's highest ``cycle_no``."""
    return records.withColumn(
        "is_latest", F.col("cycle_no") == records.select(F.max("cycle_no")).scalar()
    )


def _select_row_per_key(df: DataFrame, keys: Sequence[str], row_expr: str) -> DataFrame:
    return df.groupBy(*keys).agg(*named_exprs(_row=row_expr)).select(*keys, "_row.*")
