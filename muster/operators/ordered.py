"""Running aggregates over groups of any size.

A plain window sorts each group in one task, and one owner or worker can account for a third of a table. Groups with
more than ``WINDOW_ROWS`` rows are therefore range-partitioned into evenly sized slices. Each slice is scanned
independently, then combined with the aggregate of the group's preceding slices.

All functions require an ordering without ties. A first pass over the key columns detects large groups, and only
their rows are materialized. ``at_most`` makes that pass cheaper. It is either an upper bound on the row count, which
may rule out large groups, or a cheaper table whose groups are at least as large, such as the input's source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from muster.operators.joins import skew_safe_join, broadcast_if_small
from muster.operators.pinning import materialize, materialize_with_count

WINDOW_ROWS = 100_000

ColumnNames = Sequence[str]
RowCountBound = int | DataFrame | None


class _MergeableAggregate(NamedTuple):
    """An aggregate function and a function that merges two partial results, either of which may be null."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _MergeableAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
)
_MAX = _MergeableAggregate(F.max, F.greatest)
_MIN = _MergeableAggregate(F.min, F.least)


def number_rows(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    output_col: str,
    at_most: RowCountBound = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return sum_before(df, keys, order, F.lit(1), output_col, at_most).withColumn(
        output_col, F.expr(f"{output_col} + 1")
    )


def sum_before(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value: Column,
    output_col: str,
    at_most: RowCountBound = None,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 if there are none."""
    return _prefix_scan(
        df.withColumn(output_col, value), keys, order, output_col, _SUM, at_most
    )


def max_before(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value: Column,
    output_col: str,
    at_most: RowCountBound = None,
) -> DataFrame:
    """Add the maximum of ``value`` over the group's preceding rows.

    If ``value`` starts with the ordering columns, this is the nearest preceding non-null value.
    """
    return _prefix_scan(
        df.withColumn(output_col, value), keys, order, output_col, _MAX, at_most
    )


def min_after(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    value: Column,
    output_col: str,
    at_most: RowCountBound = None,
) -> DataFrame:
    """Add the minimum of ``value`` over the group's following rows. The counterpart of ``max_before``."""
    return _prefix_scan(
        df.withColumn(output_col, value),
        keys,
        [F.desc(column) for column in order],
        output_col,
        _MIN,
        at_most,
    )


def split_by_group_size(
    df: DataFrame, keys: ColumnNames, limit: int, at_most: RowCountBound
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups with at most ``limit`` rows and larger groups (``None`` if there are none)."""
    if isinstance(at_most, int) and at_most <= limit:
        return df, None
    count_source = at_most if isinstance(at_most, DataFrame) else df
    if not keys:
        return (df.filter("false"), df) if count_source.count() > limit else (df, None)
    large_group_sizes = count_source.groupBy(*keys).count().filter(f"count > {limit}")
    large_groups, group_count = materialize_with_count(
        large_group_sizes.select(F.struct(*keys).alias("_group"))
    )
    if not group_count:
        return df, None
    keyed, large_groups = df.withColumn("_group", F.struct(*keys)), broadcast_if_small(
        large_groups, group_count
    )
    return tuple(
        skew_safe_join(keyed, large_groups, "_group", how=how).drop("_group")
        for how in ("left_anti", "left_semi")
    )


def _prefix_scan(
    df: DataFrame,
    keys: ColumnNames,
    order: Sequence[str | Column],
    column: str,
    agg: _MergeableAggregate,
    at_most: RowCountBound,
) -> DataFrame:
    """Replace ``column`` with its aggregate over the group's preceding rows."""
    small_df, large_df = split_by_group_size(df, keys, WINDOW_ROWS, at_most)
    if large_df is None:
        return small_df.withColumn(
            column,
            agg.merge(
                agg.aggregate(column).over(_preceding_rows_window(keys, order)),
                F.lit(None),
            ),
        )

    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = materialize(
        large_df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = F.struct("_slice", *keys)
    # Only a slice's first group can start in an earlier slice, so this has at most one row per partition.
    slice_prefixes = (
        sliced.groupBy("_slice", *keys)
        .agg(agg.aggregate(column).alias(column))
        .select(
            slice_key.alias("_piece"),
            agg.aggregate(column)
            .over(_preceding_rows_window(keys, ["_slice"]))
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        sliced.unionByName(small_df, allowMissingColumns=True)
        .withColumns(
            {
                column: agg.aggregate(column).over(
                    _preceding_rows_window(["_slice", *keys], order)
                ),
                "_piece": slice_key,
            }
        )
        .join(F.broadcast(slice_prefixes), "_piece", "left")
        .withColumn(column, agg.merge(F.col(column), F.col("_carried")))
        .select(*df.columns)
    )


def _preceding_rows_window(
    keys: ColumnNames, order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
