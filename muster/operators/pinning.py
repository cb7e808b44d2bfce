"""Materialize intermediate results to storage that survives executor loss."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation

from muster.functions.columns import named_exprs
from muster.sources.storage import ensure_checkpoint_dir
from muster.sources.tables import write_table

PARTITION_ROWS = 50_000


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Truncate lineage by checkpointing to shared storage, or by writing a table to ``scratch_dir`` if given.

    State carried between loop iterations must be written to a table. A checkpoint inherits its plan's size estimate,
    which each join multiplies, so after a few iterations the optimizer is dominated by big-integer arithmetic.
    """
    if scratch_dir:
        return write_table(df, scratch_dir, uuid.uuid4().hex)
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, scratch_dir: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, *named_exprs(**aggregates)), scratch_dir
    )
    return materialized, observation.get


def materialize_with_count(
    df: DataFrame, scratch_dir: str | None = None
) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        df, scratch_dir, rows_pinned="count(*)"
    )
    return materialized, metrics["rows_pinned"]


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow, materialized DataFrame by row count, since filtering leaves many nearly empty partitions."""
    return df.coalesce(1 + row_count // PARTITION_ROWS)
