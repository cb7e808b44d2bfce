"""Split a task's stream of items into size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Item = TypeVar("Item")

BATCH_BYTES = 4 << 20


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, flushing each once its total size reaches or exceeds ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting in small slices because a batch may contain many large values."""
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batch_by_size(
        rows, lambda row: sum(map(_estimate_size, row)), BATCH_BYTES
    ):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows), schema.types)), schema=schema
        )


def _estimate_size(value: object) -> int:
    return 32 + (
        len(value) if isinstance(value, (bytes, str)) else getattr(value, "nbytes", 0)
    )
