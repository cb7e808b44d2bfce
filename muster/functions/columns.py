"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def named_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def once(costly: Column, use: Callable[[Column], Column]) -> Column:
    """Return ``use(costly)``, evaluating ``costly`` once. The optimizer would otherwise inline it at each reference."""
    return F.transform(F.array(costly), use)[0]
