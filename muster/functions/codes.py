"""Parse site codes, normally formatted as ``<client id>-<local code>``, and derive their owning clients.

Arguments are column names. All functions except ``code_key`` expect values already truncated to column width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.text import truncate_text, fold, integer
from muster.schemas import CODE_WIDTH


def code_key(raw_code: str) -> Column:
    """Normalize a feed code into the join key used to match other codes and stored keys."""
    return fold(truncate_text(raw_code, CODE_WIDTH))


def code_prefix(code: str) -> Column:
    """Parse the integer before the first dash. Returns null if there is no dash or the prefix is not an integer."""
    return F.when(
        F.expr(f"contains({code}, '-')"), integer(f"substring_index({code}, '-', 1)")
    )


def local_code(code: str) -> Column:
    """Return the substring after the first dash, or the whole code if there is no dash."""
    return F.expr(f"substring({code}, instr({code}, '-') + 1)")


def point_owner(code: str) -> Column:
    """Return a point's client id from its code prefix: null if the prefix is invalid, 0 if there is no prefix."""
    return F.coalesce(code_prefix(code), F.expr(f"IF(contains({code}, '-'), NULL, 0)"))


def atm_owner(code: str, client_code: str) -> Column:
    """Return an ATM's client id from ``client_code``, falling back to the code prefix and then to client 0.

    Returns null if there is neither a valid client code nor a dash in the code. The target rejects such ATMs.
    """
    return F.coalesce(
        integer(client_code),
        code_prefix(code),
        F.expr(f"IF(NOT contains({code}, '-'), NULL, 0)"),
    )
