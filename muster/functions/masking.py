"""Format log lines and mask sensitive values that must not be stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, to_column

# Fields whose quoted values are masked, in masking order, and the replacement text.
SENSITIVE_FIELDS = ("tax_identification", "client_code")
MASK = "***MASKED***"

# Unicode whitespace, plus the four separator characters that Python also treats as whitespace.
_SPACES = r"[\p{IsWhite_Space}\x1c-\x1f]*"


def format_log_line() -> Column:
    """Format a log record as ``2024-02-01 13:05:09,042 - [LEVEL] - logger - message``."""
    # date_format uses the session time zone and would shift a timestamp that falls in a daylight-saving gap.
    whole_seconds = F.expr("substring_index(CAST(ts AS string), '.', 1)")
    timestamp = F.concat(whole_seconds, F.date_format("ts", ",SSS"))
    return F.concat(
        timestamp,
        F.lit(" - ["),
        "level",
        F.lit("] - "),
        "logger",
        F.lit(" - "),
        "message",
    )


def mask_fields(line: ColumnOrName, fields: Sequence[str] = SENSITIVE_FIELDS) -> Column:
    """Mask each non-empty value written as ``'field': 'value'``."""
    masked = line = to_column(line)
    for field in fields:
        masked = F.regexp_replace(
            masked, rf"('\Q{field}\E':){_SPACES}'[^']+'", f"$1 '{MASK}'"
        )
    return F.when(line.contains("':"), masked).otherwise(line)


def count_unmasked_values(masked_line: ColumnOrName, field: str) -> Column:
    """Count a field's values that masking missed: unquoted, double-quoted or under a differently cased name."""
    leak_pattern = (
        rf"""(?i)\Q{field}\E['"]:\p{{IsWhite_Space}}*(?:[0-9]|['"][a-z0-9])"""
    )
    return F.regexp_count(masked_line, F.lit(leak_pattern))
