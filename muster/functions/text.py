"""String truncation, comparison and casting that match the target system's behavior."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, to_column, once
from muster.settings import ACCENT_INSENSITIVE, CASE_INSENSITIVE, CASE_SENSITIVE

_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def truncate_text(text: str, width: int) -> Column:
    """Truncate a string, given as a column name or SQL expression, to ``width`` code points."""
    # Nearly all values fit, and checking the byte length avoids decoding or copying them.
    return F.expr(
        f"IF(octet_length({text}) > {width}, substring({text}, 1, {width}), {text})"
    )


def fold(text: ColumnOrName, comparison: str = CASE_INSENSITIVE) -> Column:
    """Normalize text for comparison. By default, case and trailing spaces are ignored but accents are significant."""
    if comparison == ACCENT_INSENSITIVE:
        # Spark has no function for canonical decomposition, but it ships with ICU.
        icu_args = (
            F.lit("com.ibm.icu.text.Normalizer"),
            F.lit("decompose"),
            text,
            F.lit(False),
        )
        text = F.regexp_replace(
            F.when(F.isnotnull(text), F.java_method(*icu_args)),
            r"[\x{300}-\x{36f}]",
            "",
        )
    return F.rtrim(text) if comparison == CASE_SENSITIVE else F.lower(F.rtrim(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(F.lower(F.trim(text)), " {2,}", " ")


def integer(text: str) -> Column:
    """Parse a string, given as a column name or SQL expression, as a signed 32-bit integer. Returns a bigint or null.

    Surrounding spaces are allowed. An empty string or a bare sign parses as 0; fractions, exponents and check digits
    yield null.
    """
    return F.expr(rf"""bigint(CASE
            WHEN {text} RLIKE r'\A *[+-]?[0-9]+ *\z' THEN try_cast({text} AS int)
            WHEN trim({text}) IN ('', '+', '-') THEN 0 END)""")


def is_uuid(text: ColumnOrName) -> Column:
    return to_column(text).rlike(_UUID)


def flag(text: ColumnOrName) -> Column:
    """Parse a boolean from case-insensitive 'true' or 'false', or from digits (only zero is false). Otherwise null."""
    text = to_column(text)
    return F.when(text.rlike(r"(?i)\A(?:false|0+)\z"), False).when(
        text.rlike(r"(?i)\A(?:true|[0-9]+)\z"), True
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two sets, or null if both are empty."""

    def similarity(sets: Column) -> Column:
        intersection = F.array_intersect(sets[0], sets[1])
        union = F.array_union(sets[0], sets[1])
        return F.try_divide(F.array_size(intersection), F.array_size(union))

    return once(F.array(left, right), similarity)
