"""Strict JSON parsing built on ``from_json``.

Spark's parser is too lenient for a consumer of the API: it ignores trailing content after the first value, returns
strings and other types as indistinguishable text, and reformats numbers. These expressions work around those
limitations without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from muster.functions.columns import ColumnOrName, to_column, once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# A regex cannot balance brackets, so the pattern is unrolled once per nesting level. Most payloads fit within this
# depth. Deeper ones are split by counting brackets, since compiling a deeply nested regex overflows the stack.
_TYPICAL_NESTING_DEPTH = 4
_REFORMATTABLE_VALUE_PATTERN = r":\s*+(?:[\[{]|-0|-?[0-9]++[.eE])"


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value."""
    sentinel = F.xxhash64(text).cast("string")
    return _parse_with_sentinel(
        text, "string", sentinel, sentinel, lambda _: F.lit(True)
    ).isNotNull()


def array_length(text: ColumnOrName) -> Column:
    """Return the number of elements if the text is exactly one JSON array, otherwise null."""
    sentinel = F.array(F.xxhash64(text).cast("string"))
    return _parse_with_sentinel(
        text, "array<string>", F.to_json(sentinel), sentinel, F.array_size
    )


def extract_array_elements(text: ColumnOrName, length: ColumnOrName) -> Column:
    """Extract the raw text of each element from a valid JSON array of known length."""
    nested_pattern = (
        rf'|[\[{{](?:[^"\[\]{{}}]++|"{_STRING_CONTENT}"' * _TYPICAL_NESTING_DEPTH
        + r")*+[\]}]" * _TYPICAL_NESTING_DEPTH
    )
    fast_path = F.regexp_extract_all(
        text,
        F.lit(rf'\G\s*+[\[,]\s*+([^"\[\]{{\s,]++|"{_STRING_CONTENT}"{nested_pattern})'),
        1,
    )
    # Each piece starts at a bracket or comma outside a string literal.
    pieces = F.regexp_extract_all(
        text, F.lit(rf'[\[\]{{}},](?:[^"\[\]{{}},]++|"{_STRING_CONTENT}")*+'), 0
    )
    fallback = once(pieces, _join_elements)
    return once(
        fast_path,
        lambda matches: F.when(F.size(matches) == to_column(length), matches).otherwise(
            fallback
        ),
    )


def extract_members(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a valid JSON object as a struct, with null for missing members.

    Strings are decoded and other values are returned as compact JSON. Numbers keep their original formatting. The
    parser only preserves it for integers, so numbers are quoted before parsing in objects that may contain other
    numbers or nested values.
    """
    parsed = F.from_json(text, ", ".join(f"{key} string" for key in keys))
    number_pattern = rf'\G((?:[^-"0-9]++|"{_STRING_CONTENT}")*+)([-+.0-9eE]++)'
    tagged_json = F.regexp_replace(_tag_strings(text), number_pattern, '$1"n$2"')
    tagged = F.from_json(tagged_json, ", ".join(f"s{key} string" for key in keys))
    untagged = once(
        tagged,
        lambda members: F.transform(
            F.array(*(members[f"s{key}"] for key in keys)), _strip_tags
        ),
    )
    lossless = once(
        untagged,
        lambda values: F.struct(*(values[i].alias(key) for i, key in enumerate(keys))),
    )
    return F.when(
        to_column(text).rlike(_REFORMATTABLE_VALUE_PATTERN), lossless
    ).otherwise(parsed)


def blank_string_values(text: ColumnOrName) -> Column:
    """Empty every non-key string in valid JSON, so that records with the same structure usually become identical."""
    prefix_pattern = rf'\G((?:[^"]++|"{_STRING_CONTENT}"\s*+:)*+)'
    return F.regexp_replace(text, f'{prefix_pattern}"{_STRING_CONTENT}"', '$1""')


def parse_tagged_members(text: ColumnOrName) -> Column:
    """Parse a valid JSON object into a map, prefixing every key and string value with the type tag ``s``.

    The tag distinguishes the string "1" from the number 1. Duplicate keys are preserved, in order.
    """
    return F.from_json(_tag_strings(text), "map<string,string>")


def untag(tagged: ColumnOrName) -> Column:
    return F.substr(tagged, F.lit(2))


def tagged_type(tagged: ColumnOrName) -> Column:
    """Return the JSON type of a value from ``parse_tagged_members``."""
    first_char = F.substring(tagged, 1, 1)
    return (
        F.when(first_char == "s", "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _join_elements(pieces: Column) -> Column:
    """Reassemble the pieces of a non-empty JSON array into its top-level elements."""

    def join_range(start: Column, end: Column) -> Column:
        joined = F.array_join(F.slice(pieces, start + 1, end - start), "")
        return F.btrim(F.substr(joined, F.lit(2)), F.lit(" \t\r\n"))

    def split_at(offsets: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(offsets) - 1),
            lambda i: join_range(offsets[i - 1], offsets[i]),
        )

    return once(
        F.concat(
            F.array(F.lit(0)),
            _top_level_comma_positions(pieces),
            F.array(F.size(pieces) - 1),
        ),
        split_at,
    )


def _top_level_comma_positions(pieces: Column) -> Column:
    """Return the indices of the pieces that start with a comma at nesting depth 1.

    Filtering lowers a piece's index by the number of pieces removed before it, which gives the bracket counts
    without a running sum.
    """
    delimiters = F.transform(
        pieces,
        lambda piece, i: F.struct(
            F.substring(piece, 1, 1).alias("sign"), i.alias("at")
        ),
    )
    non_opening = F.filter(
        delimiters, lambda delimiter: ~delimiter["sign"].isin("[", "{")
    )
    with_open_count = F.transform(
        non_opening,
        lambda delimiter, i: delimiter.withField("opened", delimiter["at"] - i),
    )
    commas = F.filter(with_open_count, lambda delimiter: delimiter["sign"] == ",")

    def is_top_level(comma: Column, i: Column) -> Column:
        close_count = comma["at"] - i - comma["opened"]
        return comma["opened"] - close_count == 1

    return F.filter(commas, is_top_level)["at"]


def _tag_strings(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, f'"({_STRING_CONTENT})"', '"s$1"')


def _strip_tags(tagged: Column) -> Column:
    """Remove the string (``s``) and number (``n``) type tags from a parsed value."""
    compact = F.regexp_replace(
        tagged, f'(")s({_STRING_CONTENT}")|"n([^"]++)"', "$1$2$3"
    )
    # The parser emits emoji and similar as escaped surrogates. Escape everything else and reparse to decode only those.
    pairs_escaped = F.replace(compact, F.lit(r"\\"), F.lit(r"\u005c" * 2))
    escaped = F.regexp_replace(pairs_escaped, r"\\(?!u005c|uD)", r"\\u005c")
    quoted = F.concat(
        F.lit('["'), F.replace(escaped, F.lit('"'), F.lit(r"\"")), F.lit('"]')
    )
    is_scalar = F.substring(tagged, 1, 1).isin("s", "n")
    return F.when(is_scalar, untag(tagged)).otherwise(
        F.from_json(quoted, "array<string>")[0]
    )


def _parse_with_sentinel(
    text: ColumnOrName,
    schema: str,
    sentinel_json: Column,
    sentinel: Column,
    func: Callable[[Column], Column],
) -> Column:
    """Parse ``[text, sentinel]`` and apply ``func`` to the first value if the sentinel immediately follows it.

    The sentinel is a hash of the text, so the input cannot forge it.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel_json, F.lit("]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return once(
        parsed,
        lambda pair: F.when(
            (F.array_size(pair) == 2) & (F.get(pair, 1) == sentinel),
            func(F.get(pair, 0)),
        ),
    )
