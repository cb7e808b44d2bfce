"""Helpers for building test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally and that may also appear in caller input.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "path",
    "score",
    "label",
    "draw",
    "tile",
    "pos",
    "col",
    "size",
    "payload",
    "_hash",
    "count",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "...",
    "one",
    "ONE",
    "two words",
    "Ñandú İstanbul ΟΔΟΣ 🏧 漢字 e\u0301 \u0301a",
    "no\u00a0break\u2003and\x1cother\x0bspaces\x85here",
    "nul\x00byte\x00",
    "x" * 70_000,
    "again " * 30_000,
)

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def generate_text(rng, num_words, vocab_size=3000):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ("ka", "lo", "mi", "ne", "su", "tá", "re", "vo", "di", "pu")
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = ("".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks)
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id=10_000):
    """Return ``(doc_id, text)`` rows with edge-case texts, null, extreme and conflicting IDs, and a duplicate row."""
    normal_text = generate_text(random.Random(0), 40)
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return rows + [
        (None, None),
        (None, normal_text),
        (-5, normal_text),
        (-5, normal_text),
        (-5, "another text"),
        (2**63 - 1, "last"),
    ]


def frame(spark, rows, schema="doc_id long, text string", clashing=True):
    """Create a DataFrame, by default adding columns whose names conflict with the operators' internal columns."""
    extra_cols = (
        [f"'mine' AS {name}" for name in CONFLICTING_COLUMN_NAMES] if clashing else []
    )
    return spark.createDataFrame(rows, schema).selectExpr("*", *extra_cols)


def write_corpus(folder, **tables):
    """Write all corpus tables from tuples and return the folder path. Omitted tables are written empty."""
    for table, column_types in _SCHEMAS.items():
        rows = [dict(zip(column_types, row)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(column_types)),
            folder / f"{table}.parquet",
        )
    return str(folder)


def read_tuples(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
