"""Helpers for comparing job output with expected rows, ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from muster.sources.tables import table_path


def load(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = conn.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that ``df`` has exactly the expected rows, including duplicates. Extra keys in the dicts are ignored."""
    actual_counts, expected_counts = (
        Counter(_normalize_row(row, df.columns) for row in rows)
        for rows in (collect_dicts(df), expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{df.columns}\nunexpected {unexpected[:4]}\nmissing {missing[:4]}"


def _normalize_row(row, columns):
    return tuple(
        round(row[name], 9) if isinstance(row[name], float) else row[name]
        for name in columns
    )
