"""Tests that corpus jobs with an equivalent DuckDB query return the same rows as that query."""

import random

import pytest

from muster.llm.jobs import benchmark_overlap, near_duplicates
from muster.llm.statements import BENCHMARK_OVERLAP_SQL, NEAR_DUPLICATES_SQL
from tests.compare import assert_rows_equal, run_sql
from tests.llm.corpora import make_edge_case_rows, generate_text, write_corpus


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    items = [
        (10, "two words"),
        (9, "WORDS"),
        (9, "one"),
        (None, "last"),
        (2, None),
        (3, generate_text(random.Random(0), 40)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=make_edge_case_rows(),
        benchmark=items * 2,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (benchmark_overlap, BENCHMARK_OVERLAP_SQL),
        (near_duplicates, NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark_overlap", "near_duplicates"],
)
def test_job_matches_duckdb_query(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    result = job(spark, data_dir)
    expected = run_sql(data_dir, sql)
    assert list(expected[0]) == result.columns
    assert_rows_equal(result, expected)
