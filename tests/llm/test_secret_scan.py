"""Tests for the secret scan against a Python regex reference, and for randomness test calibration. All keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from muster.llm.jobs import secret_report
from muster.llm.randomness import ALPHABETS, compute_fdr_cutoffs, run_randomness_tests
from tests.llm.corpora import frame, make_edge_case_rows, read_tuples, write_corpus

SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
NON_SECRET_TEXTS = (
    "Donaudampfschifffahrtsgesellschaft",
    "a" * 40,
    "0123456789" * 4,
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "docs/user-guide/getting-started/install",
    "MAXIMUM_NUMBER_OF_RETRIES_ALLOWED",
    "-" * 60,
    "deadbeef" * 8,
)


def brute_force_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in findings)
    spans = ",".join(span for *_, span in findings)
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def assert_matches_reference(spark, data_dir):
    def keep_regex_spans(row):
        return *row[:5], ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )

    expected = Counter(
        brute_force_scan(*row)
        for row in read_tuples(data_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(map(keep_regex_spans, secret_report(spark, data_dir).collect()))
        == expected
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)
    assert (
        secret_report(spark, sample_dir)
        .filter("n_assign + n_access + n_hex = 0 AND spans != ''")
        .count()
        == 0
    )


def test_near_miss_fragments_and_edge_case_rows(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "Api_Key", "ſecret", "=", ": ", " ", '"', "abc", "🏧", "\n"]
    fragments += ["AKIA", "Q7" * 5, "XY", "0f" * 15, "12"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    rows += [(400, "token=secret: abcdefghij"), (401, "é token=12345678 " * 5000)]
    assert_matches_reference(
        spark, write_corpus(tmp_path, documents=rows + make_edge_case_rows())
    )


def test_empty_table(spark, tmp_path):
    assert secret_report(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("encoding", ["decimal", "hex", "base32", "base62", "base64"])
def test_p_values_of_random_strings_are_roughly_uniform(spark, encoding):
    rng = random.Random(2)
    tokens = [("".join(rng.choices(ALPHABETS[encoding], k=200)),) for _ in range(600)]
    rows = run_randomness_tests(
        spark.createDataFrame(tokens, "token string"), "token"
    ).collect()
    assert sum(row.encoding == encoding for row in rows) > 590
    assert 3 < sum(row.p_value < 0.05 for row in rows) < 55
    assert 170 < sum(row.p_value < 0.5 for row in rows) < 340


def test_randomness_tests_skip_strings_matching_no_alphabet(spark):
    result_df = run_randomness_tests(
        spark.createDataFrame(
            [(None,), ("",), ("a",), ("a b",), ("añb",)], "token string"
        ),
        "token",
    )
    assert {row[1:] for row in result_df.collect()} == {(None, None)}


def test_fdr_cutoffs_match_benjamini_hochberg(spark):
    strata = {
        "steps up": [0.001, 0.028, 0.029, 0.2, 0.9],
        "first only": [0.004, 0.06],
        "none": [0.03, 0.5],
    }
    p_values_df = spark.createDataFrame(
        [(name, p) for name in strata for p in strata[name]],
        "name string, p_value double",
    )
    cutoffs = dict(compute_fdr_cutoffs(p_values_df, ["name"], 0.05).collect())
    assert cutoffs == pytest.approx({"steps up": 0.03, "first only": 0.025})
