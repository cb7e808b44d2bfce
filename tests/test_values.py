"""Tests for scalar column functions using literal inputs."""

from datetime import datetime

import pytest

from muster.functions import codes, json_text, masking, text
from muster.operators.conform import split_point_codes
from tests.made_up import MALFORMED_BODIES, EMPTY_OR_NON_ARRAY_BODIES


def assert_cases(spark, column_fn, cases):
    """Check ``column_fn`` against ``cases``, which maps an argument or argument pair to the expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in "ab"[: len(rows[0])])
    )
    assert (
        dict(
            zip(cases, (row[0] for row in df.select(column_fn(*df.columns)).collect()))
        )
        == cases
    )


def test_integer_parsing(spark):
    valid_cases = {
        " 12 ": 12,
        "+007": 7,
        "-5": -5,
        "": 0,
        "  ": 0,
        " - ": 0,
        "2147483647": 2**31 - 1,
        "0" * 60 + "1": 1,
    }
    invalid_inputs = (
        None,
        "7.0",
        "8e8",
        "61-4",
        "2147483648",
        "-2147483649",
        "\t1",
        "1\n",
        "- 1",
        "٣",
        "0x1",
    )
    assert_cases(spark, text.integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_normalization_ignores_only_case_and_trailing_spaces(spark):
    assert_cases(spark, text.fold, {" BOGOTÁ  ": " bogotá", "A\t": "a\t", None: None})


def test_truncation_counts_code_points(spark):
    assert_cases(spark, lambda value: text.truncate_text(value, 2), {"🏧é!": "🏧é"})


def test_flag_parsing(spark):
    valid_cases = {"TRUE": True, "False": False, "1": True, "020": True, "00": False}
    assert_cases(
        spark,
        text.flag,
        valid_cases | dict.fromkeys((None, "", "yes", " true", "-1", "1.0")),
    )


def test_point_owners(spark):
    assert_cases(
        spark,
        codes.point_owner,
        {"88-PRA11": 88, "7-A-B": 7, "PRA11": 0, "X-9": None, "-9": 0, None: 0},
    )


def test_dash_beyond_max_code_length_is_ignored(spark):
    feed_df = spark.createDataFrame(
        [(1, 1, "X" * 50 + "-1")], "cycle_no bigint, seq bigint, code string"
    )
    assert split_point_codes(feed_df).first().client_id == 0


def test_local_codes(spark):
    assert_cases(
        spark,
        codes.local_code,
        {"7-A-B": "A-B", "PRA11": "PRA11", "88-": "", None: None},
    )


def test_atm_owners(spark):
    cases = {
        ("1-1085", None): 1,
        ("1-1085", "5"): 5,
        ("X-9", "abc"): 0,
        ("1085", "5"): 5,
        (None, None): 0,
    }
    assert_cases(spark, codes.atm_owner, cases | {("1085", None): None})


def test_only_well_formed_json_is_valid(spark):
    assert_cases(
        spark,
        json_text.is_json,
        dict.fromkeys(MALFORMED_BODIES, False)
        | dict.fromkeys(EMPTY_OR_NON_ARRAY_BODIES, True),
    )


def test_array_length_counts_top_level_elements(spark):
    non_array_cases = dict.fromkeys((*MALFORMED_BODIES, "null", "{}", '"[1]"'))
    assert_cases(
        spark,
        json_text.array_length,
        {' [null, [1, 2], {"a": [3]}, "],["]\n': 4, "[]": 0} | non_array_cases,
    )


@pytest.mark.parametrize("depth", [1, 4, 5, 990, 5000])
def test_array_elements_are_extracted_intact_at_any_depth(spark, depth):
    nested_array = "[1, " * depth + '"],["' + " ]" * depth
    nested_object = '{"{,": ' * depth + r'"🏧\"\\"' + ', "b": 2}' * depth
    arrays = [
        [nested_array],
        [nested_object, nested_array],
        ['" , "', nested_array, "-0.0e+1", "[ ]", nested_object, "{}", '""', "null"],
    ]
    cases = {
        f"{pad}[{pad}{f'{pad},{pad}'.join(elements)}{pad}]{pad}": elements
        for elements in arrays
        for pad in ("", " \t\r\n")
    }
    cases_with_length = {
        (body, str(len(elements))): elements for body, elements in cases.items()
    }
    assert_cases(
        spark,
        lambda body, length: json_text.extract_array_elements(
            body, text.integer(length)
        ),
        cases_with_length,
    )


def test_masking(spark):
    # The tax IDs and client codes are synthetic.
    unchanged_lines = (
        "'client_code': 88",
        "'client_code': ''",
        '"client_code": "88"',
        "'Client_Code': '88'",
    )
    masked_cases = {
        "'client_code':'8\n8'": "'client_code': '***MASKED***'",
        "a 'tax_identification':\u00a0 '900' b": "a 'tax_identification': '***MASKED***' b",
    }
    assert_cases(
        spark,
        masking.mask_fields,
        masked_cases | {line: line for line in unchanged_lines},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_log_lines_do_not_depend_on_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 5, 49_999)
    schema = "ts timestamp_ntz, level string, logger string, message string"
    logs_df = session.createDataFrame([(dst_gap_ts, "INFO", "api", "hello")], schema)
    assert (
        logs_df.select(masking.format_log_line()).first()[0]
        == "2024-03-10 02:30:05,049 - [INFO] - api - hello"
    )
