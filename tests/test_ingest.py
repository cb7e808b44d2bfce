"""Test routing, parsing and validation of landed responses, using Python's JSON parser as the reference."""

import json
from collections import Counter

import pytest

from muster.plans import ingest, previews
from muster.schemas import ENTITIES, FEEDS
from muster.sources.tables import read_table
from tests import made_up, one_by_one
from tests.compare import assert_rows_equal

_JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}

# Synthetic edge cases that are valid JSON but easy to parse incorrectly.
_EDGE_CASE_BODY = r"""[
  {"name": "first", "name": "last", "code": "1-A", "code": null, "is_active": false, "is_active": null},
  {"Name": "miscased", "zone": {"name": "nested", "is_active": null}, "client_code": 12, "is_active": 1},
  {"name": {"b": [1, "x"], "a": null}, "client_code": true, "address": 7.5, "is_active": "FALSE"},
  {"name": "é🏧\n\"{", "client_code": "\\", "is_active": [], "": ":"},
  {}, "{}", "{\"id\": 1}", null, 5, [{"name": "in a list"}]
]"""


@pytest.fixture(scope="module")
def tricky_dir(tmp_path_factory):
    shared_url_body = json.dumps(
        dict.fromkeys(["clients", "points"], made_up.url("points"))
        | {"Atms": made_up.url("atms")}
    )
    valid_body = made_up.manifest(0)["body"]
    manifests = [
        valid_body,
        shared_url_body,
        valid_body + "}",
        f"[{valid_body}]",
        valid_body[:-1] + ', "atms": null}',
        None,
        "{}",
    ]
    tables = {
        "api_manifest": [
            made_up.manifest(cycle_no) | {"body": body}
            for cycle_no, body in enumerate(manifests)
        ],
        "api_payloads": [
            made_up.payload(10 * cycle_no + i, cycle_no, entity, _EDGE_CASE_BODY)
            for cycle_no in range(len(manifests) + 1)
            for i, entity in enumerate(ENTITIES)
        ],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("tricky"), tables)


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "empty_dir", "tricky_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_routing(spark, data_dir):
    assert_rows_equal(
        ingest.route_payloads(spark, data_dir), one_by_one.route_payloads(data_dir)
    )


@pytest.mark.parametrize("entity", ENTITIES)
def test_parsing(spark, data_dir, entity):
    feeds = one_by_one.ingest(data_dir)
    expected = [
        record
        for (_, feed_entity), feed in feeds.items()
        if feed_entity == entity
        for record in feed
    ]
    assert_rows_equal(getattr(ingest, f"ingest_{entity}")(spark, data_dir), expected)


def test_rejects(spark, data_dir):
    sites = one_by_one.ReferenceSiteMaster(data_dir)
    records = [
        record for feed in one_by_one.ingest(data_dir).values() for record in feed
    ]
    expected = [
        record | {"reason": reason}
        for record in records
        if (reason := sites.refusal(record))
    ]
    assert_rows_equal(ingest.flag_rejects(spark, data_dir), expected)


def test_rejects_are_stored_with_their_raw_record(spark, tmp_path):
    elements = [{"code": "214748-A"}, {"code": "214749-A"}]
    data_dir = made_up.write_tables(
        tmp_path / "data", made_up.make_landing_tables({(1, "points"): elements})
    )
    ingest.flag_rejects(spark, data_dir, str(tmp_path))
    (reject,) = read_table(spark, tmp_path, "rejects").collect()
    assert (reject.ord, reject.reason, json.loads(reject.raw)) == (
        1,
        "serial_overflow",
        elements[1],
    )


def test_schema_drift(spark, data_dir):
    object_counts, field_counts = Counter(), Counter()
    for payload in (
        payload
        for payload in one_by_one.route_payloads(data_dir)
        if payload["entity"] in ENTITIES
    ):
        for element in (
            element for element in payload["elements"] if isinstance(element, dict)
        ):
            feed = payload["cycle_no"], payload["entity"]
            object_counts[feed] += 1
            field_counts.update(
                (*feed, key, _JSON_TYPE_NAMES.get(type(value), "null"))
                for key, value in element.items()
            )
    expected = [
        dict(zip(("cycle_no", "entity", "field", "json_type"), key))
        | {
            "objects": count,
            "share": count / object_counts[key[:2]],
            "expected": key[2] in FEEDS[key[1]].fields,
        }
        | {
            "first_cycle_no": min(
                other_key[0] for other_key in field_counts if other_key[1:] == key[1:]
            )
        }
        for key, count in field_counts.items()
    ]
    assert_rows_equal(ingest.payload_schema_drift(spark, data_dir), expected)


def write_points_payload(data_dir, body):
    tables = {
        "api_manifest": [made_up.manifest(1)],
        "api_payloads": [made_up.payload(1, 1, "points", body)],
    }
    return made_up.write_tables(data_dir, tables)


def test_raw_column_preserves_source_json(spark, tmp_path):
    elements = [
        '"abc"',
        '"5"',
        "5",
        '"{}"',
        "null",
        '"null"',
        "-0.0e+1",
        r'"],\"\\"',
        '""',
        "[ ]",
        "true",
    ]
    elements += [
        '{ "a" :1234567890123456789.25,\n"b": [1e400, "}🏧"]}',
        "[" * 990 + '"deep"' + "]" * 990,
        "{}",
    ]
    catalog_df = previews.scan_catalog(
        spark, write_points_payload(tmp_path, " [ " + " ,\n".join(elements) + "\t] ")
    )
    assert catalog_df.sort("ord").select("raw", "is_object").collect() == [
        (raw, raw[0] == "{") for raw in elements
    ]


def test_non_string_values_preserve_literal_text(spark, tmp_path):
    literals = [
        "12345678.5",
        "0.0001",
        "8e8",
        "1E+400",
        "-0",
        "1234567890123456789.25",
        "12345678901234567890",
        "false",
    ]
    nested = {
        "n": [0.5, "s1", "n2", -3, None, True],
        'k"🏧': "é\n\\" + json.dumps("🏧").upper().replace("U", "u"),
    }
    compact = json.dumps(nested, separators=(",", ":"), ensure_ascii=False)
    cases = {
        **dict(zip(literals, literals)),
        json.dumps(nested, indent=2): compact,
        compact: compact,
        '"a: 1.50"': "a: 1.50",
    }
    body = (
        "[" + ",".join(f'{{"code": "n-1", "name" : {value}}}' for value in cases) + "]"
    )
    points_df = (
        ingest.ingest_points(spark, write_points_payload(tmp_path, body))
        .sort("ord")
        .select("code", "name", "address")
    )
    assert points_df.collect() == [("n-1", text, None) for text in cases.values()]
