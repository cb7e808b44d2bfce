"""Test the collation impact report against a row-by-row replay of the records under each collation."""

import re
import unicodedata

from muster.plans.site_audits import collation_impact
from tests.compare import load
from tests.one_by_one import fold, parse_int

NORMALIZERS = {
    "case_sensitive": lambda text: text.rstrip(" "),
    "accent_insensitive": lambda text: fold(
        re.sub(f"[{0x300:c}-{0x36F:c}]", "", unicodedata.normalize("NFD", text))
    ),
}


def compute_expected_outcomes(data_dir, normalize):
    def lookup_min_id(table, branch, fallback):
        return min(lookups[table].get(branch and normalize(branch[:100]), [fallback]))

    lookups = {"branches": {}, "cities": {}}
    for table, ids_by_name in lookups.items():
        for row in (row for row in load(data_dir, table) if row["name"] is not None):
            ids_by_name.setdefault(normalize(row["name"]), []).append(row["id"])
    existing_keys = {
        normalize(row["site_key"])
        for row in load(data_dir, "site_master")
        if row["site_key"] is not None
    }

    records = [
        (row["cycle_no"], 0, row["seq"], row["code"], row)
        for row in load(data_dir, "point_feed")
    ]
    records += [
        (row["cycle_no"], 1, row["seq"], row["internal_code"], row)
        for row in load(data_dir, "atm_feed")
    ]
    for _, is_atm, seq, code, row in sorted(records):
        if is_atm and parse_int(row["client_code"] and row["client_code"][:50]) is None:
            if code is not None and "-" not in code[:50]:
                continue
        key = object() if code is None else normalize(code[:50])
        action = "update" if key in existing_keys else "insert"
        existing_keys.add(key)
        if is_atm:
            yield "atms", seq, action, None, None
        else:
            location_ids = lookup_min_id("branches", row["branch"], 1), lookup_min_id(
                "cities", row["branch"], 11001
            )
            yield "points", seq, action, *location_ids


def test_collation_impact(spark, data_dir):
    expected = [
        (collation, *outcome, *baseline[2:])
        for collation, normalize in NORMALIZERS.items()
        for baseline, outcome in zip(
            compute_expected_outcomes(data_dir, fold),
            compute_expected_outcomes(data_dir, normalize),
        )
        if baseline != outcome
    ]
    assert sorted(collation_impact(spark, data_dir).collect()) == sorted(expected)
