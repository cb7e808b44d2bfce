"""Small synthetic input tables and hand-computed expected results for each job."""

from datetime import date, datetime, timedelta

OLDER = date(2019, 5, 5)
OLD = date(2020, 1, 1)
TODAY = date(2024, 2, 1)
_REKEYED = "0000abcd-0000-0000-0000-000000000001"
_STEADY = "0000abcd-0000-0000-0000-000000000002"


def timestamp_at(seconds):
    return datetime(2024, 2, 1, 13) + timedelta(seconds=seconds)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_site(site_key, serial, client_id, local_code, name, *other_values):
    """Build a tuple of a site's core columns, using ``name`` for all three name columns."""
    return site_key, serial, client_id, local_code, name, name, name, *other_values


STORED_A = make_site("88-A", "880007", 88, "A", "a", "Calle 1", 5, 70, OLD, 0, False)
STORED_B = make_site(
    "88-B", "LEGACY", 88, "B", "b", " calle  1", 5, 70, OLDER, 0, False
)
UNCHANGED_SITES = [
    make_site("7-X", "70001", 7, "X", "x", None, 1, 11001, OLD, 1, True),
    make_site("7-Y", "70005", 7, "Y", "y", None, 99, 11001, None, 0, False),
    make_site(None, " 070001", None, None, None, None, 1, 11001, None, 0, True),
    make_site("6-Z", None, 6, "Z", "z", None, 1, 11001, None, 0, True),
]
MOVED_A = make_site("88-A", "880007", 88, "A", "a2", "Calle 1", 3, 70, OLD, 0, False)
REACTIVATED_B = make_site(
    "88-B", "LEGACY", 88, "B", "b2", " calle  1", 5, 70, OLDER, 0, True
)
NEW_C = make_site(
    "88-C", "880008", 88, "C", "second", "Cra 2", 1, 11001, TODAY, 0, True
)

TABLES = {
    "branches": table(
        "id name", (1, "Principal"), (4, "Norte"), (3, "NORTE "), (5, "Sur")
    ),
    "cities": table("id name", (11001, "Capital"), (70, "norte")),
    "client_master": table(
        "client_id name doc_number active",
        (88, None, 100, True),
        (7, "Seven", 100, False),
        (9, "Nine", 999999999, True),
    ),
    "site_master": table(
        "site_key serial client_id local_code name short_name billing_name "
        "address branch_id city_id added_on site_type active",
        STORED_A,
        STORED_B,
        *UNCHANGED_SITES,
    ),
    "client_feed": table(
        "seq cycle_no client_code business_name commercial_name "
        "identification_type tax_identification acronym is_active",
        (1, 1, " 088", "Legal", "Trade", "cc ", "200", "ABCDEFG", True),
        (2, 1, "6", None, None, "NIT", "200", None, False),
        (3, 2, "6", None, None, None, "1.234", None, None),
        (4, 2, "7", None, None, " CC", "100-3", None, True),
    ),
    "point_feed": table(
        "seq cycle_no id code name address branch",
        (1, 1, _REKEYED, "88-C", "first", "Cra 1", "Norte"),
        (2, 1, _STEADY, "88-A", "a", "Calle 1", "Sur"),
        (3, 1, None, "88-c", "second", "Cra 2", "Nrte"),
        (4, 2, _REKEYED.upper(), "88-D", "d", None, None),
        (5, 2, _STEADY, "88-A", "a2", "Calle 1", "norte"),
    ),
    "atm_feed": table(
        "seq cycle_no internal_code client_code name brand model",
        (1, 1, "7-X", "7", "x", "ACME", None),
        (2, 2, "88-B", None, "b2", "acme ", "M1"),
        (3, 2, "88-E", "88", "e", "ACME", "m1"),
        (4, 2, "1085", None, "lost", None, None),
        (5, 2, "88-d", "7", "d2", "Other", None),
    ),
    "sync_logs": table(
        "log_id worker ts level logger message",
        (1, "w", timestamp_at(0), "INFO", "api", "cycle started"),
        (
            2,
            "w",
            timestamp_at(10.0429),
            "INFO",
            "api",
            "batch 1 of points sent with 20 records",
        ),
        (3, "w", timestamp_at(20), "ERROR", "api", "batch 1 of points rolled back"),
        (3, "w", timestamp_at(20), "ERROR", "api", "batch 1 of points rolled back"),
        (4, "w", timestamp_at(300), "INFO", "api", "cycle started"),
        (
            5,
            "w",
            timestamp_at(310),
            "WARNING",
            "api",
            "'client_code':\x1c'88', 'tax_identification': 9",
        ),
        (6, "w", timestamp_at(320), "INFO", "api", "cycle finished"),
    ),
}

EXPECTED_RESULTS = {
    "conform_clients": [
        (1, 88, "Trade", "Legal", "ABCDE", 2, 200, 1, True),
        (2, 6, None, None, None, 1, 200, 1, False),
        (3, 6, None, None, None, 1, None, 1, None),
        (4, 7, None, None, None, 1, None, 1, True),
    ],
    "tax_id_losses": [(3, "dots", "1234", None), (4, "check_digit", "100", 100)],
    "client_identity_groups": [
        (6, 6, 3, 2, 4),
        (7, 6, 3, 2, 4),
        (88, 6, 3, 2, 4),
        (9, 9, 1, 1, 0),
    ],
    "consolidate_clients": [
        (7, 100, 7, 2, "Seven", 0, 4),
        (88, 100, 7, 2, "Seven", 2, 4),
    ],
    "resolve_points": [
        (1, "88-C", 88, "C", "first", "Cra 1", 3, 70, True, True),
        (2, "88-A", 88, "A", "a", "Calle 1", 5, 11001, True, False),
        (3, "88-c", 88, "c", "second", "Cra 2", 1, 11001, False, False),
        (4, "88-D", 88, "D", "d", None, 1, 11001, False, False),
        (5, "88-A", 88, "A", "a2", "Calle 1", 3, 70, True, True),
    ],
    "resolve_atm_owners": [
        (1, "7-X", 7, "client_code", "X", "x"),
        (2, "88-B", 88, "prefix", "B", "b2"),
        (3, "88-E", 88, "client_code", "E", "e"),
        (4, "1085", None, "ownerless", "1085", "lost"),
        (5, "88-d", 7, "client_code", "d", "d2"),
    ],
    "collapse_point_repeats": [
        (1, 1, 3, 2, "88-C", "second", "Cra 2", "Nrte"),
        (2, 1, 2, 1, "88-A", "a", "Calle 1", "Sur"),
        (4, 2, 4, 1, "88-D", "d", None, None),
        (5, 2, 5, 1, "88-A", "a2", "Calle 1", "norte"),
    ],
    "match_sites": [
        ("points", 1, "insert", 0),
        ("points", 2, "update_stored", 1),
        ("points", 3, "update_new", 1),
        ("points", 4, "insert", 0),
        ("points", 5, "update_stored", 1),
        ("atms", 1, "update_stored", 1),
        ("atms", 2, "update_stored", 1),
        ("atms", 3, "insert", 0),
        ("atms", 4, "skip", 0),
        ("atms", 5, "update_new", 1),
    ],
    "collation_impact": [
        ("case_sensitive", "points", 1, "insert", 4, 11001, "insert", 3, 70),
        ("case_sensitive", "points", 3, "insert", 1, 11001, "update", 1, 11001),
        ("case_sensitive", "points", 5, "update", 1, 70, "update", 3, 70),
        ("case_sensitive", "atms", 5, "insert", None, None, "update", None, None),
    ],
    "allocate_serials": [
        ("points", 1, "88-C", 88, "880008"),
        ("points", 4, "88-D", 88, "880009"),
        ("atms", 3, "88-E", 88, "880010"),
    ],
    "upsert_points": [
        MOVED_A,
        STORED_B,
        NEW_C,
        make_site("88-D", "880009", 88, "D", "d", None, 1, 11001, TODAY, 0, True),
        *UNCHANGED_SITES,
    ],
    "upsert_atms": [
        STORED_A,
        REACTIVATED_B,
        make_site("88-E", "880008", 88, "E", "e", "ATM", 1, 11001, TODAY, 1, True),
        make_site("88-d", "70006", 7, "d", "d2", "ATM", 1, 11001, TODAY, 1, True),
        *UNCHANGED_SITES,
    ],
    "backfill_sites": [
        MOVED_A,
        REACTIVATED_B,
        NEW_C,
        make_site("88-D", "880009", 88, "D", "d2", None, 1, 11001, TODAY, 0, True),
        make_site("88-E", "880010", 88, "E", "e", "ATM", 1, 11001, TODAY, 1, True),
        *UNCHANGED_SITES,
    ],
    "site_change_set": [
        *(
            ("88-A", "880007", column, "a", "a2")
            for column in ("name", "short_name", "billing_name")
        ),
        *(
            ("88-B", "LEGACY", column, "b", "b2")
            for column in ("name", "short_name", "billing_name")
        ),
        ("88-A", "880007", "branch_id", "5", "3"),
        ("88-B", "LEGACY", "active", "false", "true"),
    ],
    "serial_high_water": [
        (88, 2, 880007, False, 880008, True, False),
        (7, 2, 70005, False, 70006, True, False),
        (6, 1, 60000, True, 60001, True, False),
    ],
    "serial_collisions": [(70001, 2, 1, 1, 7, 7)],
    "serial_gaps": [(7, 70002, 70004, 3)],
    "reconcile_sites": [(88, 4, 2, 2, 2, 0), (7, 1, 2, 0, 1, 2), (6, 0, 1, 0, 0, 1)],
    "stale_sites": [
        ("7-X", "70001", 7, 1, 1),
        (None, " 070001", None, 0, None),
        ("6-Z", None, 6, 0, None),
    ],
    "orphan_sites": [
        ("7-X", "70001", 7, "inactive", True, True),
        ("7-Y", "70005", 7, "ok", False, True),
        (None, " 070001", None, "unassigned", True, True),
        ("6-Z", None, 6, "pending", True, True),
    ],
    "site_code_clashes": [("88-d", 1, 1, 1, "atms", "d2", 0)],
    "atm_owner_conflicts": [("88-d", 5, 7, 88, None)],
    "duplicate_sites": [(88, 70, "calle 1", 2, 0, "88-b")],
    "branch_lookup_report": [
        ("norte", 2, 0.4, 2, 1, 3, 70),
        ("sur", 1, 0.2, 1, 0, 5, 11001),
        ("nrte", 1, 0.2, 0, 0, 1, 11001),
        (None, 1, 0.2, 0, 0, 1, 11001),
    ],
    "branch_name_suggestions": [(3, "nrte", 3, 1)],
    "catalog_snapshot_diff": [
        ("clients", 1, " 088", "added", None, 1),
        ("clients", 1, "6", "added", None, 2),
        ("clients", 2, " 088", "removed", 1, None),
        ("clients", 2, "6", "changed", 2, 3),
        ("clients", 2, "7", "added", None, 4),
        ("points", 1, "88-c", "added", None, 3),
        ("points", 1, "88-a", "added", None, 2),
        ("points", 2, "88-c", "removed", 3, None),
        ("points", 2, "88-a", "changed", 2, 5),
        ("points", 2, "88-d", "added", None, 4),
        ("atms", 1, "7-x", "added", None, 1),
        ("atms", 2, "7-x", "removed", 1, None),
        *(
            ("atms", 2, code, "added", None, seq)
            for seq, code in enumerate(["88-b", "88-e", "1085", "88-d"], 2)
        ),
    ],
    "point_history": [
        ("88-c", 1, 1, None, "second", "Cra 2", 1, 11001),
        ("88-a", 1, 1, 2, "a", "Calle 1", 5, 11001),
        ("88-a", 2, 2, None, "a2", "Calle 1", 3, 70),
        ("88-d", 1, 2, None, "d", None, 1, 11001),
    ],
    "point_code_lineage": [
        ("88-c", "88-c", "88-d", 2, 1),
        ("88-d", "88-c", "88-d", 2, 1),
        ("88-a", "88-a", "88-a", 1, 1),
    ],
    "client_portfolio": [
        (88, None, 2, 2, 0, 0, 1, OLD, 1),
        (7, "Seven", 2, 1, 1, 1, 1, OLD, 1),
        (9, "Nine", 0, 0, 0, 0, 0, None, 3),
    ],
    "site_coverage_totals": [
        (3, 5, 70, 0, "Sur", 2, 0, 1),
        (3, 1, 11001, 1, "Principal", 1, 1, 1),
        (3, 1, 11001, 0, "Principal", 2, 2, 1),
        (3, 99, 11001, 0, None, 1, 0, 1),
        (2, 5, 70, None, "Sur", 2, 0, 1),
        (2, 1, 11001, None, "Principal", 3, 3, 2),
        (2, 99, 11001, None, None, 1, 0, 1),
        (1, 5, None, None, "Sur", 2, 0, 1),
        (1, 1, None, None, "Principal", 3, 3, 2),
        (1, 99, None, None, None, 1, 0, 1),
        (0, None, None, None, None, 6, 3, 3),
    ],
    "atm_fleet_by_model": [
        (7, "acme", "", 1, 0, 0.5),
        (7, "other", "", 1, 1, 0.5),
        (88, "acme", "m1", 2, 2, 1.0),
    ],
    "mask_logs": [
        (1, "2024-02-01 13:00:00,000 - [INFO] - api - cycle started", False),
        (
            2,
            "2024-02-01 13:00:10,042 - [INFO] - api - batch 1 of points sent with 20 records",
            False,
        ),
        (
            3,
            "2024-02-01 13:00:20,000 - [ERROR] - api - batch 1 of points rolled back",
            False,
        ),
        (4, "2024-02-01 13:05:00,000 - [INFO] - api - cycle started", False),
        (
            5,
            "2024-02-01 13:05:10,000 - [WARNING] - api - 'client_code': '***MASKED***', 'tax_identification': 9",
            True,
        ),
        (6, "2024-02-01 13:05:20,000 - [INFO] - api - cycle finished", False),
    ],
    "log_leak_audit": [(5, "tax_identification", "w", timestamp_at(310), 1)],
    "log_cycle_runs": [
        (1, "w", timestamp_at(0), timestamp_at(20), 3, 1, False, 1),
        (4, "w", timestamp_at(300), timestamp_at(320), 3, 0, True, 0),
    ],
    "log_batch_counts": [(TODAY, "points", 1, 20, 1, 20, 1)],
}

EXPECTED_ERROR_WINDOWS = [
    (timestamp_at(0), "api", 3, 0, 1, 1 / 3, timestamp_at(20)),
    (timestamp_at(300), "api", 3, 1, 0, 0.0, None),
]
EXPECTED_LATEST_POINTS = [
    ("88-c", "88-C", 88, "second", "Cra 2", 1, 11001, 1, 1, 2),
    ("88-a", "88-A", 88, "a2", "Calle 1", 3, 70, 1, 2, 2),
    ("88-d", "88-D", 88, "d", None, 1, 11001, 2, 2, 1),
]

# Two codes that collide when truncated to the column width.
OVERLENGTH_TABLES = {
    "point_feed": table(
        "seq cycle_no code name",
        (1, 1, "L" * 50 + "x", " "),
        (2, 1, "l" * 50 + "y", None),
    )
}
EXPECTED_OVERLENGTH_RESULTS = {
    "truncation_collisions": [("l" * 50, 2, 2, "l" * 50 + "y")],
    "approx_field_lengths": [
        ("points", "code", 50, 2, 51, 51, 51, 51),
        ("points", "name", 150, 1, 1, 1, 1, 1),
    ],
    "feed_field_profile": [
        ("points", 1, "code", 2, 0, 0, 2, 2, 51),
        ("points", 1, "name", 2, 1, 1, 0, 0, 1),
        ("points", 1, "address", 2, 2, 0, 0, 0, None),
        ("points", 1, "branch", 2, 2, 0, 0, 0, None),
    ],
}
