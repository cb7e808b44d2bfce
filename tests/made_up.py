"""Input tables for tests. All names, tax ids, URLs and malformed bodies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from muster.schemas import ENTITIES, FEEDS, INT_MAX, column_types
from muster.sources.tables import table_path

INPUT_TABLES = (
    "api_manifest",
    "api_payloads",
    "client_feed",
    "point_feed",
    "atm_feed",
    "client_master",
    "site_master",
    "branches",
    "cities",
    "client_pair_reviews",
    "sync_logs",
)
START_TIME = datetime(2024, 3, 9, 23, 50)

# Default values for the non-core columns of a new site.
NEW_SITE_DEFAULTS = {
    **{"radius": "100", "coverage": "U", "business_type": 7, "route_no": 1},
    **dict.fromkeys(
        """main_client_code change_base has_keys has_envelopes has_cheques has_fund has_transfer has_documents has_stock
        has_forecast has_custody has_other_values cash_release intercity_scale battery atm_emergency
        atm_web_request""".split(),
        0,
    ),
    **dict.fromkeys(
        """phone contact contact_role contact_email latitude longitude fund_code retired_on other_notes external_code
        risk_level range_code service_hours atm_battery atm_location first_supply atm_brand atm_mode setup_code currency
        atm_type depletion_pct atm_criticality deposit composition_code inclusion_letter change_base_code""".split()
    ),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_parquet_file(path, table, rows):
    """Write dict rows to a single Parquet file, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types(table).items()]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir, tables):
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        write_parquet_file(table_path(data_dir, table), table, tables.get(table, []))
    return str(data_dir)


def url(entity):
    return f"https://catalog.example/{entity}/"


def manifest(cycle_no, entities=ENTITIES):
    body = json.dumps({entity: url(entity) for entity in entities})
    return {
        "cycle_no": cycle_no,
        "started_at": START_TIME + timedelta(days=cycle_no),
        "body": body,
    }


def payload(payload_id, cycle_no, entity, body):
    fetched_at = START_TIME + timedelta(days=cycle_no, seconds=payload_id)
    return {
        "payload_id": payload_id,
        "cycle_no": cycle_no,
        "url": url(entity),
        "fetched_at": fetched_at,
        "body": body,
    }


def make_landing_tables(catalogs, chunk_size=7):
    """Build the manifest and payload tables from ``{(cycle_no, entity): [elements]}``."""
    chunks = [
        (cycle_no, entity, json.dumps(elements[start : start + chunk_size]))
        for (cycle_no, entity), elements in catalogs.items()
        for start in range(0, len(elements), chunk_size)
    ]
    return {
        "api_manifest": [
            manifest(cycle_no) for cycle_no in {cycle_no for cycle_no, _ in catalogs}
        ],
        "api_payloads": [payload(3 * i, *chunk) for i, chunk in enumerate(chunks)],
    }


MALFORMED_BODIES = (
    None,
    "",
    " ",
    "[{",
    "<html></html>",
    "[1] x",
    "[1],[2]",
    "[1]]",
    "[1,]",
    "['a']",
    "[NaN]",
    '["a\nb"]',
)
EMPTY_OR_NON_ARRAY_BODIES = (
    "[]",
    " [ ] ",
    "null",
    "7",
    '"[]"',
    '{"results": [{"code": "1-A"}]}',
)

_NAMES = (
    None,
    "",
    "  ",
    "Ñandú 🏧",
    "Casa",
    "casa ",
    "O'Brien\nSur",
    "é" * 149 + "🏧" * 60,
)
_NUMBERS = (
    None,
    "",
    " ",
    "-",
    "+",
    "0",
    "-3",
    "+2",
    " 4 ",
    "007",
    "1",
    "2",
    "3",
    "5",
    "6",
    "11",
    "12",
    "\t1",
    "1\n",
)
_NON_NUMBERS = (
    "ABC",
    "7.0",
    "8e8",
    "61-4",
    "1.234.567",
    "2147483648",
    "٣",
    "1 2",
    "0" * 49 + "12",
)
_BRANCHES = (
    None,
    "",
    "Norte",
    "NORTE  ",
    " Norte",
    "Nrte",
    "Bogotá",
    "Bogota",
    "Sur",
    "S",
    "Lejos",
    "x" * 100 + "y",
)
_ADDRESSES = (
    None,
    " ",
    "Calle 1, Centro",
    " calle  1,  centro ",
    "Cra. 2, Lomas",
    "z" * 230,
)
_MESSAGES = (
    "cycle started",
    "cycle started",
    "cycle finished",
    "cycle finished",
    "cycle started\n",
    "batch 1 of points sent with 20 records",
    "batch 01 of points sent with 7 records",
    "batch 2 of atms sent with 1000 records",
    "batch 2 of atms sent with 1234567890 records",
    "batch 1 of points rolled back",
    "batch 2 of atms rolled back",
    "bad {'client_code':\u00a0'88', 'tax_identification':'9\n1'} and {'client_code': ''}",
    "bad {'Client_Code': '8', \"tax_identification\": \"x\", 'client_code': 8, 'tax_identification': None}",
)


def generate_edge_case_tables(seed):
    """Generate all input tables, sampling from small pools of edge-case values to force key collisions."""
    rng = random.Random(seed)

    def pick(*pools):
        return rng.choice([value for pool in pools for value in pool])

    def make_source_id():
        uuid = f"0000abcd-0000-0000-0000-{rng.randrange(150):012x}"
        return pick([None, uuid, uuid, uuid.upper()])

    def make_site_code():
        code = f"{pick(['1', '2', '3', '03', '', 'X', ' 2', '5'])}-{pick(['A', 'a', 'B ', 'B', 'Ñ', 'ñ', 'C-1', ''])}"
        return pick(
            [code] * 12,
            [None, "", "NODASH", "4-" + "L" * 48 + pick("xyX"), "9" * 50 + "-1"],
        )

    def make_feed_record(entity):
        values = {field: pick(_NAMES) for field in FEEDS[entity].widths} | {
            "id": make_source_id()
        }
        if entity == "points":
            return values | {
                "code": make_site_code(),
                "address": pick(_ADDRESSES),
                "branch": pick(_BRANCHES),
            }
        values["client_code"] = pick(_NUMBERS, _NON_NUMBERS[:2])
        if entity == "atms":
            return values | {"internal_code": make_site_code()}
        return values | {
            "identification_type": pick(
                [None, "CC", "cc ", " CC", "NIT", "CC" + " " * 18 + "x"]
            ),
            "tax_identification": pick(_NUMBERS, _NON_NUMBERS),
            "is_active": pick([None, True, False]),
        }

    def make_payload_element(entity):
        if rng.random() < 0.03:
            return pick(
                [
                    None,
                    7,
                    "{}",
                    ["1-A"],
                    {"id": "not-a-uuid"},
                    {"is_active": "yes"},
                    {"code": "300000-A"},
                ]
            )
        return {
            field: value
            for field, value in make_feed_record(entity).items()
            if rng.random() < 0.95
        }

    def make_site():
        return NEW_SITE_DEFAULTS | {
            "site_key": pick(
                [make_site_code(), f"{rng.randrange(9)}-OLD", f"7-{rng.randrange(9)}"]
            ),
            "serial": pick(
                _NUMBERS, ["LEGACY", "10001", "10005", " 20003", "99999999999"]
            ),
            "client_id": pick([None, 0, 1, 1, 2, 4, 11, 77, -300000, 2**62]),
            "name": pick(_NAMES),
            "short_name": pick(_NAMES),
            "address": pick(_ADDRESSES),
            "branch_id": pick([None, 1, 2, 99]),
            "city_id": pick([None, 11001, 11001, 5]),
            "added_on": pick([None, date(2020, 1, 1), date(2021, 1, 1)]),
            "site_type": pick([None, 0, 0, 0, 1]),
            "active": pick([None, True, True, False]),
            "phone": pick([None, "555 0100"]),
        }

    def make_client(client_id):
        return {
            "client_id": client_id,
            "name": pick(_NAMES),
            "legal_name": pick(_NAMES),
            "doc_number": pick([None, 0, 1, 2, 2, 5, 999999999]),
            "city_id": pick([None, 5]),
            "active": pick([None, True, False]),
        }

    def make_log_entry(log_id):
        return {
            "log_id": log_id,
            "worker": pick(["w1", "w1", "w2", "w3"]),
            "ts": START_TIME
            + timedelta(
                seconds=50 * rng.randrange(220), microseconds=pick([0, 999, 999_999])
            ),
            "level": pick(["INFO"] * 5, ["WARNING", "ERROR", "error"]),
            "logger": pick(["api", "API", "engine"]),
            "message": pick(_MESSAGES),
        }

    def shuffle_with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), k=len(rows) + len(rows) // 4
        )

    tables = make_landing_tables(
        {
            (cycle_no, entity): [make_payload_element(entity) for _ in range(40)]
            for cycle_no in (1, 2, 4)
            for entity in ENTITIES
        }
    )
    edge_case_bodies = enumerate(MALFORMED_BODIES + EMPTY_OR_NON_ARRAY_BODIES)
    tables["api_payloads"] += [
        payload(3 * i + 1, pick([1, 2]), pick(ENTITIES), body)
        for i, body in edge_case_bodies
    ]
    tables["api_payloads"] += [
        payload(902, 3, "points", "[{}]"),
        payload(905, 1, "routes", "[1, null]"),
    ]
    tables["api_payloads"] = shuffle_with_duplicates(tables["api_payloads"])
    for entity, cycles in zip(ENTITIES, ([1, 2, 3], [1, 2, 3, 7], [1, 3, 5])):
        seq_numbers = rng.sample(range(-50, 5000), 150)
        tables[FEEDS[entity].table] = [
            make_feed_record(entity) | {"seq": seq, "cycle_no": pick(cycles)}
            for seq in seq_numbers
        ]
    near_overflow_site = make_site() | {
        "site_key": "3-FULL",
        "client_id": 3,
        "serial": str(INT_MAX - 6),
    }
    return tables | {
        "client_master": [
            make_client(client_id) for client_id in (-3, 1, 2, 4, 6, 8, 9, 10)
        ],
        "site_master": shuffle_with_duplicates([make_site() for _ in range(70)])
        + [near_overflow_site],
        "branches": [
            {"id": 9 - i, "name": name}
            for i, name in enumerate([None, "Norte", "norte ", "Bogotá", "Su"])
        ],
        "cities": [
            {"id": 5 + i, "name": name}
            for i, name in enumerate(["SUR", "Sur", "Bogotá", "", "x" * 100])
        ],
        "client_pair_reviews": [
            {
                "review_id": review_id,
                "left_id": pick(range(11)),
                "right_id": pick(range(11)),
                "same_client": same_client,
            }
            for review_id, same_client in enumerate(
                rng.choices([None, True, False], k=80)
            )
        ],
        "sync_logs": shuffle_with_duplicates(
            [make_log_entry(log_id) for log_id in range(400)]
        ),
    }
