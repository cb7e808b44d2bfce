"""Table schemas and target system constants."""

from __future__ import annotations

from dataclasses import dataclass

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CODE_WIDTH = 50
ACRONYM_WIDTH = 5
SERIALS_PER_OWNER = 10_000

# Fallback values for records whose branch or city is missing or unknown to the target.
FALLBACK_BRANCH_ID = 1
FALLBACK_CITY_ID = 11001
ATM_ADDRESS = "ATM"

# Sentinel values for a missing document number.
PLACEHOLDER_DOCUMENTS = (0, 999_999_999)

# Values of site_type. Points also sort before ATMs within a cycle.
POINT, ATM = 0, 1


@dataclass(frozen=True)
class Feed:
    """Definition of one API catalog: its table, business key field and maximum column widths in the target."""

    table: str
    code: str
    widths: dict[str, int]
    flags: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        return ("id", *self.widths, *self.flags)

    @property
    def schema(self) -> str:
        column_defs = (
            f"{field} {'boolean' if field in self.flags else 'string'}"
            for field in self.fields
        )
        return ", ".join(("seq bigint", "cycle_no bigint", *column_defs))


# Listed in the order they are applied within a cycle.
FEEDS = {
    "clients": Feed(
        table="client_feed",
        code="client_code",
        widths={
            "client_code": CODE_WIDTH,
            "business_name": 200,
            "commercial_name": 200,
            "identification_type": 20,
            "tax_identification": 50,
            "client_type": 50,
            "acronym": 50,
        },
        flags=("is_active",),
    ),
    "points": Feed(
        table="point_feed",
        code="code",
        widths={"code": CODE_WIDTH, "name": 150, "address": 200, "branch": 100},
    ),
    "atms": Feed(
        table="atm_feed",
        code="internal_code",
        widths={
            "internal_code": CODE_WIDTH,
            "client_code": CODE_WIDTH,
            "name": 150,
            "brand": 100,
            "model": 100,
            "client_name": 200,
        },
    ),
}
ENTITIES = tuple(FEEDS)
MASTER_TABLE_BY_ENTITY = {
    "clients": "client_master",
    "points": "site_master",
    "atms": "site_master",
}

LANDED_TABLES = ("api_manifest", "api_payloads")

TABLE_SCHEMAS = {
    "api_manifest": "cycle_no bigint, started_at timestamp_ntz, body string",
    "api_payloads": "payload_id bigint, cycle_no bigint, url string, fetched_at timestamp_ntz, body string",
    **{feed.table: feed.schema for feed in FEEDS.values()},
    "client_master": """
        client_id bigint, name string, legal_name string, acronym string, doc_type int, doc_number bigint,
        city_id bigint, client_type int, active boolean""",
    "site_master": """
        site_key string, serial string, client_id bigint, local_code string, main_client_code int, name string,
        short_name string, billing_name string, address string, phone string, contact string, contact_role string,
        contact_email string, branch_id bigint, city_id bigint, latitude string, longitude string, radius string,
        change_base int, has_keys int, has_envelopes int, has_cheques int, has_fund int, fund_code string,
        has_transfer int, coverage string, added_on date, retired_on string, site_type int, business_type int,
        has_documents int, has_stock int, has_forecast int, has_custody int, has_other_values int,
        other_notes string, cash_release int, intercity_scale int, external_code string, risk_level string,
        range_code string, service_hours string, battery int, atm_battery string, atm_location string,
        atm_emergency int, first_supply string, atm_brand string, atm_mode string, setup_code string,
        currency string, atm_web_request int, atm_type string, depletion_pct string, atm_criticality string,
        deposit string, composition_code string, active boolean, inclusion_letter string, route_no int,
        change_base_code string""",
    "branches": "id bigint, name string",
    "cities": "id bigint, name string",
    "client_pair_reviews": "review_id bigint, left_id bigint, right_id bigint, same_client boolean",
    "sync_logs": "log_id bigint, worker string, ts timestamp_ntz, level string, logger string, message string",
    # Report tables written by a sync.
    "rejects": "cycle_no bigint, entity string, ord bigint, reason string, raw string",
    "batches": """
        cycle_no bigint, entity string, batch_no bigint, records bigint, outcome string, failed_ord bigint,
        reason string""",
    "feed_counts": """
        cycle_no bigint, entity string, records bigint, committed bigint, rolled_back bigint, skipped bigint,
        quarantined bigint""",
    "feed_completeness": """
        cycle_no bigint, entity string, status string, payloads bigint, failed bigint, unreadable bigint,
        records bigint, unrouted bigint""",
    "receipts": """
        payload_id bigint, cycle_no bigint, url string, entity string, state string, records bigint, reason string""",
    "unused_payloads": "payload_id bigint, cycle_no bigint, url string, entity string, reason string",
    "ledger": """
        cycle_no bigint, committed bigint, new_clients bigint, new_sites bigint, client_rows bigint,
        site_rows bigint""",
}

# The client columns that a matching record overwrites.
CLIENT_VALUE_COLUMNS = (
    "name",
    "legal_name",
    "acronym",
    "doc_type",
    "doc_number",
    "client_type",
    "active",
)

# The site columns that the sync populates from the feeds.
SITE_CORE_COLUMNS = (
    "site_key",
    "serial",
    "client_id",
    "local_code",
    "name",
    "short_name",
    "billing_name",
    "address",
    "branch_id",
    "city_id",
    "added_on",
    "site_type",
    "active",
)

# Defaults for a new site's remaining columns, which staff edit later. Unlisted columns default to null.
SITE_DEFAULTS = {
    "main_client_code": 0,
    "radius": "100",
    "change_base": 0,
    "has_keys": 0,
    "has_envelopes": 0,
    "has_cheques": 0,
    "has_fund": 0,
    "has_transfer": 0,
    "coverage": "U",
    "business_type": 7,
    "has_documents": 0,
    "has_stock": 0,
    "has_forecast": 0,
    "has_custody": 0,
    "has_other_values": 0,
    "cash_release": 0,
    "intercity_scale": 0,
    "battery": 0,
    "atm_emergency": 0,
    "atm_web_request": 0,
    "route_no": 1,
}


def column_types(table: str) -> dict[str, str]:
    """Map a table's column names to their SQL types, in schema order."""
    return dict(column.split() for column in TABLE_SCHEMAS[table].split(","))
