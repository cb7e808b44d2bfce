"""Row-by-row Python reference implementation of the sync rules, used to verify the set-based jobs."""

import json
import re
from collections import Counter, defaultdict
from copy import deepcopy

from muster.schemas import ENTITIES, FEEDS, column_types
from tests.compare import load
from tests.made_up import NEW_SITE_DEFAULTS


def parse_int(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]* *", text):
        return None
    number = int(text) if re.search("[0-9]", text) else 0
    return number if -(2**31) <= number < 2**31 else None


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def parse_body(body):
    """Parse a response body and return its state and JSON value."""
    if body is None:
        return "failed", None
    try:
        value = json.loads(body, parse_constant=int)
    except ValueError:
        return "malformed", None
    return (
        "not_array" if not isinstance(value, list) else "ok" if value else "empty"
    ), value


def route_payloads(data_dir):
    """Yield each deduplicated payload once per matching entity, in ID order, with its state and elements."""
    manifests = {
        row["cycle_no"]: parse_body(row["body"])[1]
        for row in load(data_dir, "api_manifest")
    }
    for _, row in sorted(
        {row["payload_id"]: row for row in load(data_dir, "api_payloads")}.items()
    ):
        manifest = manifests.get(row["cycle_no"])
        entities = [
            name
            for name in ENTITIES
            if isinstance(manifest, dict) and manifest.get(name) == row["url"]
        ]
        state, value = parse_body(row["body"])
        elements = value if state == "ok" else []
        for entity in entities or ["unrouted"]:
            yield row | {
                "entity": entity,
                "state": state,
                "elements": elements,
                "records": len(elements),
            }


def ingest(data_dir):
    """Return the records of every routed feed, keyed by ``(cycle_no, entity)``."""
    feeds = defaultdict(list)
    for payload in route_payloads(data_dir):
        for element in payload["elements"] if payload["entity"] != "unrouted" else []:
            feed = feeds[payload["cycle_no"], payload["entity"]]
            record_key = {
                "cycle_no": payload["cycle_no"],
                "entity": payload["entity"],
                "ord": len(feed),
            }
            feed.append(record_key | _extract_fields(element, payload["entity"]))
    return feeds


def _extract_fields(element, entity):
    is_object = isinstance(element, dict)
    record = {"is_object": is_object, "bad_flag": False}
    for field in FEEDS[entity].fields:
        value = (
            element.get(field, True if field == "is_active" else None)
            if is_object
            else None
        )
        is_text = value is None or isinstance(value, str)
        record[field] = (
            value
            if is_text
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if (raw_flag := record.get("is_active")) is not None:
        booleans = {"true": True, "false": False}
        record["is_active"] = (
            int(raw_flag) != 0
            if re.fullmatch("[0-9]+", raw_flag)
            else booleans.get(raw_flag.lower())
        )
        record["bad_flag"] = record["is_active"] is None
    return record


def truncate_fields(record, entity):
    return record | {
        field: record[field] and record[field][:width]
        for field, width in FEEDS[entity].widths.items()
    }


def match_clients(documents, feed):
    """Yield ``(client_id, rule)`` for each ``(code, document)``, given an initial ``{client_id: document}`` map."""
    documents = dict(documents)
    max_id = max(0, 0, *documents, *(code for code, _ in feed if code is not None))
    for code, document in feed:
        matching_ids = [
            client
            for client, stored in documents.items()
            if stored == document and document is not None
        ]
        if code is not None and matching_ids:
            match = min(matching_ids), "document"
        elif code in documents:
            match = code, "id"
        elif code is not None and code > 0:
            match = code, "new_code"
        else:
            max_id += 1
            match = max_id, "new_generated"
        documents[match[0]] = document
        yield match


def merge_clients(clients, feed):
    """Upsert a feed into ``{client_id: row}`` in place and return its records with their target ID and match rule."""
    feed = [truncate_fields(record, "clients") for record in feed]
    match_keys = [
        (parse_int(record["client_code"]), parse_int(record["tax_identification"]))
        for record in feed
    ]
    matches = match_clients(
        {client: row["doc_number"] for client, row in clients.items()}, match_keys
    )
    matched_records = []
    for record, (code, document), (client_id, rule) in zip(feed, match_keys, matches):
        clients[client_id] = clients.get(
            client_id, {"client_id": client_id, "city_id": 11001}
        ) | {
            "name": record["commercial_name"],
            "legal_name": record["business_name"],
            "acronym": record["acronym"] and record["acronym"][:5],
            "doc_type": 2 if fold(record["identification_type"]) == "cc" else 1,
            "doc_number": document,
            "client_type": 1,
            "active": record["is_active"],
        }
        matched_records.append(
            record | {"code": code, "client_id": client_id, "match_rule": rule}
        )
    return matched_records


class ReferenceSiteMaster:
    """In-memory site master that validates and upserts one record at a time."""

    def __init__(self, data_dir):
        self.by_code = defaultdict(list)
        self.counters = {}
        self.lookups = {}
        for row in load(data_dir, "site_master"):
            self._store(row)
        for table in ("branches", "cities"):
            rows_by_id_desc = sorted(load(data_dir, table), key=lambda row: -row["id"])
            self.lookups[table] = {
                fold(row["name"]): row["id"]
                for row in rows_by_id_desc
                if row["name"] is not None
            }

    @property
    def rows(self):
        return [row for rows in self.by_code.values() for row in rows]

    def refusal(self, record):
        """Return the reject reason for a record of any entity given the current state, or None if it is valid."""
        if not record["is_object"]:
            return "not_object"
        if (
            record["id"] is not None
            and re.sub("[0-9a-fA-F]", "0", record["id"]) != _UUID_TEMPLATE
        ):
            return "bad_uuid"
        if record["entity"] == "clients":
            return "bad_flag" if record["bad_flag"] else None
        owner = _derive_site_identity(record)["client_id"]
        if owner is None:
            return "no_owner" if record["entity"] == "atms" else None
        return (
            "serial_overflow" if parse_int(self._next_serial(owner)) is None else None
        )

    def apply(self, record, cycle_date):
        identity = _derive_site_identity(record)
        record = truncate_fields(record, record["entity"])
        values = dict.fromkeys(("name", "short_name", "billing_name"), record["name"])
        if record["entity"] == "atms":
            values["active"] = True
        else:
            values["address"] = record["address"]
            values["branch_id"] = self.lookups["branches"].get(
                fold(record["branch"]), 1
            )
            values["city_id"] = self.lookups["cities"].get(
                fold(record["branch"]), 11001
            )
        matched_rows = (
            []
            if identity["site_key"] is None
            else self.by_code[fold(identity["site_key"])]
        )
        for row in matched_rows:
            row.update(values)
        if not matched_rows:
            defaults = {
                "address": "ATM",
                "branch_id": 1,
                "city_id": 11001,
                "active": True,
                "added_on": cycle_date,
            }
            self._store(
                NEW_SITE_DEFAULTS
                | defaults
                | identity
                | values
                | {"serial": self._next_serial(identity["client_id"])}
            )

    def _next_serial(self, owner):
        return (
            None if owner is None else str(self.counters.get(owner, owner * 10000) + 1)
        )

    def _store(self, row):
        self.by_code[fold(row["site_key"])].append(row)
        if (serial := parse_int(row["serial"])) is not None:
            self.counters[row["client_id"]] = max(
                serial, self.counters.get(row["client_id"], serial)
            )


_UUID_TEMPLATE = "00000000-0000-0000-0000-000000000000"


def _derive_site_identity(record):
    record = truncate_fields(record, record["entity"])
    code = record[FEEDS[record["entity"]].code]
    prefix, dash, suffix = (code or "").partition("-")
    if record["entity"] == "points":
        owner = parse_int(prefix) if dash else 0
    elif (owner := parse_int(record["client_code"])) is None and (dash or code is None):
        owner = parse_int(prefix) or 0
    site_type = int(record["entity"] == "atms")
    return {
        "site_key": code,
        "client_id": owner,
        "local_code": suffix if dash else code,
        "site_type": site_type,
    }


class ReferenceSync:
    """End-to-end reference sync of the landed payloads that rolls back failed batches by restoring a snapshot."""

    def __init__(self, data_dir, entities=ENTITIES, batch_size=1000, quarantine=False):
        self.clients = {
            row["client_id"]: row for row in load(data_dir, "client_master")
        }
        self.sites = ReferenceSiteMaster(data_dir)
        self.batches = []
        self.rejects = []
        self.ledger = []
        cycle_dates = {
            row["cycle_no"]: row["started_at"].date()
            for row in load(data_dir, "api_manifest")
        }
        feeds = ingest(data_dir)
        for cycle_no in sorted(
            {row["cycle_no"] for row in load(data_dir, "api_payloads")}
        ):
            clients_before = len(self.clients)
            sites_before = len(self.sites.rows)
            committed = 0
            for entity in (entity for entity in ENTITIES if entity in entities):
                feed = feeds[cycle_no, entity]
                cycle_date = cycle_dates.get(cycle_no)
                accepted = (
                    self._sift(feed, cycle_date)
                    if quarantine
                    else self._send_batches(feed, cycle_date, batch_size)
                )
                committed += len(accepted)
                if entity == "clients":
                    merge_clients(self.clients, accepted)
            client_count = len(self.clients)
            site_count = len(self.sites.rows)
            self.ledger.append(
                {
                    "cycle_no": cycle_no,
                    "committed": committed,
                    "client_rows": client_count,
                    "site_rows": site_count,
                }
                | {
                    "new_clients": client_count - clients_before,
                    "new_sites": site_count - sites_before,
                }
            )

    @property
    def listing(self):
        null_row = dict.fromkeys(("doc_number", *column_types("site_master")))
        clients = [
            null_row | row | {"master": "client"} for row in self.clients.values()
        ]
        return clients + [
            null_row | row | {"master": "site"} for row in self.sites.rows
        ]

    def _offer(self, record, cycle_date):
        if reason := self.sites.refusal(record):
            self.rejects.append(record | {"reason": reason})
        elif record["entity"] != "clients":
            self.sites.apply(record, cycle_date)
        return not reason

    def _sift(self, feed, cycle_date):
        return [record for record in feed if self._offer(record, cycle_date)]

    def _send_batches(self, feed, cycle_date, batch_size):
        committed_records = []
        for start in range(0, len(feed), batch_size):
            batch, snapshot = feed[start : start + batch_size], deepcopy(self.sites)
            report = batch[0] | {
                "batch_no": start // batch_size + 1,
                "records": len(batch),
            }
            report |= {"failed_ord": None, "reason": None}
            if len(committed_records) < start:
                report["outcome"] = "skipped"
            elif all(self._offer(record, cycle_date) for record in batch):
                report["outcome"] = "committed"
                committed_records += batch
            else:
                self.sites, reject = snapshot, self.rejects[-1]
                report |= {
                    "outcome": "rolled_back",
                    "failed_ord": reject["ord"],
                    "reason": reject["reason"],
                }
            self.batches.append(report)
        return committed_records


def compute_intake_counts(data_dir):
    """Return payload counts per cycle and entity, plus counts of unusable payloads and rejected records by reason."""
    sites = ReferenceSiteMaster(data_dir)
    feeds = ingest(data_dir)
    payloads_by_feed = defaultdict(list)
    for payload in route_payloads(data_dir):
        payloads_by_feed[payload["cycle_no"], payload["entity"]].append(payload)
    counts, reasons = [], Counter()
    for key, payloads in payloads_by_feed.items():
        unusable = [
            payload["state"]
            for payload in payloads
            if payload["state"] not in ("ok", "empty")
        ]
        rejects = list(filter(None, map(sites.refusal, feeds[key])))
        reasons.update(unusable + rejects)
        totals = {
            "payloads": len(payloads),
            "unusable": len(unusable),
            "records": sum(payload["records"] for payload in payloads),
            "rejects": len(rejects),
            "last_fetched_at": max(payload["fetched_at"] for payload in payloads),
        }
        counts.append(payloads[0] | totals)
    return counts, reasons
