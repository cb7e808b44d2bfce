"""Parse landed API responses into ordered records."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import json_text
from muster.functions.columns import named_exprs
from muster.functions.text import flag
from muster.operators.ordered import sum_before
from muster.operators.pinning import coalesce_by_row_count, materialize_with_count
from muster.schemas import ENTITIES

UNROUTED = "unrouted"
UNUSABLE_STATES = ("failed", "malformed", "not_array")


class PayloadInventory(NamedTuple):
    """Landed ``payloads`` and ``chunks``, a materialized metadata table with at most ``size`` rows and no bodies.

    A chunk is a payload routed to one ``entity``, with its ``state``, its number of ``records`` and the ``copy`` to read.
    """

    payloads: DataFrame
    chunks: DataFrame
    size: int

    def usable(self) -> DataFrame:
        return self.chunks.filter(f"records > 0 AND entity != '{UNROUTED}'").drop(
            "url", "state"
        )


def route_feeds(
    payloads: DataFrame, manifest: DataFrame, keep_unrouted: bool = False
) -> DataFrame:
    """Join payloads to the manifest on cycle and URL, returning one row per matching ``entity`` with ``started_at``."""
    validated_manifest = manifest.withColumn(
        "body", F.when(json_text.is_json("body"), F.col("body"))
    )
    routes = (
        explode_members(validated_manifest, "body")
        .filter("json_type = 'string'")
        .filter(F.col("field").isin(*ENTITIES))
        .select("cycle_no", "started_at", *named_exprs(url="text", entity="field"))
    )
    routed = payloads.join(
        routes, ["cycle_no", "url"], "left" if keep_unrouted else "inner"
    )
    return routed.fillna({"entity": UNROUTED})


def inspect_bodies(payloads: DataFrame) -> DataFrame:
    """Add each body's ``state`` and its number of ``records``."""
    record_count = F.col("records")
    state = (
        F.when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .when(F.isnull("body"), "failed")
        .when(json_text.is_json("body"), "not_array")
        .otherwise("malformed")
    )
    with_counts = payloads.withColumn(
        "records", json_text.array_length("body").cast("bigint")
    )
    return with_counts.withColumn("state", state).withColumn(
        "records", F.zeroifnull(record_count)
    )


def build_inventory(
    payloads: DataFrame, manifest: DataFrame, entities: Sequence[str] = ENTITIES
) -> PayloadInventory:
    """Route, inspect and deduplicate the payloads for the given entities, plus any unrouted payloads.

    ``add_copy_number`` distinguishes duplicates by file position. Payloads without a ``copy`` column are deduplicated first.
    """
    if "copy" not in payloads.columns:
        payloads = payloads.distinct().withColumn("copy", F.xxhash64(*payloads.columns))
    routed = route_feeds(payloads, manifest, keep_unrouted=True).filter(
        F.col("entity").isin(*entities, UNROUTED)
    )
    chunks = inspect_bodies(routed).groupBy(
        "payload_id", "cycle_no", "url", "entity", "started_at", "state", "records"
    )
    chunks, chunk_count = materialize_with_count(
        chunks.agg(*named_exprs(copy="min(copy)"))
    )
    return PayloadInventory(
        payloads, coalesce_by_row_count(chunks, chunk_count), chunk_count
    )


def scan_catalog(inventory: PayloadInventory) -> DataFrame:
    """Return ``(cycle_no, entity, started_at, ord, raw, is_object)`` for each array element in the routed chunks.

    ``ord`` is the 0-based index within a catalog, ordered by payload and then position, and ``raw`` is the original
    element text. Offsets are computed from the inventory alone, so bodies are never sorted or aggregated.
    """
    feed_keys = ("cycle_no", "entity", "started_at")
    offsets = sum_before(
        inventory.usable(),
        feed_keys,
        ["payload_id"],
        F.col("records"),
        "first_ord",
        inventory.size,
    )
    elements = explode_elements(join_bodies(offsets, inventory.payloads))
    return elements.selectExpr(
        *feed_keys, "first_ord + position AS ord", "raw", "is_object"
    )


def join_bodies(chunks: DataFrame, payloads: DataFrame) -> DataFrame:
    # Without the hint Spark may broadcast the bodies, because it estimates them at the default string size.
    return payloads.select("payload_id", "copy", "body").join(
        chunks.hint("shuffle_hash"), ["payload_id", "copy"]
    )


def explode_elements(payloads: DataFrame) -> DataFrame:
    """Explode ``body``, a JSON array of length ``records``, into one row per element: ``position, raw, is_object``."""
    elements = payloads.select(
        "*",
        F.posexplode(json_text.extract_array_elements("body", "records")).alias(
            "position", "raw"
        ),
    )
    return elements.drop("body", "records").withColumn(
        "is_object", F.col("raw").startswith("{")
    )


def explode_members(df: DataFrame, json_column: str) -> DataFrame:
    """Explode a column of valid JSON objects into one row per key: ``field``, ``json_type`` and, for strings, ``text``.

    Duplicate keys keep their last value. An empty object produces one row with a null field, and
    ``is_last`` is true for exactly one row per object.
    """
    other_columns = [name for name in df.columns if name != json_column]
    return (
        df.select(
            *other_columns, json_text.parse_tagged_members(json_column).alias("members")
        )
        .selectExpr("*", "map_keys(members) AS keys")
        .selectExpr(
            "*",
            "array_size(keys) - 1 AS last",
            "array_size(array_distinct(keys)) - 1 AS last_distinct",
        )
        .selectExpr("*", "posexplode_outer(members) AS (at, key, value)")
        .filter(
            "at IS NULL OR last = last_distinct OR NOT array_contains(slice(keys, at + 2, last), key)"
        )
        .select(
            *other_columns,
            json_text.untag("key").alias("field"),
            json_text.tagged_type("value").alias("json_type"),
            json_text.untag("value").alias("text"),
            *named_exprs(is_last="at IS NULL OR at = last"),
        )
    )


def project_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the given source fields from ``raw``. Other keys are ignored, and missing fields are null.

    The exception is a client's ``is_active``, which defaults to true when missing. Requesting it also adds
    ``bad_flag``, which marks values that are present but are not valid booleans.
    """
    parsed = json_text.extract_members(F.expr("IF(is_object, raw, NULL)"), fields)
    # A generator parses each record once; a projection would be inlined into every downstream filter.
    projected = records.select("*", F.inline_outer(F.array(parsed)))
    if "is_active" not in fields:
        return projected

    parsed_flag = flag("is_active")
    is_flag_missing = """entity = 'clients' AND is_object AND is_active IS NULL
        AND NOT array_contains(json_object_keys(raw), 'is_active')"""
    return projected.withColumns(
        {
            "bad_flag": F.expr("entity = 'clients' AND is_active IS NOT NULL")
            & parsed_flag.isNull(),
            "is_active": F.when(F.expr(is_flag_missing), True).otherwise(parsed_flag),
        }
    )
