"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder. ``bundles/`` holds ``.warc.zst`` files, in which records are grouped into frames: large enough
to compress well, small enough to fetch for one record. The table ``index`` maps each record's id to its bundle, its
frame, and its offset and length within the frame. Bundles are written by the tasks that read the pages, so payloads
are shuffled only if there are too many duplicates to broadcast their digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from muster.functions.columns import named_exprs
from muster.llm.batching import rows_to_batches, batch_by_size, batches_to_rows
from muster.llm.files import ArrowFolder, resolve_arrow_folder, repartition_listing
from muster.llm.seekable import SeekableReader, SeekableWriter
from muster.llm.tables import limit_arrow_batch_size
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.pinning import materialize
from muster.sources.tables import table_path, write_table

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class ArchiveLayout:
    """Payloads of ``revisit_bytes`` or more are deduplicated. Frame sizes are uncompressed, bundle sizes compressed."""

    revisit_bytes: int = 1000
    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


class _Record(NamedTuple):
    record_id: str
    page_id: int | None
    data: bytes


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)`` to a new archive, and return its index.

    The payload is the UTF-8 HTML, or empty for null. Among duplicate payloads of at least ``layout.revisit_bytes``,
    the highest ``page_id`` is written as a response and the rest as revisits. Rows tied for that id are all responses,
    and null ids sort lowest. Record ids are derived from page id and payload, so duplicate rows share an id. Spaces
    and control characters in URLs are percent-encoded. ``date`` defaults to now. Other columns are not read.
    """
    limit_arrow_batch_size(pages.sparkSession)
    bundles = resolve_arrow_folder(pages.sparkSession, f"{folder}/bundles")
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    df = df.withColumn("content", F.expr("unhex(sha2(payload, 256))"))
    by_digest = df.where(F.length("payload") >= layout.revisit_bytes).groupBy("content")
    originals = (
        by_digest.agg(*named_exprs(original="max(page_id)", copies="count(*)"))
        .where("copies > 1")
        .drop("copies")
    )
    df = skew_safe_join(df, materialize_join_side(originals), "content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            _write_bundles(
                (
                    _serialize_record(*row, timestamp)
                    for row in batches_to_rows(batches)
                ),
                bundles,
                layout,
            ),
            _INDEX_SCHEMA,
        )

    df = df.selectExpr(
        "page_id", "url", "payload", "nullif(original, page_id) AS refers_to"
    )
    return write_table(
        df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
        folder,
        "index",
    )


def read_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        table_path(folder, "index")
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch and parse the records for the given archive index rows. Only the frames containing them are read.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload and, for responses, are validated
    against ``payload``. A revisit's ``payload`` is null, and ``refers_to`` is the page id of its response.
    """
    bundles = resolve_arrow_folder(index.sparkSession, f"{folder}/bundles")

    def iter_records(locations: Iterator[tuple]) -> Iterator[tuple]:
        for bundle, bundle_locations in groupby(locations, itemgetter(0)):
            with bundles.open(bundle) as file:
                reader = SeekableReader(file)
                for frame_idx, frame_locations in groupby(
                    bundle_locations, itemgetter(1)
                ):
                    frame = reader.frame(frame_idx)
                    yield from (
                        _parse_record(frame[offset : offset + length])
                        for _, _, offset, length in frame_locations
                    )

    locations = repartition_listing(
        index.select("bundle", "frame", "offset", "length"),
        "bundle",
        F.expr("frame div 16"),
    )
    return locations.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        lambda batches: rows_to_batches(
            iter_records(batches_to_rows(batches)), _RECORDS_SCHEMA
        ),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def restore_pages(index: DataFrame, folder: str) -> DataFrame:
    """Return ``(page_id, url, html)`` for the given archive index rows, resolving each revisit to its payload.

    A response is fetched once for all its revisits, even if it is not in ``index``. Null HTML is restored as an empty
    string, and URLs are returned as stored in the record.
    """
    records = materialize(read_records(index, folder))
    revisits = records.where("record_type = 'revisit'").drop("payload")
    referenced_ids = materialize_join_side(
        revisits.selectExpr("refers_to AS page_id").distinct()
    )
    locations = skew_safe_join(
        read_archive_index(index.sparkSession, folder),
        referenced_ids,
        "page_id",
        how="left_semi",
    )
    originals = read_records(locations.dropDuplicates(["record_id"]), folder).where(
        "record_type = 'response'"
    )
    originals = originals.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    )
    # Without the hint Spark may broadcast the payloads, because it estimates their size from the index rows.
    resolved = skew_safe_join(
        revisits, originals.hint("merge"), "refers_to", "payload_digest"
    )
    pages = records.where("record_type = 'response'").unionByName(resolved)
    return pages.selectExpr("page_id", "url", "string(payload) AS html")


def _write_bundles(
    records: Iterator[_Record], bundles: ArrowFolder, layout: ArchiveLayout
) -> Iterator[tuple]:
    """Write the records to bundles and yield an index row for each."""
    frames = batch_by_size(records, lambda record: len(record.data), layout.frame_bytes)
    for first_frame in frames:
        name, stream = bundles.create(".warc.zst")
        with stream:
            writer = SeekableWriter(stream, layout.level)
            for frame in chain([first_frame], frames):
                frame_idx, offset = (
                    writer.add_frame(b"".join(record.data for record in frame)),
                    0,
                )
                for record in frame:
                    yield record.record_id, record.page_id, name, frame_idx, offset, len(
                        record.data
                    )
                    offset += len(record.data)
                if stream.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    timestamp: str,
) -> _Record:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    is_response = refers_to is None
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (payload if is_response else b"")
    )
    record_id = _record_id(page_id, digest)
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": timestamp,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or ""
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if is_response else _REVISIT_PROFILE,
        "WARC-Refers-To": None if is_response else f"<{_record_id(refers_to, digest)}>",
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return _Record(
        record_id, page_id, b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id} {digest}").urn


def _parse_record(record: bytes) -> tuple:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    size = int(http_header.rpartition(b" ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    record_id = fields["WARC-Record-ID"].strip("<>")
    record_type = fields["WARC-Type"]
    if record_type == "revisit":
        payload = None
    elif (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
        raise ValueError(f"the payload of {record_id} does not match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        record_id,
        record_type,
        page_id,
        fields["WARC-Target-URI"] or None,
        size,
        digest.hex(),
        refers_to,
        payload,
    )
