"""Tests for WARC archives: exact round trips, random access and standard zstd compatibility. All pages are synthetic."""

import hashlib
import io
import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from muster.llm.jobs import archive_pages
from muster.llm.warc import (
    ArchiveLayout,
    read_archive_index,
    read_records,
    restore_pages,
    write_archive,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    frame,
    read_tuples,
    generate_text,
    write_corpus,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(frame_bytes=3000, bundle_bytes=4000)


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, body in payloads
            if body == payload and other_id is not None and len(body) >= 1000
        ]
        canonical_id = max(matching_ids, default=page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(0)
    bodies = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "é" * 499 + "e",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ] * 3
    bodies += [generate_text(rng, 100) for _ in range(200)]
    urls = (
        None,
        "",
        "https://site.example/a b\r\nWARC-Type: forged",
        "https://site.example/ñ?q=1: 2",
    )
    rows = [(page_id, urls[page_id % 4], html) for page_id, html in enumerate(bodies)]
    return rows + [
        (None, None, "é" * 500),
        (900, "u", "y" * 1000),
        (900, "u", "y" * 1000),
        (None, "u", "z" * 1000),
    ]


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    write_archive(frame(spark, pages, PAGES_SCHEMA), str(archive_dir), SMALL_LAYOUT)
    return archive_dir


def test_archives_sample_pages(spark, sample_dir):
    expected = expected_records(
        read_tuples(sample_dir, "pages", "page_id", "url", "html")
    )
    assert Counter(
        row[:5] for row in archive_pages(spark, sample_dir).collect()
    ) == Counter(expected)


def test_edge_case_pages_round_trip(spark, pages, archive):
    records = read_records(read_archive_index(spark, str(archive)), str(archive))
    summary = records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(summary.collect()) == Counter(expected_records(pages))
    payloads = dict(
        records.filter("record_type = 'response'")
        .select("page_id", "payload")
        .collect()
    )
    assert all(
        payloads[page_id] == (html or "").encode()
        for page_id, _, html in pages
        if page_id and page_id in payloads
    )
    assert (
        records.filter("page_id = 2").first().url
        == "https://site.example/a%20b%0D%0AWARC-Type:%20forged"
    )


def test_restores_revisits_when_referenced_response_is_filtered_out(
    spark, pages, archive
):
    index = read_archive_index(spark, str(archive))
    for max_page_id in (15, 1000):
        restored = restore_pages(
            index.filter(f"(page_id > {max_page_id}) IS NOT TRUE"), str(archive)
        )
        expected = [
            (page_id, html or "")
            for page_id, _, html in pages
            if (page_id or 0) <= max_page_id
        ]
        assert Counter(restored.select("page_id", "html").collect()) == Counter(
            expected
        )
    assert restore_pages(index.limit(0), str(archive)).collect() == []


def test_standard_zstd_decompression_yields_valid_warc(pages, archive):
    bundles = list((archive / "bundles").iterdir())
    record_ids = []
    referenced_ids = set()
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            headers = b"".join(iter(stream.readline, b"\r\n")).decode()
            stream.read(int(re.search(r"Content-Length: (\d+)", headers)[1]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            record_ids += re.findall("WARC-Record-ID: <(urn:uuid:.*)>", headers)
            referenced_ids.update(re.findall("WARC-Refers-To: <(.*)>", headers))
    assert (
        len(record_ids) == len(pages)
        and referenced_ids
        and referenced_ids <= set(record_ids)
        and len(bundles) > 8
    )


def test_fetches_record_without_reading_other_frames(spark, pages, tmp_path):
    index = write_archive(
        frame(spark, pages[50:100], PAGES_SCHEMA).coalesce(1),
        str(tmp_path),
        ArchiveLayout(frame_bytes=3000),
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    target = index.filter("frame = 3 AND offset > 0").first()
    (record,) = read_records(
        index.filter(index.record_id == target.record_id), str(tmp_path)
    ).collect()
    assert record.payload.decode() == pages[target.page_id][2]
    with pytest.raises(PythonException):
        read_records(index, str(tmp_path)).collect()


def test_write_fails_if_archive_exists(spark, pages, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(frame(spark, pages, PAGES_SCHEMA), str(archive))


def test_empty_table(spark, tmp_path):
    assert archive_pages(spark, write_corpus(tmp_path)).collect() == []


def test_ignores_orphan_files_from_failed_tasks(spark, pages, tmp_path):
    (tmp_path / "bundles").mkdir()
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"cut off on purpose")
    assert read_records(
        write_archive(frame(spark, pages, PAGES_SCHEMA), str(tmp_path)), str(tmp_path)
    ).count() == len(pages)
