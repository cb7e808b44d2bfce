"""Detect benchmark contamination in a corpus using a persisted positional inverted index.

The index is partitioned by document, as in a search engine: each row is a segment covering a few megabytes of text,
with its own terms and postings. Indexing and searching require no shuffle, and posting lists are bounded by the
segment size regardless of term frequency. The index is built once and can be reused across benchmarks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are compared as
strings, not as hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.llm.arrays import lengths_to_offsets, concat_ranges, count_values
from muster.llm.postings import Segment, Spans, build_postings
from muster.llm.tables import limit_arrow_batch_size, row_key, exclude_by_row_key
from muster.llm.words import ALPHANUMERIC, split_words, iter_text_chunks
from muster.operators.joins import skew_safe_join
from muster.operators.pinning import materialize
from muster.sources.storage import scratch_folder

WINDOW_WORDS = 10
SEGMENT_BYTES = 4 << 20
# Approximate amount of benchmark text to broadcast per block.
BLOCK_BYTES = 2 << 20

_INDEX_SCHEMA = "docs array<struct<doc_id: long, key: long, n_words: long>>, terms array<string>, positions array<array<int>>"
_MATCHES_SCHEMA = "doc_id long, key long, item_id long, start long, end long"
# Rows are large, so check the page size after every row. Parquet v2 pages delta-encode the positions.
_PARQUET_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": False,
}
_WORDS_COVERED_SQL = """aggregate(spans, struct(0L AS words, 0L AS reach), (so_far, span) -> struct(
    so_far.words + greatest(span.end - greatest(span.start, so_far.reach), 0) AS words,
    greatest(span.end, so_far.reach) AS reach)).words"""


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the full text of every row, write the index to a new path and return it. Other columns are not read."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, SEGMENT_BYTES):
            words = split_words(chunk["text"], ALPHANUMERIC)
            doc_metadata = chunk.select(["doc_id", "key"]).append_column(
                "n_words", pa.array(np.diff(words.bounds))
            )
            columns = (doc_metadata.to_struct_array(), *build_postings(words.strings()))
            row = [
                pa.ListArray.from_arrays([0, len(column)], column) for column in columns
            ]
            yield pa.record_batch(row, ["docs", "terms", "positions"])

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text")
    texts.mapInArrow(build_segments, _INDEX_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def find_matches(
    index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the document spans that match ``items (item_id, text)`` as ``(doc_id, key, item_id, start, end)``.

    Searches for every n-gram of ``window`` words in an item, or the whole item if it is shorter. A match contains
    the words in order with at most ``slop`` intervening words in total; 0 requires an exact phrase match.
    Overlapping matches of the same item are merged. ``start`` and ``end`` are zero-based word offsets, ``end`` is
    exclusive, and ``key`` is the ``row_key``.

    Null texts and texts without words never match. Duplicate items count once, and IDs may be null or non-unique.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    limit_arrow_batch_size(index.sparkSession)
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    n_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    )
    block_matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        broadcast_items = index.sparkSession.sparkContext.broadcast(block_items)
        block_matches.append(
            materialize(_search_index(index, broadcast_items, window, slop))
        )
        broadcast_items.destroy()
    return reduce(DataFrame.union, block_matches)


def summarize_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for every indexed row, including duplicates.

    ``n_hit`` is the number of words covered by at least one match. ``item_ids`` is sorted and excludes nulls.
    """
    spans = matches.groupBy("key").agg(
        *named_exprs(spans="sort_array(collect_set(struct(start, end, item_id)))")
    )
    return (
        skew_safe_join(index.select(F.inline("docs")), spans, "key")
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .select(
            "doc_id",
            "n_words",
            *named_exprs(
                n_hit=_WORDS_COVERED_SQL,
                item_ids="sort_array(array_distinct(array_compact(spans.item_id)))",
            ),
            "spans",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the rows that ``find_matches`` does not match, preserving all columns. Uses a temporary index."""
    with scratch_folder(docs.sparkSession) as temp_dir:
        return exclude_by_row_key(
            docs,
            find_matches(
                build_index(docs, f"{temp_dir}/index"), items, window, slop
            ).select("key"),
        )


class _Windows:
    """Distinct windows of a single width, stored as rows of word IDs and mapped to the items that contain them."""

    def __init__(self, word_ids: np.ndarray, items: np.ndarray) -> None:
        self.phrases, phrase_ids = np.unique(word_ids, axis=0, return_inverse=True)
        pairs, _ = count_values(phrase_ids.ravel() << 32 | items)
        self._items = pairs & 0xFFFFFFFF
        self._holders = np.bincount(pairs >> 32)

    def of_items(self, spans: Spans) -> Spans:
        """Map each window's spans to the items that contain the window, merging overlaps."""
        item_counts = self._holders[spans.owner]
        items = self._items[
            concat_ranges(lengths_to_offsets(self._holders)[spans.owner], item_counts)
        ]
        return Spans(
            items,
            np.repeat(spans.start, item_counts),
            np.repeat(spans.end, item_counts),
        ).merged()


def _build_windows(items: pa.Table, window: int) -> tuple[pa.Array, list[_Windows]]:
    """Return the items' vocabulary and their dictionary-encoded windows, grouped by width."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, window)
    window_groups = []
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        counts = lengths[rows] - width + 1
        positions = concat_ranges(words.bounds[rows], counts)[:, None] + np.arange(
            width
        )
        window_groups.append(
            _Windows(encoded.indices.to_numpy()[positions], np.repeat(rows, counts))
        )
    return encoded.dictionary, window_groups


def _search_index(
    index: DataFrame, items: Broadcast, window: int, slop: int
) -> DataFrame:
    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, window_groups = _build_windows(items.value, window)
        for docs, terms, positions in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            doc_ids, keys, n_words = docs.values.flatten()
            segment = Segment(terms.values, positions.values, n_words.to_numpy())
            term_ids = segment.term_numbers(vocabulary)
            matches = [
                group.of_items(spans)
                for group in window_groups
                for spans in segment.find(term_ids[group.phrases], slop)
            ]
            if matches:
                item_indices, start, end = Spans(
                    *map(np.concatenate, zip(*matches))
                ).merged()
                row = segment.document_at(start)
                doc_start = segment.document_bounds[row]
                item_ids = items.value["item_id"].take(item_indices).combine_chunks()
                columns = [
                    doc_ids.take(row),
                    keys.take(row),
                    item_ids,
                    start - doc_start,
                    end - doc_start,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "key", "item_id", "start", "end"]
                )

    return index.mapInArrow(search_segments, _MATCHES_SCHEMA)
