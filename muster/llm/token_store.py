"""Store a corpus as one stream of token ids, in Re-Pair compressed shards with random access for training loaders.

A store is a folder. ``shards/`` contains the files described in ``shard_format``, and the ``manifest`` table lists
each shard's name, its ``start`` offset in the stream and its document, token and byte counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from muster.functions.columns import named_exprs
from muster.llm.batching import rows_to_batches, batches_to_rows
from muster.llm.encoding import Encoder
from muster.llm.files import resolve_arrow_folder, repartition_listing
from muster.llm.shard_format import ShardReader, serialize_shard
from muster.llm.tables import limit_arrow_batch_size
from muster.llm.words import iter_text_chunks
from muster.operators.ordered import sum_before
from muster.operators.pinning import materialize, materialize_with_count
from muster.sources.storage import exists
from muster.sources.tables import table_path, write_table

# Target bytes of input text per shard.
SHARD_TEXT_BYTES = 4 << 20
# Target bytes of shard data per read task.
TASK_BYTES = 16 << 20
# Bin size in tokens for the range join between requested ranges and shards. Roughly the size of one shard.
CELL_TOKENS = 1 << 20

_MANIFEST_SCHEMA = "shard string, start long, n_docs long, n_tokens long, n_bytes long"
_WRITTEN_SHARDS_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        **dict.fromkeys(("place", "n_docs", "n_tokens", "n_bytes"), pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
_RANGE_FRAGMENTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("start", "end", "origin"), pa.int64()),
        "ids": pa.list_(pa.int32()),
    }
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each row's full text, append ``end_id``, write a new store in ``doc_id`` order and return its manifest.

    Null and empty texts encode to just ``end_id``. Null ids sort first. Rows with duplicate ids are all written, ordered
    by a hash of their text. Empty input produces a store with no shards. Other columns are not read. The tokenizer's JSON
    file is read on the driver and broadcast. Texts are shuffled once, and each task streams its partition into shards.
    """
    spark = docs.sparkSession
    if exists(spark, table_path(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds a token store")
    if end_id < 0:
        raise ValueError("end_id must not be negative")
    limit_arrow_batch_size(spark)
    shards = resolve_arrow_folder(spark, f"{folder}/shards")
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer.value:
            tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
        encoder = tokenizer.value["encoder"]
        for sort_key, chunk in enumerate(
            iter_text_chunks(batches, shard_text_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_ends = offsets[1:] + np.arange(1, len(offsets))
            data = serialize_shard(
                chunk["doc_id"], doc_ends, ids, max(encoder.vocabulary_size, end_id + 1)
            )
            name, stream = shards.create(".repair")
            with stream:
                stream.write(data)
            yield name, sort_key, len(chunk), len(ids), len(data)

    # The input partition id is only a salt that spreads heavily duplicated rows over several range partitions.
    df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS split",
        "text",
    )
    df = df.repartitionByRange("doc_id", "tie", "split").sortWithinPartitions(
        "doc_id", "tie"
    )
    shard_stats = df.mapInArrow(
        lambda batches: rows_to_batches(write_shards(batches), _WRITTEN_SHARDS_SCHEMA),
        from_arrow_schema(_WRITTEN_SHARDS_SCHEMA),
    )
    # Each task yields only a few rows, so coalesce them first to avoid one tiny checkpoint file per task.
    shard_stats, n_shards = materialize_with_count(
        shard_stats.repartition("place").coalesce(spark.sparkContext.defaultParallelism)
    )
    manifest = sum_before(
        shard_stats, [], ["place"], F.col("n_tokens"), "start", at_most=n_shards
    )
    return write_table(
        manifest.select("shard", "start", "n_docs", "n_tokens", "n_bytes"),
        folder,
        "manifest",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(table_path(folder, "manifest"))


def read_documents(
    manifest: DataFrame, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode the shards listed in a full or filtered manifest into ``(doc_id, start, n_tokens, ids_crc32, ids)``.

    ``start`` is the document's token offset in the store. The checksum covers the document's token ids, including the
    end id, as little-endian 32-bit integers. The ``ids`` column is omitted if ``with_ids`` is false.
    """
    shards = resolve_arrow_folder(manifest.sparkSession, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, shard_start in batches_to_rows(batches):
            with shards.open(name) as file:
                shard = ShardReader(file)
                ids = shard.ids(0, shard.bounds[-1])
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(shard.bounds.tolist())
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    shard.bounds, ids.view(np.int32)
                )
            yield pa.record_batch(columns)

    total_bytes = manifest.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    shard_listing = manifest.select("shard", "start").repartition(n_partitions)
    return shard_listing.mapInArrow(
        read_shards,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )


def read_ranges(manifest: DataFrame, folder: str, ranges: DataFrame) -> DataFrame:
    """Return ``(start, end, ids)`` for each distinct token range. Ranges may span documents and shards.

    Only the symbols around a range are read and expanded. Ends are exclusive, and positions outside the store have no
    ids, so a null, empty or reversed range returns an empty list. Other columns are not read.
    """
    shards = resolve_arrow_folder(manifest.sparkSession, f"{folder}/shards")

    def read_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, requests in groupby(batches_to_rows(batches), itemgetter(0)):
            with shards.open(name) as file:
                shard = ShardReader(file)
                for _, shard_start, start, end in requests:
                    ids = shard.ids(
                        max(start - shard_start, 0),
                        min(end - shard_start, shard.bounds[-1]),
                    )
                    yield start, end, shard_start, ids.view(np.int32)

    ranges = materialize(
        ranges.select(*named_exprs(start="bigint(start)", end="bigint(end)")).distinct()
    )
    shard_ranges = repartition_listing(
        _join_shards_to_ranges(manifest, ranges),
        "shard",
        F.expr(f"start div {CELL_TOKENS // 16}"),
    )
    decoded = shard_ranges.sortWithinPartitions("shard", "start").mapInArrow(
        lambda batches: rows_to_batches(
            read_fragments(batches), _RANGE_FRAGMENTS_SCHEMA
        ),
        from_arrow_schema(_RANGE_FRAGMENTS_SCHEMA),
    )
    concat_exprs = named_exprs(
        ids="flatten(sort_array(collect_list(struct(origin, ids)) FILTER (WHERE ids IS NOT NULL)).ids)"
    )
    return (
        decoded.unionByName(ranges, allowMissingColumns=True)
        .groupBy("start", "end")
        .agg(*concat_exprs)
    )


def _join_shards_to_ranges(manifest: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return ``(shard, origin, start, end)`` for each overlapping shard and range.

    Uses a binned range join, keeping each pair only in its first shared bin to avoid duplicates.
    """

    def explode_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        bin_expr = f"explode(sequence({start} div {CELL_TOKENS}, ({end} - 1) div {CELL_TOKENS})) AS cell"
        return df.where(f"{start} < {end}").selectExpr("*", bin_expr)

    max_offset = manifest.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0] or 0
    shard_bins = explode_bins(
        manifest.select(
            "shard", *named_exprs(origin="start", bound="start + n_tokens")
        ),
        "origin",
        "bound",
    )
    range_bins = explode_bins(
        ranges.dropna(), "greatest(start, 0)", f"least(end, {max_offset})"
    )
    overlap_filter = f"start < bound AND origin < end AND cell = greatest(start, origin) div {CELL_TOKENS}"
    return (
        range_bins.join(shard_bins, "cell")
        .where(overlap_filter)
        .select("shard", "origin", "start", "end")
    )
