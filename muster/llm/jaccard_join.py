"""Exact n-gram Jaccard self-join and near-duplicate grouping using signature trees.

Rows with identical shingle sets are deduplicated first. ``shingle_blocks`` ensures that any two similar sets share a
block. Each block is split into slices of bounded size, one or two slices form a tile, and ``signature_trees`` finds
the similar pairs in each tile. Nothing is capped or sampled, so the result is exact apart from collisions of 64-bit
shingle hashes.

Grouping only needs enough edges to connect each component. Each slice is therefore self-joined first, after which
tiles between two slices of a block's largest component are skipped. In a large cluster of near-duplicates, only the
few still outside that component are compared with all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from muster.functions.columns import named_exprs
from muster.llm.batching import rows_to_batches, batches_to_rows
from muster.llm.shingle_blocks import SimilarityConfig, assign_blocks, build_sketches
from muster.llm.signature_trees import Member, similar_pairs
from muster.llm.tables import row_key, exclude_by_row_key
from muster.llm.words import iter_text_chunks
from muster.operators.components import connected_components
from muster.operators.joins import (
    skew_safe_join,
    broadcast_if_small,
    materialize_join_side,
)
from muster.operators.pinning import materialize, materialize_with_count
from muster.sources.storage import scratch_folder

# Approximate slice size in sets or in shingles, whichever limit is reached first.
SLICE_SETS = 256
SLICE_SHINGLES = 500_000
# Replicate a block's most representative member and about this many others to every slice to connect their components.
_MAX_PIVOTS = 8

_EDGES_SCHEMA = pa.schema(
    {"a": pa.binary(), "b": pa.binary(), "similarity": pa.float64()}
)
# Selects a group's representative row: the smallest id, nulls last.
_FIRST_ROW_SQL = "min(struct(doc_id IS NULL, doc_id, key))"


class SimilarPairs(NamedTuple):
    """The join result, with exact duplicates grouped into classes instead of expanded into pairs.

    ``classes`` has ``(doc_id, n_shingles, class_id)`` for every row; the class id is the smallest id with the same
    shingles. ``pairs`` has ``(left_id, right_id, similarity)`` for each pair of similar classes, smaller id first.
    """

    classes: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs by comparing whole texts. Edge cases are handled as in ``near_duplicate_groups``."""
    with scratch_folder(docs.sparkSession) as scratch_dir:
        tables = _JoinTables(docs, similarity, scratch_dir)
        edges = tables.links(
            _build_cross_slice_tiles(
                tables.members.withColumn("settled", F.lit(False))
            ),
            spanning=False,
        )
        class_ids = tables.sets.groupBy("digest").agg(
            *named_exprs(class_id="min(doc_id)")
        )
        pairs = skew_safe_join(
            skew_safe_join(edges.distinct(), class_ids.toDF("a", "a_id"), "a"),
            class_ids.toDF("b", "b_id"),
            "b",
        )
        id_cols = named_exprs(
            left_id="least(a_id, b_id)", right_id="if(a_id <=> left_id, b_id, a_id)"
        )
        classes = skew_safe_join(tables.rows, class_ids, "digest")
        classes = classes.selectExpr(
            "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
        )
        return SimilarPairs(
            materialize(classes), materialize(pairs.select(*id_cols, "similarity"))
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, key, leads)`` for every row. Extra input columns are not read.

    ``component_id`` is the smallest id in the row's connected component of similar whole texts. ``key`` is the
    ``row_key``, and ``leads`` flags the one key per group that has this id. A text without words matches nothing.
    Rows are matched on text alone, so duplicate and null ids only affect the group labels.
    """
    with scratch_folder(docs.sparkSession) as scratch_dir:
        tables = _JoinTables(docs, similarity, scratch_dir)
        grouped = skew_safe_join(
            tables.sets, _find_components(tables, scratch_dir), "digest"
        )
        grouped = grouped.withColumn("component", F.coalesce("component", "digest"))
        representatives = (
            grouped.groupBy("component")
            .agg(*named_exprs(first=_FIRST_ROW_SQL, members="count(*)"))
            .where("members > 1")
        )
        empty_docs = tables.rows.where("n_shingles = 0")
        rows = skew_safe_join(grouped, representatives, "component").unionByName(
            empty_docs, allowMissingColumns=True
        )
        component_id, is_representative = named_exprs(
            component_id="nvl(first.doc_id, doc_id)", leads="nvl(first.key = key, true)"
        )
        return materialize(
            rows.select("doc_id", "n_shingles", component_id, "key", is_representative)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows without words are always kept."""
    key_counts = (
        near_duplicate_groups(docs, similarity)
        .where("n_shingles > 0")
        .groupBy("key", "leads")
        .count()
    )
    duplicate_keys = materialize(key_counts.where("NOT leads OR count > 1"))
    unique_docs = exclude_by_row_key(docs, duplicate_keys.select("key"))
    repeated_keys, num_repeated = materialize_with_count(
        duplicate_keys.where("leads").select("key")
    )
    if not num_repeated:
        return unique_docs
    exact_duplicates = docs.join(
        broadcast_if_small(repeated_keys, num_repeated),
        row_key() == repeated_keys["key"],
        "left_semi",
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


class _JoinTables:
    """Intermediate join tables: all ``rows``, non-empty shingle ``sets``, and block ``members`` and their texts."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, scratch_dir: str
    ) -> None:
        self._similarity = similarity
        sketches = materialize(build_sketches(docs, similarity), scratch_dir)
        self.rows = sketches.select("doc_id", "key", "digest", "n_shingles")
        self.sets = self.rows.where("n_shingles > 0")
        digests = self.sets.selectExpr("key", "digest AS component").distinct()
        self.members = materialize(
            skew_safe_join(assign_blocks(sketches, similarity), digests, "key"),
            scratch_dir,
        )
        member_keys = materialize_join_side(self.members.select("key").distinct())
        texts = docs.select(row_key().alias("key"), "text").join(
            member_keys, "key", "left_semi"
        )
        self._texts = materialize(texts.distinct(), scratch_dir)

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return similarity edges between the ``component`` labels of members assigned a ``tile`` and ``side``."""
        similarity = self._similarity

        def iter_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, Member]]:
            for chunk in iter_text_chunks(batches):
                assignments = batches_to_rows([chunk.drop_columns("text")])
                for (tile, side, component), shingles in zip(
                    assignments, similarity.shingles(chunk["text"])
                ):
                    yield tile, Member(shingles, side, component)

        def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            threshold = similarity.exact_threshold
            for _, tile_members in groupby(iter_members(batches), itemgetter(0)):
                for a, b, overlap in similar_pairs(
                    [member for _, member in tile_members], threshold, spanning
                ):
                    yield *sorted((a.group, b.group)), overlap / (
                        len(a.tokens) + len(b.tokens) - overlap
                    )

        tile_texts = tiles.join(self._texts, "key").select(
            "tile", "side", "component", "text"
        )
        by_tile = tile_texts.repartition("tile").sortWithinPartitions("tile")
        return by_tile.mapInArrow(
            lambda batches: rows_to_batches(iter_edges(batches), _EDGES_SCHEMA),
            from_arrow_schema(_EDGES_SCHEMA),
        )


def _find_components(tables: _JoinTables, scratch_dir: str) -> DataFrame:
    """Return ``(digest, component)`` for each shingle set with at least one edge."""
    centre_sql = "max(struct(reach / n_shingles, key)).key"
    sizes = tables.members.groupBy("block").agg(
        *named_exprs(
            sets="count(*)", slices=_slice_count_sql("true"), centre=centre_sql
        )
    )
    split_blocks, num_split = materialize_with_count(sizes.where("slices > 1"))
    split_blocks = broadcast_if_small(split_blocks, num_split)
    edges = materialize(
        tables.links(
            _build_intra_slice_tiles(
                skew_safe_join(tables.members, split_blocks, "block")
            ),
            spanning=True,
        ),
        scratch_dir,
    )
    if num_split:
        split_members = skew_safe_join(
            tables.members, split_blocks, "block", how="left_semi"
        ).withColumnRenamed("component", "node")
        split_members = skew_safe_join(
            split_members, connected_components(edges), "node"
        )
        split_members = materialize(
            split_members.withColumn("component", F.coalesce("component", "node")),
            scratch_dir,
        )
        sizes = split_members.groupBy("block", "component").count()
        largest = sizes.groupBy("block").agg(
            *named_exprs(largest="max(struct(count, component)).component")
        )
        split_members = skew_safe_join(
            split_members, materialize_join_side(largest), "block"
        ).withColumn("settled", F.expr("component = largest"))
        edges = edges.union(
            tables.links(_build_cross_slice_tiles(split_members), spanning=True)
        )
    return connected_components(edges).toDF("digest", "component")


def _slice_count_sql(condition: str) -> str:
    """Return an SQL aggregate for the number of slices needed for a block's members that match ``condition``."""
    set_count = f"count_if({condition})"
    shingle_count = f"sum(if({condition}, n_shingles, 0))"
    return f"least({set_count}, ceil(greatest({set_count} / {SLICE_SETS}, {shingle_count} / {SLICE_SHINGLES})))"


def _build_intra_slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice. ``sets``, ``slices`` and ``centre`` are null for single-slice blocks."""
    is_pivot_sql = f"key = centre OR pmod(xxhash64(key, block), sets) < {_MAX_PIVOTS}"
    slice_ids_sql = f"if({is_pivot_sql}, sequence(0, slices - 1), array(coalesce(pmod(key, slices), 0)))"
    assigned = members.withColumn("side", F.explode(F.expr(slice_ids_sql)))
    return assigned.withColumn("tile", F.array("block", "side"))


def _build_cross_slice_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a block, except pairs where both are ``settled``.

    Slices of unsettled (``open``) members are numbered first. Each is paired with itself and with every later slice.
    """
    slice_counts = members.groupBy("block").agg(
        *named_exprs(
            open=_slice_count_sql("NOT settled"), closed=_slice_count_sql("settled")
        )
    )
    return (
        skew_safe_join(members, slice_counts.where("open > 0"), "block", how="inner")
        .withColumn(
            "side", F.expr("if(settled, open + pmod(key, closed), pmod(key, open))")
        )
        .withColumn(
            "other",
            F.explode(F.expr("sequence(0, if(settled, open, open + closed) - 1)")),
        )
        .withColumn(
            "tile",
            F.array("block", F.least("side", "other"), F.greatest("side", "other")),
        )
    )
