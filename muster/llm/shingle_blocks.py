"""Group candidate near-duplicate documents into blocks without pairwise comparisons.

Under any fixed shingle ordering, two sets with Jaccard similarity t share a shingle within the first 1 - t fraction
of each (prefix filtering; Chaudhuri, Ganti and Kaushik, ICDE 2006). Each shingle added to the prefixes guarantees one
more shared shingle (Wang, Li and Feng, SIGMOD 2012). Shingles that recur across the corpus sort last, which keeps
boilerplate out of the prefixes.

Each prefix shingle picks one of the sets containing it as a representative and gives all of those sets a vote for
that representative's block. Similar sets share a minimum number of prefix shingles, so each can discard fewer than
half that many votes and still share a block with the other. This prunes chance overlaps between unrelated texts.
Near-duplicates end up in the same few blocks, and most documents are not assigned to any.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.llm.arrays import lengths_to_offsets, is_run_start, count_values
from muster.llm.batching import batch_by_size
from muster.llm.tables import limit_arrow_batch_size, row_key
from muster.llm.words import NON_WHITESPACE, ngram_hashes, split_words, iter_text_chunks
from muster.operators.joins import skew_safe_join
from muster.operators.pinning import materialize

# Recurring shingles are counted in 2 ** SLOT_BITS hash slots. The counts affect join cost only, never the result.
SLOT_BITS = 22
# A shingle is recurring if at least _RECURRENCES distinct texts contain it within a batch of about _STRETCH shingles.
_RECURRENCES, _STRETCH = 3, 1 << 21
# Prefixes are extended to guarantee _WITNESSES shared shingles, plus one per _SHINGLES_PER_WITNESS shingles in the set.
_WITNESSES, _SHINGLES_PER_WITNESS = 3, 50

_SKETCH_SCHEMA = """
    doc_id long, key long, digest binary, n_shingles long, n_rare long, rare array<long>, recurring array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words
        produces a single shingle. Null texts and texts without words produce none.
        """
        words = split_words(texts, NON_WHITESPACE)
        width = self.shingle_words
        word_hashes = words.hashes()
        shingle_hashes = ngram_hashes(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield ngram_hashes(word_hashes[start:end], max(end - start, 1))
            else:
                sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
                yield sorted_hashes[is_run_start(sorted_hashes)]


def digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a shingle set."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, shingle set digest and size, and prefix split into rare and recurring parts."""
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        _recurrence_levels(docs, similarity)
    )
    threshold = similarity.exact_threshold

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets, rare, recurring = (
                list(similarity.shingles(chunk["text"])),
                [],
                [],
            )
            for shingles in shingle_sets:
                levels = broadcast_levels.value[_hash_to_slot(shingles)]
                size = len(shingles)
                rare_count = len(shingles) - np.count_nonzero(levels)
                prefix_length = (
                    size
                    - math.ceil(threshold * size)
                    + _WITNESSES
                    + size // _SHINGLES_PER_WITNESS
                )
                prefix = np.argsort(levels, kind="stable")[:prefix_length]
                rare.append(shingles[prefix[:rare_count]])
                recurring.append(shingles[prefix[rare_count:]])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": chunk["key"],
                    "digest": [digest(shingles) for shingles in shingle_sets],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "n_rare": [len(shingles) for shingles in rare],
                    "rare": _to_list_array(rare),
                    "recurring": _to_list_array(recurring),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), row_key().alias("key"), "text"
    ).mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def assign_blocks(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return distinct ``(block, key, n_shingles, reach)`` rows such that any two similar sets share a block.

    Rows with identical shingle sets are deduplicated to one representative. ``reach`` is an upper bound on a set's
    overlap with any similar set, since they cannot share a shingle that sorts before the first one to cast a vote.
    A set is pruned from a block if matching the block's smallest set would require more overlap than that.
    """
    grouped_sketches = sketches.groupBy("digest", "n_shingles", "n_rare")

    def postings(prefix_col: str, skipped: str) -> DataFrame:
        deduplicated = grouped_sketches.agg(
            *named_exprs(key="min(key)", prefix=f"first({prefix_col})")
        )
        exploded = deduplicated.selectExpr(
            "*", "posexplode(prefix) AS (place, shingle)"
        )
        return exploded.selectExpr(
            "shingle", "key", "n_shingles", f"n_shingles - {skipped} - place AS reach"
        )

    # Nearly all rare shingles occur in a single set and none is a hot key, so one sort is enough. Length filter: a set
    # whose size is too far from both the next smaller and the next larger set cannot match any other in the partition.
    numer, denom = similarity.exact_threshold.as_integer_ratio()
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "key")
    size = F.col("n_shingles")
    prev_size = F.lag("n_shingles").over(by_size)
    next_size = F.lead("n_shingles").over(by_size)
    has_peer = (denom * prev_size >= numer * size) | (denom * size >= numer * next_size)
    first_key = F.first("key").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    rare_votes = (
        postings("rare", skipped="0")
        .withColumns({"block": first_key, "has_peer": has_peer})
        .filter("has_peer")
    )

    recurring = postings("recurring", skipped="n_rare")
    shingle_blocks = (
        recurring.groupBy("shingle")
        .agg(*named_exprs(block="min(key)", holders="count(*)"))
        .filter("holders > 1")
    )
    recurring_votes = skew_safe_join(recurring, shingle_blocks, "shingle", how="inner")
    votes = rare_votes.unionByName(recurring_votes, allowMissingColumns=True).groupBy(
        "block", "key", "n_shingles"
    )
    votes = votes.agg(*named_exprs(count="count(*)", reach="max(reach)"))

    min_overlap = f"(n_shingles * {numer} + {denom - 1}) div {denom}"
    min_votes = F.expr(
        f"least({min_overlap}, {_WITNESSES} + {min_overlap} div {_SHINGLES_PER_WITNESS})"
    )
    by_key = Window.partitionBy("key")
    total_votes = F.sum("count").over(by_key)
    cumulative_votes = F.sum("count").over(by_key.orderBy("count", "block"))
    is_needed = (total_votes >= min_votes) & (2 * cumulative_votes >= min_votes)
    members = votes.withColumns(
        {"needed": is_needed, "reach": F.max("reach").over(by_key)}
    ).filter("needed")
    members = materialize(members.select("block", "key", "n_shingles", "reach"))
    min_set_sizes = members.groupBy("block").agg(
        *named_exprs(smallest="min(n_shingles)")
    )
    overlap_filter = f"reach * {denom + numer} >= (n_shingles + smallest) * {numer}"
    return (
        skew_safe_join(members, min_set_sizes, "block")
        .filter(overlap_filter)
        .drop("smallest")
    )


def _recurrence_levels(docs: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Return each hash slot's recurring-shingle frequency relative to the median slot, on a log2 scale."""

    def count_recurring_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shingle_sets = (
            shingles
            for chunk in iter_text_chunks(batches)
            for shingles in similarity.shingles(chunk["text"])
        )
        for set_batch in batch_by_size(
            shingle_sets, lambda shingles: len(shingles) + 16, _STRETCH
        ):
            shingles, counts = count_values(
                np.concatenate(
                    list({digest(hashes): hashes for hashes in set_batch}.values())
                )
            )
            is_recurring = counts >= _RECURRENCES
            yield pa.record_batch(
                {
                    "slot": _hash_to_slot(shingles[is_recurring]).astype(np.int32),
                    "holders": counts[is_recurring],
                }
            )

    by_slot = (
        docs.select("text")
        .mapInArrow(count_recurring_shingles, "slot int, holders long")
        .groupBy("slot")
    )
    slot_totals = by_slot.agg(*named_exprs(holders="float(sum(holders))")).toArrow()
    frequencies = np.zeros(1 << SLOT_BITS, np.float32)
    frequencies[slot_totals["slot"].to_numpy()] = slot_totals["holders"].to_numpy()
    return np.log2(1 + frequencies / (1 + 2 * np.median(frequencies))).astype(np.uint8)


def _hash_to_slot(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (1 << SLOT_BITS) - 1


def _to_list_array(hashes: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in hashes]),
        np.concatenate(hashes).view(np.int64),
    )
