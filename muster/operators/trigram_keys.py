"""Exact prefix filtering for texts that share most of their trigrams with many others.

With trigrams sorted rarest first, texts with an overlap of ``o`` share ``k`` among the first ``size - o + k`` of each,
so they can be joined on combinations of ``k`` rare trigrams (Wang et al., SIGMOD 2016). Unrelated texts may share one
rare trigram by chance, but rarely four, so nearly all candidate pairs are close to the threshold.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import trigrams
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.pinning import materialize

# Each blocking key combines as many trigrams as the KEYS_PER_TEXT budget allows, up to WIDEST_KEY.
KEYS_PER_TEXT, WIDEST_KEY = 400, 4
TEXTS_PER_TILE = 512


def pair_by_rare_trigrams(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate row pairs ``(a, b)`` with distinct ``text``, including every pair that meets ``min_similarity``.

    Pairs may be duplicated. Each text is indexed by the blocking keys that larger texts probe, and itself probes for
    smaller texts. Hot keys are salted with a ``tile`` column, so no single task generates all their pairs.
    """
    exploded = texts.select("*", F.explode(trigrams("text")).alias("trigram"))
    hashes_by_frequency = (
        "sort_array(collect_list(struct(count, xxhash64(trigram) AS hash))).hash"
    )
    ranked = skew_safe_join(
        exploded, exploded.groupBy("trigram").count(), "trigram"
    ).groupBy(*texts.columns)
    ranked = materialize(ranked.agg(*named_exprs(trigrams=hashes_by_frequency)))
    row_struct = F.struct(*texts.columns)
    index_df, probe_df = (
        _add_blocking_keys(ranked, Fraction(str(min_similarity)), is_probe).select(
            row_struct.alias(side),
            F.size("trigrams").alias(f"{side}_size"),
            F.explode("keys").alias("key"),
        )
        for side, is_probe in (("a", False), ("b", True))
    )

    hot_keys = (
        index_df.groupBy("key")
        .agg(*named_exprs(tiles=f"ceil(count(*) / {TEXTS_PER_TILE})"))
        .filter("tiles > 1")
    )
    hot_keys = materialize_join_side(hot_keys)
    index_df = skew_safe_join(index_df, hot_keys, "key").withColumn(
        "tile", F.expr("pmod(xxhash64(a.text), coalesce(tiles, 1))")
    )
    probe_df = skew_safe_join(probe_df, hot_keys, "key").withColumn(
        "tile", F.expr("explode(sequence(0, coalesce(tiles, 1) - 1))")
    )
    candidates = index_df.join(probe_df.hint("merge"), ["key", "tile"])
    return candidates.filter(
        "a_size < b_size OR a_size = b_size AND a.text < b.text"
    ).select("a", "b")


def _add_blocking_keys(
    ranked: DataFrame, threshold: Fraction, is_probe: bool
) -> DataFrame:
    """Add blocking ``keys``, each a sum of rare trigram hashes. The smaller text of a pair determines the key width."""

    def get_key_width(size: int) -> int:
        overlap = math.ceil(threshold * size)
        allowed_widths = (
            k
            for k in range(2, WIDEST_KEY + 1)
            if math.comb(size - overlap + k, k) <= KEYS_PER_TEXT
        )
        return min(overlap, max(allowed_widths, default=1))

    def get_prefix_combinations(size: int) -> list[np.ndarray]:
        """Return all combinations of prefix positions for each key width that a text of this size needs."""
        prefix_lengths = {}
        for smaller_size in range(
            math.ceil(threshold * size) if is_probe else size, size + 1
        ):
            overlap = math.ceil(threshold / (1 + threshold) * (size + smaller_size))
            prefix_lengths.setdefault(
                get_key_width(smaller_size),
                size - overlap + get_key_width(smaller_size),
            )
        return [
            np.array(list(combinations(range(length), k)))
            for k, length in prefix_lengths.items()
        ]

    def add_keys(batches):
        combination_cache = {}
        for batch in batches:
            for offset in range(0, len(batch), 1024):
                batch_slice, keys = batch.slice(offset, 1024), []
                for hashes in batch_slice["trigrams"].to_numpy(zero_copy_only=False):
                    if len(hashes) not in combination_cache:
                        combination_cache[len(hashes)] = get_prefix_combinations(
                            len(hashes)
                        )
                    keys.append(
                        np.concatenate(
                            [
                                hashes[indices].sum(axis=1)
                                for indices in combination_cache[len(hashes)]
                            ]
                        )
                    )
                yield batch_slice.append_column(
                    "keys", pa.array(keys, pa.list_(pa.int64()))
                )

    return ranked.mapInArrow(
        add_keys,
        ranked.withColumn("keys", F.expr("CAST(NULL AS array<bigint>)")).schema,
    )
