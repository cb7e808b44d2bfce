"""Text similarity search that uses equi-joins to avoid all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import jaccard, trigrams
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.pinning import materialize, materialize_with_metrics
from muster.operators.trigram_keys import pair_by_rare_trigrams

MIN_SIMILARITY = 0.8
# Two texts at the threshold collide in at least one band with probability 1 - (1 - 0.8 ** 8) ** 32, or 99.7%.
BANDS, HASHES_PER_BAND = 32, 8
HOT_BUCKET_THRESHOLD = 64
COPIES_PER_TILE = 256


def similar_pairs(
    items: DataFrame, hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return ``(left, right, similarity)`` for ``(text, item)`` rows with trigram Jaccard similarity of at least 0.8.

    Identical texts are searched once and always match. Other candidates come from MinHash LSH and are verified,
    so every similarity is exact and false negatives occur only with the small probability noted above.
    """
    items = items.filter("length(text) >= 3")
    text_counts = materialize(
        items.groupBy("text").agg(*named_exprs(copies="count(*)"))
    )
    # Materialize so that the filter is not pushed down into the join and evaluated once per shared band.
    fuzzy_matches = (
        materialize(
            _find_candidate_pairs(text_counts.select("text"), hot_bucket_threshold)
        )
        .withColumn("similarity", jaccard(trigrams("text"), trigrams("other_text")))
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
    exact_matches = text_counts.filter("copies > 1").selectExpr(
        "text", "text AS other_text", "1D AS similarity"
    )
    return _expand_to_item_pairs(
        fuzzy_matches.unionByName(exact_matches), items, text_counts
    )


def nearest_names(texts: DataFrame, names: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(text, id, edits)`` for each text's closest ``(name, id)`` within ``max_edits``; ties go to the lowest id.

    Each name is split into ``max_edits + 1`` segments. At least one segment must be unedited and can shift only by
    a bounded offset, so joining on segments finds every match (Li, Deng, Wang and Feng, VLDB 2011).
    """
    num_parts = max_edits + 1
    part_expr = f"explode(sequence(0, {max_edits})) AS part"
    start = f"size * part DIV {num_parts} + 1"
    width = f"size * (part + 1) DIV {num_parts} - size * part DIV {num_parts}"
    segments = names.selectExpr(
        "name", "id", "length(name) AS size", part_expr
    ).withColumn("segment", F.expr(f"substring(name, {start}, {width})"))
    offsets = f"sequence(-{max_edits}, {max_edits})"
    probes = (
        texts.selectExpr("text", f"explode({offsets}) AS longer")
        .selectExpr(
            "text",
            "length(text) + longer AS size",
            "longer",
            f"explode({offsets}) AS shift",
        )
        .filter(f"abs(shift) + abs(longer + shift) <= {max_edits}")
        .selectExpr("*", part_expr)
        .withColumn("segment", F.expr(f"substring(text, {start} + shift, {width})"))
    )
    return (
        probes.join(materialize_join_side(segments), ["size", "part", "segment"])
        .withColumn("edits", F.levenshtein("text", "name"))
        .filter(f"edits <= {max_edits}")
        .groupBy("text")
        .agg(*named_exprs(id="min(struct(edits, id)).id", edits="min(edits)"))
    )


def _find_candidate_pairs(texts: DataFrame, hot_bucket_threshold: int) -> DataFrame:
    """Return ``(text, other_text)`` candidate pairs for texts that share an LSH bucket.

    Texts generated from the same template collide in many bands. Texts in any hot bucket are handled by
    ``pair_by_rare_trigrams``, which joins them once with no false negatives among them.
    """
    banded = materialize(_compute_signatures(texts)).selectExpr(
        "text", "size", "parity", "explode(buckets) AS bucket"
    )
    # Spark estimates the size from the texts before the explode, and might broadcast this without the hint.
    shared_buckets = banded.groupBy("bucket").count().filter("count > 1").hint("merge")
    is_hot = f"count > {hot_bucket_threshold}"
    members, metrics = materialize_with_metrics(
        skew_safe_join(banded, shared_buckets, "bucket", how="inner"),
        crowded=f"count_if({is_hot})",
    )
    small_buckets = members.filter(f"NOT {is_hot}").selectExpr(
        "bucket", "struct(text, size, parity) AS a"
    )
    candidates = (
        small_buckets.join(small_buckets.toDF("bucket", "b").hint("merge"), "bucket")
        .filter("a.text < b.text")
        .select("a", "b")
    )
    if metrics["crowded"]:
        hot_bucket_texts = materialize(
            members.filter(is_hot).select("text", "size", "parity").distinct()
        )
        candidates = candidates.union(
            pair_by_rare_trigrams(hot_bucket_texts, MIN_SIMILARITY)
        )

    # Each differing parity bit implies a trigram in only one text, giving a lower bound on the symmetric difference.
    min_difference = "greatest(bit_count(a.parity ^ b.parity), abs(a.size - b.size))"
    total_size = "(a.size + b.size)"
    return (
        candidates.filter(
            f"{total_size} - {min_difference} >= {MIN_SIMILARITY} * ({total_size} + {min_difference})"
        )
        .select(
            *named_exprs(
                text="least(a.text, b.text)", other_text="greatest(a.text, b.text)"
            )
        )
        .distinct()
    )


def _compute_signatures(texts: DataFrame) -> DataFrame:
    """Return each text with its trigram set ``size``, a 64-bit ``parity`` bitmap and one bucket per MinHash band."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(2, BANDS, HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )

    def compute_batch_signatures(batches):
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            sizes = batch["hashes"].value_lengths().to_numpy()
            offsets = np.cumsum(sizes) - sizes
            keys = np.zeros((batch.num_rows, BANDS), dtype=np.uint64)
            for band, (permutations, weights) in enumerate(zip(*multipliers)):
                for permutation, weight in zip(permutations, weights):
                    keys[:, band] += (
                        np.minimum.reduceat(hashes * permutation, offsets) * weight
                    )
            buckets = pa.FixedSizeListArray.from_arrays(
                keys.view(np.int64).ravel(), BANDS
            ).cast(pa.list_(pa.int64()))
            parity = np.bitwise_xor.reduceat(
                np.uint64(1) << (hashes % np.uint64(64)), offsets
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "text": batch["text"],
                    "size": sizes,
                    "parity": parity,
                    "buckets": buckets,
                }
            )

    hashed = texts.withColumn(
        "hashes", F.transform(trigrams("text"), lambda trigram: F.xxhash64(trigram))
    )
    return hashed.mapInArrow(
        compute_batch_signatures,
        "text string, size int, parity bigint, buckets array<bigint>",
    )


def _expand_to_item_pairs(
    text_pairs: DataFrame, items: DataFrame, text_counts: DataFrame
) -> DataFrame:
    """Expand pairs of texts to pairs of items.

    Frequent texts are salted with a ``tile`` column on each side, so no single task writes all their pairs.
    """
    salt_counts = text_counts.selectExpr(
        "text", f"ceil(copies / {COPIES_PER_TILE}) AS tiles"
    )
    hot_texts = materialize_join_side(salt_counts.filter("tiles > 1"))
    salted_items = skew_safe_join(items, hot_texts, "text").selectExpr(
        "text", "pmod(xxhash64(item), coalesce(tiles, 1))", "item"
    )
    # The join inputs are small, so set the partition count explicitly to stop AQE from coalescing them.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    pairs = text_pairs
    for text_col, salt_col, item_col in (
        ("text", "tile", "item"),
        ("other_text", "other_tile", "other_item"),
    ):
        with_salt_counts = skew_safe_join(
            pairs, hot_texts.toDF(text_col, "tiles"), text_col
        )
        replicated = with_salt_counts.withColumn(
            salt_col, F.expr("explode(sequence(0, coalesce(tiles, 1) - 1))")
        ).drop("tiles")
        pairs = replicated.repartition(num_partitions, text_col, salt_col).join(
            salted_items.toDF(text_col, salt_col, item_col), [text_col, salt_col]
        )
    return pairs.filter("text != other_text OR item < other_item").select(
        *named_exprs(
            left="least(item, other_item)", right="greatest(item, other_item)"
        ),
        "similarity",
    )
