"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Return ``(draw, label, text)`` for at most ``rows`` documents that appear in ``labels (doc_id, label)``.

    ``draw`` is a hash of the id, and the lowest hashes are selected, so the sample does not depend on the partitioning.
    Null ids and labels are ignored. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    by_doc = (
        labels.select("doc_id", F.col("label").cast("int")).dropna().groupBy("doc_id")
    )
    sampled = (
        by_doc.agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .sort("draw")
        .limit(rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return labelled.groupBy("draw", "label").agg(F.max("text").alias("text"))


def held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout fold used for evaluation. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)
