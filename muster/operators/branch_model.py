"""Predict a point's branch from its address with a decision list (Yarowsky, ACL 1994).

Each part and word of an address is a feature that predicts the branch it most often occurs with, and an address is
classified by its highest-confidence feature. The model is a table with one row per feature, so it scales with the
number of districts without having to fit in a single process's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import normalize_text
from muster.operators.joins import skew_safe_join

# Pseudocount of negative examples added to every feature, to avoid overconfidence in rare features.
CONFIDENCE_SMOOTHING = 3


def train_branch_model(examples: DataFrame) -> DataFrame:
    """Train on ``(address, label_id)`` and return the model as ``(clue, predicted_id, confidence)``."""
    return (
        examples.select(F.explode(_address_features()).alias("clue"), "label_id")
        .groupBy("clue", "label_id")
        .count()
        .groupBy("clue")
        .agg(
            *named_exprs(
                predicted_id="min(struct(-count, label_id)).label_id",
                confidence=f"max(count) / (sum(count) + {CONFIDENCE_SMOOTHING})",
            )
        )
    )


def predict_branches(points: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``address`` with ``predicted_id``. The remaining columns must uniquely identify each point."""
    key_cols = [name for name in points.columns if name != "address"]
    features = skew_safe_join(
        points.select(*key_cols, F.explode(_address_features()).alias("clue")),
        model,
        "clue",
    )
    return features.groupBy(*key_cols).agg(
        *named_exprs(predicted_id="max(struct(confidence, predicted_id)).predicted_id")
    )


def _address_features() -> Column:
    """Extract an address's comma-separated parts and words, plus an empty-string feature shared as a fallback."""
    address = F.coalesce(normalize_text("address"), F.lit(""))
    words = F.regexp_extract_all(address, F.lit(r"\p{L}+"), 0)
    return F.array_distinct(
        F.concat(F.array(F.lit("")), F.split(address, " ?, ?"), words)
    )
