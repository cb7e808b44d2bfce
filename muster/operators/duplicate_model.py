"""Train a duplicate-client classifier on pairs labelled by staff."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold, jaccard, normalize_text, trigrams
from muster.operators.joins import skew_safe_join
from muster.operators.ordered import sum_before
from muster.schemas import PLACEHOLDER_DOCUMENTS


def add_pair_features(pairs: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``features`` to each pair, keeping only pairs whose ``left_id`` and ``right_id`` both exist in ``clients``.

    Features are symmetric in the two clients and do not depend on their ids.
    """
    enriched = pairs
    for side in ("left", "right"):
        side_clients = clients.select(
            *named_exprs(**{f"{side}_id": "client_id", side: "struct(*)"})
        )
        enriched = skew_safe_join(enriched, side_clients, f"{side}_id", how="inner")

    no_placeholders = " AND ".join(
        f"{side}.doc_number NOT IN {PLACEHOLDER_DOCUMENTS}"
        for side in ("left", "right")
    )
    name_similarity = _trigram_similarity("name")
    legal_name_similarity = _trigram_similarity("legal_name")
    features = [
        F.greatest(name_similarity, legal_name_similarity),
        F.least(name_similarity, legal_name_similarity),
        F.expr(f"{no_placeholders} AND left.doc_number = right.doc_number"),
        F.expr(f"{no_placeholders} AND left.doc_number != right.doc_number"),
        fold("left.acronym") == fold("right.acronym"),
        F.expr("left.city_id = right.city_id"),
        F.expr("left.doc_type = right.doc_type"),
    ]
    feature_array = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    )
    return enriched.select(*pairs.columns, feature_array.alias("features"))


def score_pairs(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fit a logistic regression on the ``same_client`` labels and add each pair's match probability as ``score``."""
    labelled = training.select(
        array_to_vector(F.col("features")).alias("features"),
        *named_exprs(label="int(same_client)"),
    )
    if labelled.select("label").distinct().count() < 2:
        # Training needs both classes, so fall back to name similarity.
        return pairs.withColumn("score", F.col("features")[0])
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(labelled)
    terms = "".join(
        f" + {weight}D * features[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    )
    # Round the score because the last digits of the weights vary with task completion order.
    return pairs.withColumn(
        "score", F.expr(f"round(1 / (1 + exp(-({model.intercept}D{terms}))), 9)")
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with ``test_rows`` and ``auc``, the area under the ROC curve. Tied scores count as half."""
    per_score = scored.groupBy("score").agg(
        *named_exprs(same="count_if(same_client)", other="count_if(NOT same_client)")
    )
    return sum_before(per_score, [], ["score"], F.col("other"), "outscored").select(
        *named_exprs(
            test_rows="zeroifnull(sum(same + other))",
            auc="try_divide(sum(same * (outscored + other / 2)), double(sum(same)) * sum(other))",
        )
    )


def _trigram_similarity(column: str) -> Column:
    return jaccard(
        trigrams(normalize_text(f"left.{column}")),
        trigrams(normalize_text(f"right.{column}")),
    )
