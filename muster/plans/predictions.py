"""Machine learning jobs. Each holds out every fifth labelled row as a test set and writes its evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.functions.text import fold
from muster.operators.branch_model import predict_branches, train_branch_model
from muster.operators.conform import split_point_codes
from muster.operators.duplicate_model import add_pair_features, compute_auc, score_pairs
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.keyed import last_per_key
from muster.operators.lookups import build_name_lookup
from muster.operators.pinning import materialize
from muster.sources.storage import new_scratch_path
from muster.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def predict_point_branch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict the branch from the address for points with an unknown branch name and for the holdout set."""
    out = out or new_scratch_path(spark, "branch-predictions")
    # The model needs the full address: the district comes last, in the part that the master would truncate.
    feed = read_table(spark, data_dir, "point_feed").withColumnRenamed(
        "address", "uncut"
    )
    keyed_records = split_point_codes(feed).filter("code_key IS NOT NULL")
    latest_records = last_per_key(
        keyed_records, ["code_key"], ["seq", "uncut", "branch"]
    ).withColumn("branch_key", fold("branch"))
    branch_lookup = materialize_join_side(
        build_name_lookup(branch=read_table(spark, data_dir, "branches"))
    )
    points = materialize(
        skew_safe_join(latest_records, branch_lookup, "branch_key").select(
            "seq",
            _assign_split("branch_id", "seq", "unlabelled"),
            *named_exprs(label_id="branch_id", address="uncut"),
        )
    )
    model = write_table(
        train_branch_model(points.filter("subset = 'train'")), out, "branch_model"
    )
    predictions = write_table(
        predict_branches(points.filter("subset != 'train'"), model),
        out,
        "branch_predictions",
    )
    accuracy_aggs = named_exprs(
        test_rows="count(*)", accuracy="avg(int(predicted_id <=> label_id))"
    )
    _report_quality(predictions.filter("subset = 'test'").select(*accuracy_aggs), out)
    return predictions


def score_client_duplicates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train on manually reviewed client pairs and score how likely each unreviewed or holdout pair is a duplicate."""
    out = out or new_scratch_path(spark, "duplicate-scores")
    candidate_pairs = read_table(spark, data_dir, "client_pair_reviews")
    with_features = add_pair_features(
        candidate_pairs, read_table(spark, data_dir, "client_master")
    )
    pairs = materialize(
        with_features.select(
            "review_id",
            _assign_split("same_client", "review_id", "open"),
            "same_client",
            "features",
        )
    )
    scored_pairs = score_pairs(
        pairs.filter("subset = 'train'"), pairs.filter("subset != 'train'")
    )
    scores = write_table(scored_pairs.drop("features"), out, "duplicate_scores")
    _report_quality(compute_auc(scores.filter("subset = 'test'")), out)
    return scores


def _assign_split(label_col: str, id_col: str, unlabelled_subset: str) -> Column:
    return F.expr(f"""CASE WHEN {label_col} IS NULL THEN '{unlabelled_subset}'
        WHEN {id_col} % {HOLDOUT_MODULUS} = 0 THEN 'test'
        ELSE 'train' END AS subset""")


def _report_quality(metrics: DataFrame, out: str) -> None:
    log.info(
        "quality on held-back rows: %s",
        write_table(metrics, out, "quality").first().asDict(),
    )
