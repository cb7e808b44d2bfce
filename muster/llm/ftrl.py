"""Logistic regression on sparse vectors, trained with follow-the-regularised-leader (FTRL) updates.

The optimiser is FTRL-Proximal (McMahan et al., KDD 2013). Because it is sequential, the sample is split into shards
that train in parallel from a shared state, and their states are averaged after each epoch (iterative parameter mixing;
McDonald, Hall and Mann, NAACL 2010). The sample's ``draw`` column determines shard assignment and row order, so task
retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.words import iter_text_chunks
from muster.operators.pinning import materialize_with_metrics
from muster.sources.storage import scratch_folder

SHARD_BYTES = 8 << 20


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


class SparseWeights(NamedTuple):
    """The non-zero weights of a model with ``dimensions`` features."""

    dimensions: int
    features: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(self.dimensions)
        weights[self.features] = self.values
        return weights


Vectorise = Callable[[pa.Array], SparseMatrix]


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal. Per-feature state is ``z``, the adjusted gradient sum, and ``n``, the sum of squared gradients.

    In each epoch, a shard repeats its examples until it has made ``steps`` updates, up to ``max_passes`` passes.
    """

    rate: float = 10.0
    smoothing: float = 1.0
    l1: float = 0.3
    l2: float = 0.0
    epochs: int = 3
    steps: int = 4000
    max_passes: int = 10

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        examples: list[tuple[np.ndarray, np.ndarray, int]],
    ) -> None:
        """Train for one epoch on ``(features, values, label)`` examples, updating ``z`` and ``n`` in place."""
        for features, values, label in examples * min(
            self.max_passes, math.ceil(self.steps / len(examples))
        ):
            old_n = n[features]
            weights = self.weights(z[features], old_n)
            gradient = (sigmoid((weights * values).sum()) - label) * values
            n[features] = new_n = old_n + gradient**2
            z[features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.rate * weights
            )


def fit(
    sample: DataFrame, vectorise: Vectorise, dimensions: int, optimizer: FtrlOptimizer
) -> SparseWeights:
    """Fit a model to a ``labelled_sample``. An empty sample yields all-zero weights."""
    spark = sample.sparkSession
    state = pa.schema(
        {"feature": pa.int64(), "z": pa.float64(), "n": pa.float64()}
    ).empty_table()
    with scratch_folder(spark) as scratch_dir:
        sample, metrics = materialize_with_metrics(
            sample, scratch_dir, bytes="coalesce(sum(octet_length(text)), 0)"
        )
        shards = sample.withColumn(
            "shard", F.pmod("draw", 1 + metrics["bytes"] // SHARD_BYTES)
        ).groupBy("shard")
        for _ in range(optimizer.epochs):
            trainer = _make_shard_trainer(
                spark.sparkContext.broadcast(state), vectorise, dimensions, optimizer
            )
            shard_states = shards.applyInArrow(
                trainer, "feature long, z double, n double"
            )
            state = (
                shard_states.groupBy("feature")
                .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
                .toArrow()
            )
    weights = optimizer.weights(state["z"].to_numpy(), state["n"].to_numpy())
    return SparseWeights(
        dimensions, state["feature"].to_numpy()[weights != 0], weights[weights != 0]
    )


def _make_shard_trainer(
    state: Broadcast, vectorise: Vectorise, dimensions: int, optimizer: FtrlOptimizer
) -> Callable:
    """Build a one-epoch shard trainer. A feature is only added to the shared state once its weight is non-zero."""

    def train_shard(shard: pa.Table) -> pa.Table:
        examples = []
        for chunk in iter_text_chunks(shard.sort_by("draw").to_batches()):
            rows, features, values = vectorise(chunk["text"])
            row_bounds = pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1)))
            for (start, end), label in zip(row_bounds, chunk["label"].to_pylist()):
                examples.append((features[start:end], values[start:end], label))

        known_features = state.value["feature"].to_numpy()
        z, n = np.zeros((2, dimensions))
        z[known_features], n[known_features] = (
            state.value["z"].to_numpy(),
            state.value["n"].to_numpy(),
        )
        optimizer.learn(z, n, examples)
        tracked_features = np.union1d(
            known_features, np.flatnonzero(np.abs(z) > optimizer.l1)
        )
        return pa.table(
            {
                "feature": tracked_features,
                "z": z[tracked_features],
                "n": n[tracked_features],
            }
        )

    return train_shard


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
