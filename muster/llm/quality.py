"""A quality classifier: logistic regression on hashed word unigrams and bigrams.

Runs of punctuation count as words, since they indicate menus, markup and symbol spam. Each feature value is the square
root of its relative n-gram frequency, so every document has unit L2 norm regardless of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.arrays import lengths_to_parent_indices, count_values
from muster.llm.ftrl import FtrlOptimizer, SparseMatrix, SparseWeights, fit, sigmoid
from muster.llm.samples import SAMPLE_ROWS, labelled_sample
from muster.llm.tables import limit_arrow_batch_size
from muster.llm.words import (
    ALPHANUMERIC_OR_PUNCTUATION,
    ngram_hashes,
    split_words,
    iter_text_chunks,
)

HASH_BITS = 20

# Two reserved features follow the hash buckets: the intercept, and any bigram that repeats the same word.
_INTERCEPT, _STUTTER, _DIMENSIONS = range(1 << HASH_BITS, (1 << HASH_BITS) + 3)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> SparseWeights:
    """Train on the full text of at most ``sample_rows`` documents labelled 1 or 0 in ``labels (doc_id, label)``.

    See ``labelled_sample`` for how null and duplicate labels are handled.
    """
    return fit(
        labelled_sample(docs, labels, sample_rows),
        ngram_vectors,
        _DIMENSIONS,
        optimizer,
    )


def score_quality(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including duplicates.

    The score is the probability that the full text has label 1. Null and empty texts are scored on the intercept alone,
    and a model trained on no labels returns 0.5. Other columns are not read, and no shuffle is needed.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for chunk in iter_text_chunks(batches):
            rows, features, values = ngram_vectors(chunk["text"])
            logits = np.bincount(rows, weights[features] * values, len(chunk))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(logits)})

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def ngram_vectors(texts: pa.Array) -> SparseMatrix:
    words = split_words(texts, ALPHANUMERIC_OR_PUNCTUATION)
    hashes = words.hashes()
    row_bits = lengths_to_parent_indices(np.diff(words.bounds)) << 32
    unigrams = row_bits | _hash_to_bucket(hashes)
    bigrams = row_bits[1:] | np.where(
        hashes[1:] == hashes[:-1], _STUTTER, _hash_to_bucket(ngram_hashes(hashes, 2))
    )
    intercepts = np.arange(len(texts)) << 32 | _INTERCEPT
    packed_indices, counts = count_values(
        np.concatenate((unigrams, bigrams[row_bits[1:] == row_bits[:-1]], intercepts))
    )

    rows = packed_indices >> 32
    features = packed_indices & 0xFFFFFFFF
    n_ngrams = np.maximum(2 * np.diff(words.bounds) - 1, 1)
    return SparseMatrix(
        rows,
        features,
        np.where(features == _INTERCEPT, 1.0, np.sqrt(counts / n_ngrams[rows])),
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)
