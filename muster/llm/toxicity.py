"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's features are its words and their prefixes, which act as language-independent stems. Each feature makes the
sentence toxic with some probability, and a document's score is the noisy-OR of its sentence scores,
``1 - product(1 - score)``. Adding non-toxic text therefore never lowers the score.

Labels are document-level only. Expectation maximisation distributes responsibility for each toxic document across its
sentences and their features, then sets each feature's probability to its mean responsibility over the sentences that
contain it. Features that only co-occur with toxic terms are explained away, so the scores isolate the toxic sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    is_run_start,
    count_values,
)
from muster.llm.samples import SAMPLE_ROWS, labelled_sample
from muster.llm.tables import limit_arrow_batch_size
from muster.llm.words import ALPHANUMERIC, split_words, iter_text_chunks
from muster.operators.pinning import materialize_with_metrics
from muster.sources.storage import scratch_folder

THRESHOLD = 0.5
MAX_CUES = 50_000
STEM_BYTES = (4, 5, 6, 7)

_ITERATIONS = 50
# Probability that a document is labelled toxic regardless of its text.
_LABEL_NOISE = 0.01
# Smoothing pseudocount of non-toxic sentences per feature, so that redundant features decay to zero.
_INITIAL_CUE_PROBABILITY = 0.3
_MIN_CUE_PROBABILITY = 1e-3


class ToxicityModel(NamedTuple):
    """Word and stem hashes, with the probability that each makes a sentence toxic.

    Hashes use all 64 bits to avoid collisions with non-toxic words, since a single feature can flag a document.
    """

    hashes: np.ndarray
    probabilities: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_features: int = MAX_CUES,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``sample_rows`` documents labelled 1 or 0 in ``labels (doc_id, label)``.

    See ``labelled_sample`` for null and duplicate label handling. The model is empty unless both classes are present.
    Only occurrences of the top ``max_features`` candidates in the sample's toxic documents are collected to the driver.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        sample, metrics = materialize_with_metrics(
            labelled_sample(docs, labels, sample_rows), scratch, rate="avg(label)"
        )
        candidates = (
            _find_candidate_cues(sample, metrics["rate"] or 0.0)
            .sort(F.desc("purity"), "cue")
            .limit(max_features)
            .toArrow()
        )
        hashes = candidates["cue"].to_numpy()
        occurrences = _find_cue_occurrences(
            sample.filter("label = 1"), hashes
        ).toArrow()

    doc_idx = np.unique(occurrences["draw"].to_numpy(), return_inverse=True)[1]
    feature_idx = occurrences["cue"].to_numpy()
    sentence_counts = occurrences["sentences"].to_numpy()
    smoothed_counts = candidates["sentences"].to_numpy() + _INITIAL_CUE_PROBABILITY
    probabilities = candidates["purity"].to_numpy() ** 4 / 2
    for _ in range(_ITERATIONS):
        log_p_nontoxic = np.bincount(
            doc_idx, sentence_counts * np.log1p(-probabilities)[feature_idx]
        ) + np.log1p(-_LABEL_NOISE)
        responsibilities = probabilities * np.bincount(
            feature_idx,
            sentence_counts / -np.expm1(log_p_nontoxic)[doc_idx],
            len(hashes),
        )
        probabilities = responsibilities / smoothed_counts
    return ToxicityModel(
        hashes[probabilities > _MIN_CUE_PROBABILITY],
        probabilities[probabilities > _MIN_CUE_PROBABILITY],
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, sentences)`` for every row, including duplicates. Reads only ``doc_id`` and ``text``.

    ``sentences`` holds end-exclusive ``(start, end, score)`` spans in code points: the sentences that reach the
    threshold or, if only the document does, its highest-scoring ones. Null texts and texts without words score 0.
    """
    scored = docs.select(
        "doc_id", _toxicity_column(docs, model, threshold).alias("assessment")
    )
    return scored.select("doc_id", "assessment.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns. Does not shuffle."""
    return docs.filter(_toxicity_column(docs, model, threshold)["score"] < threshold)


class _Sentences:
    """A batch of texts split into sentences at full stops, question marks, exclamation marks and line breaks."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = split_words(texts, ALPHANUMERIC)
        word_to_row = lengths_to_parent_indices(np.diff(words.bounds))
        is_sentence_start = is_run_start(word_to_row)
        next_word_idx = np.searchsorted(
            words.starts,
            np.flatnonzero(np.any([words.data == b for b in b".?!\n"], axis=0)),
        )
        is_sentence_start[next_word_idx[next_word_idx < len(is_sentence_start)]] = True

        self._firsts = np.flatnonzero(is_sentence_start)
        self._sentence_of_word = np.cumsum(is_sentence_start) - 1
        self.rows = word_to_row[self._firsts]
        self.cues = pa.array(
            np.concatenate(
                [words.hashes(length) for length in (None, *STEM_BYTES)]
            ).view(np.int64)
        )

    def holding(self, hashes: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, index into ``hashes``) pairs for all feature matches."""
        feature_idx = (
            pc.index_in(self.cues, value_set=pa.array(hashes)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(feature_idx >= 0)
        pairs, _ = count_values(
            self._sentence_of_word.take(matches, mode="wrap") << 32
            | feature_idx[matches]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def per_text(
        self, hashes: np.ndarray | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, index into ``hashes``) pairs and the matching sentence count of each."""
        sentence_idx, feature_idx = self.holding(hashes)
        pairs, sentence_counts = count_values(
            self.rows[sentence_idx] << 32 | feature_idx
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, sentence_counts

    def spans(self, sentence_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each sentence's first word and the end of its last, as code point offsets in its text."""
        words = self._words
        last_word_idx = np.append(self._firsts[1:], len(self._sentence_of_word)) - 1
        offsets = np.stack(
            (
                words.origins[self.rows[sentence_idx]],
                words.starts[self._firsts[sentence_idx]],
                words.ends[last_word_idx[sentence_idx]],
            )
        )
        text_starts, starts, ends = offsets - np.searchsorted(
            np.flatnonzero(words.data & 0xC0 == 0x80), offsets
        )
        return starts - text_starts, ends - text_starts


def _find_candidate_cues(sample: DataFrame, toxic_rate: float) -> DataFrame:
    """Find features in at least two toxic documents whose toxic fraction is closer to 1 than to ``toxic_rate``."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 21):
            sentences = _Sentences(chunk["text"])
            hashes = sentences.cues.unique()
            row_idx, feature_idx, counts = sentences.per_text(hashes)
            weights_by_column = {
                "docs": np.ones(len(feature_idx)),
                "toxic": chunk["label"].to_numpy()[row_idx],
                "sentences": counts,
            }
            sums = {
                name: np.bincount(feature_idx, weights).astype(np.int64)
                for name, weights in weights_by_column.items()
            }
            yield pa.record_batch({"cue": hashes, **sums})

    partial_counts = sample.mapInArrow(
        count_features, "cue long, docs long, toxic long, sentences long"
    ).groupBy("cue")
    return (
        partial_counts.agg(
            *named_exprs(
                docs="sum(docs)", toxic="sum(toxic)", sentences="sum(sentences)"
            )
        )
        .filter(f"toxic >= 2 AND 2 * toxic > docs * {1 + toxic_rate}D")
        .selectExpr("cue", "sentences", "toxic / (docs + 3) AS purity")
    )


def _find_cue_occurrences(sample: DataFrame, hashes: np.ndarray) -> DataFrame:
    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            row_idx, feature_idx, counts = _Sentences(chunk["text"]).per_text(hashes)
            yield pa.record_batch(
                {
                    "draw": chunk["draw"].take(row_idx),
                    "cue": feature_idx,
                    "sentences": counts,
                }
            )

    return sample.mapInArrow(find_occurrences, "draw long, cue long, sentences long")


def _toxicity_column(docs: DataFrame, model: ToxicityModel, threshold: float) -> Column:
    @F.arrow_udf(
        "score double, sentences array<struct<start: long, end: long, score: double>>"
    )
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_score_texts(chunk["text"], model, threshold) for chunk in chunks]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return score_batch(docs["text"])


def _score_texts(
    texts: pa.Array, model: ToxicityModel, threshold: float
) -> pa.StructArray:
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.holding(model.hashes)
    hazards = np.bincount(
        sentence_idx, -np.log1p(-model.probabilities[feature_idx]), len(sentences.rows)
    ).astype(float)
    sentence_scores = -np.expm1(-hazards)
    doc_scores = -np.expm1(
        -np.bincount(sentences.rows, hazards, len(texts)).astype(float)
    )

    max_scores = np.zeros(len(texts))
    np.maximum.at(max_scores, sentences.rows, sentence_scores)
    flagged = np.flatnonzero(
        (doc_scores >= threshold)[sentences.rows]
        & (sentence_scores >= max_scores.clip(0, threshold)[sentences.rows])
    )
    spans = pa.StructArray.from_arrays(
        [*sentences.spans(flagged), sentence_scores[flagged]], ["start", "end", "score"]
    )
    spans_by_doc = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(sentences.rows[flagged], minlength=len(texts))),
        spans,
    )
    return pa.StructArray.from_arrays(
        [doc_scores, spans_by_doc], ["score", "sentences"]
    )
