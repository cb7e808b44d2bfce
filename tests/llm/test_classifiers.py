"""Tests for the quality and toxicity classifiers, evaluated on held-out documents."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from muster.llm import ftrl
from muster.llm.jobs import quality_scores, toxicity_scores
from muster.llm.quality import fit_quality, score_quality
from muster.llm.samples import labelled_sample
from muster.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    read_tuples,
    generate_text,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, label int"
# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ("grobnak", "zwurfle", "xantribb")


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least"),
    [(quality_scores, "quality", 0.3, 0.97), (toxicity_scores, "toxic", 0.5, 0.92)],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_dir, job, label, threshold, least
):
    rows = {row.doc_id: row for row in job(spark, sample_dir).collect()}
    assert sorted(zip(rows)) == sorted(read_tuples(sample_dir, "documents", "doc_id"))
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labels = read_tuples(sample_dir, "labels", "doc_id", label)
    assert (
        np.mean(
            [
                rows[doc_id].predicted == true_label
                for doc_id, true_label in labels
                if rows[doc_id].held_out
            ]
        )
        >= least
    )


@pytest.mark.parametrize("job", [quality_scores, toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path, job):
    labels = [
        (
            (doc_id, quality, toxic)
            if zlib.crc32(str(doc_id).encode()) % 5
            else (doc_id, 1 - quality, 1 - toxic)
        )
        for doc_id, quality, toxic in read_tuples(
            sample_dir, "labels", "doc_id", "quality", "toxic"
        )
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_tuples(sample_dir, "documents", "doc_id", "text"),
        labels=labels,
    )
    before, after = (
        dict(job(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (sample_dir, flipped_dir)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    ("job", "score"), [(quality_scores, 0.5), (toxicity_scores, 0.0)]
)
def test_handles_empty_labels_and_documents(spark, tmp_path, job, score):
    assert job(spark, write_corpus(tmp_path)).collect() == []
    rows = job(spark, write_corpus(tmp_path, documents=make_edge_case_rows())).collect()
    assert Counter((row.doc_id, row.score) for row in rows) == Counter(
        (doc_id, score) for doc_id, _ in make_edge_case_rows()
    )


@pytest.mark.parametrize("job", [quality_scores, toxicity_scores])
def test_trains_on_edge_case_rows(spark, tmp_path, job):
    labels = [
        (doc_id, i % 2, i % 2) for i, (doc_id, _) in enumerate(make_edge_case_rows())
    ] + [(10_001, None, None)]
    rows = job(
        spark, write_corpus(tmp_path, documents=make_edge_case_rows(), labels=labels)
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )


def test_labelled_sample_limits_rows_and_deduplicates_ids(spark):
    docs = frame(spark, [(doc_id % 20, f"text {doc_id:03}") for doc_id in range(200)])
    labels = frame(
        spark,
        [(None, 1), (3, None), *((n % 20, n // 20) for n in range(40))],
        LABELS_SCHEMA,
        clashing=False,
    )
    sample = labelled_sample(docs, labels, rows=7).collect()
    assert len(sample) == 7 and all(
        row.label == 1 and row.text >= "text 180" for row in sample
    )


def test_single_ftrl_update_matches_published_formula():
    optimizer, (z, n) = ftrl.FtrlOptimizer(
        rate=0.5, smoothing=1.0, l1=0.1, l2=2.0, steps=1
    ), np.zeros((2, 3))
    optimizer.learn(z, n, [(np.array([0, 2]), np.array([1.0, 0.1]), 1)])
    assert optimizer.weights(z, n).tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 2), 0, 0]
    )


def test_quality_model_learns_word_order_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr(ftrl, "SHARD_BYTES", 10_000)
    rng = random.Random(0)
    docs = [
        (
            n,
            f"{generate_text(rng, 15)} {'down here up there' if n % 2 else 'here down there up'}",
        )
        for n in range(600)
    ]
    labels = frame(
        spark, [(n, n % 2) for n in range(500)], LABELS_SCHEMA, clashing=False
    )
    scores = score_quality(
        frame(spark, docs[500:]), fit_quality(frame(spark, docs), labels)
    ).collect()
    assert len(scores) == 100 and all(
        round(score) == doc_id % 2 for doc_id, score in scores
    )


@pytest.fixture(scope="module")
def cues(spark):
    rng = random.Random(1)
    docs = [
        (
            n,
            f"{generate_text(rng, 60)} {rng.choice(TOXIC_WORDS) * (n % 4 == 0)} {generate_text(rng, 60)}",
        )
        for n in range(600)
    ]
    return fit_toxicity(
        frame(spark, docs),
        frame(spark, [(n, int(n % 4 == 0)) for n in range(600)], LABELS_SCHEMA, False),
    )


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, cues):
    text = "Tá 🏧 mi. Lo GROBNAK tá! Ne su\nka zwurfle"
    (row,) = score_toxicity(frame(spark, [(1, text)]), cues).collect()
    assert [text[start:end] for start, end, _ in row.sentences] == [
        "Lo GROBNAK tá",
        "ka zwurfle",
    ]
    assert row.score == pytest.approx(
        1 - math.prod(1 - sentence.score for sentence in row.sentences)
    )


def test_long_documents_cause_no_false_positives_or_negatives(spark, cues):
    long_text = generate_text(random.Random(2), 100_000)
    docs = frame(
        spark, [(1, long_text), (2, f"{long_text} xantribb"), *make_edge_case_rows()]
    )
    assert Counter(drop_toxic(docs, cues).collect()) == Counter(
        docs.filter("NOT doc_id <=> 2").collect()
    )
