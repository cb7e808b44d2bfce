"""Tests for fingerprint similarity estimates against exact Jaccard similarity."""

import random

import numpy as np
import pytest

from muster.llm.fingerprints import Fingerprinter
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, frame, generate_text
from tests.llm.test_jaccard_join import make_shingles


def estimate_similarities(spark, pairs, hasher=Fingerprinter()):
    pairs_df = frame(spark, pairs, "a string, b string")
    return np.array(
        pairs_df.select(
            hasher.likeness(hasher.fingerprint("a"), hasher.fingerprint("b"))
        ).collect()
    ).ravel()


def compute_exact_jaccard(pairs):
    shingle_pairs = [(make_shingles(a, 5), make_shingles(b, 5)) for a, b in pairs]
    return np.array([len(a & b) / len(a | b) for a, b in shingle_pairs])


@pytest.mark.parametrize(
    ("bits", "words"), [(4, 20), (4, 150), (4, 3000), (1, 150), (2, 150), (32, 150)]
)
def test_estimates_are_unbiased_regardless_of_bin_occupancy(spark, bits, words):
    rng = random.Random(words)
    texts = [generate_text(rng, words) for _ in range(150)]
    pairs = [
        (text, apply_random_edits(rng, text, 1 + rng.randrange(words // 10)))
        for text in texts
    ]
    errors = estimate_similarities(
        spark, pairs, Fingerprinter(bits=bits)
    ) - compute_exact_jaccard(pairs)
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.06


def test_unrelated_single_shingle_texts_have_near_zero_similarity(spark):
    similarities = estimate_similarities(
        spark, [(f"left {i}", f"right {i}") for i in range(200)]
    )
    assert similarities.min() == 0 and similarities.max() < 0.08


def test_fingerprint_covers_entire_text(spark):
    rng = random.Random(0)
    prefix = generate_text(rng, 50_000)
    pairs = [
        (
            f"{prefix} {generate_text(rng, 50_000)}",
            f"{prefix} {generate_text(rng, 50_000)}",
        )
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        compute_exact_jaccard(pairs), abs=0.1
    )


def test_equivalent_and_edge_case_texts(spark):
    pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, " "),
        ("Two  Words\n", "two words"),
    ]
    assert estimate_similarities(spark, pairs).tolist() == [1.0] * len(pairs)
    assert estimate_similarities(spark, []).tolist() == []


def test_fingerprint_size_and_seed(spark):
    hashers = (Fingerprinter(), Fingerprinter(seed=1), Fingerprinter(bins=64, bits=1))
    default, reseeded, compact = (
        frame(spark, [(1, "a text")])
        .select(*(hasher.fingerprint("text") for hasher in hashers))
        .first()
    )
    assert (len(default), len(compact)) == (16, 1) and default != reseeded
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
