"""Tests for the Jaccard join and near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm import jaccard_join as joins
from muster.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from muster.llm.jobs import near_duplicates
from muster.llm.shingle_blocks import SimilarityConfig
from muster.llm.signature_trees import Member, similar_pairs
from tests.llm.corpora import (
    apply_random_edits,
    frame,
    make_edge_case_rows,
    read_tuples,
    generate_text,
    write_corpus,
)


def make_shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def find_connected_components(edges, num_nodes):
    components = [{node} for node in range(num_nodes)]
    for i, j in edges:
        if components[i] is not components[j]:
            components[i] |= components[j]
            for node in components[j]:
                components[node] = components[i]
    return components


def brute_force_groups(docs, similarity):
    """Return a Counter with one ``(doc_id, shingle count, component id)`` tuple per input row."""
    shingle_sets = [make_shingles(text, similarity.shingle_words) for _, text in docs]
    components = find_connected_components(
        find_similar_pairs(shingle_sets, Fraction(str(similarity.threshold))), len(docs)
    )
    component_ids = [
        min((docs[i][0] for i in component if docs[i][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        zip((doc_id for doc_id, _ in docs), map(len, shingle_sets), component_ids)
    )


def collect_duplicate_groups(spark, docs, similarity):
    return Counter(
        row[:3]
        for row in near_duplicate_groups(frame(spark, docs), similarity).collect()
    )


def make_near_duplicate_corpus():
    """Build a corpus of near duplicates above and below the threshold, chained edits, shared boilerplate and exact duplicates."""
    rng = random.Random(3)
    base_a, base_b, footer, chain_text = (
        generate_text(rng, n_words) for n_words in (100, 60, 40, 90)
    )
    texts = [apply_random_edits(rng, base_a, rng.randrange(5)) for _ in range(150)]
    texts += [
        f"{apply_random_edits(rng, base_b, rng.randrange(2))} {generate_text(rng, rng.randrange(15))}"
        for _ in range(60)
    ]
    texts += [f"{generate_text(rng, rng.randrange(12))} {footer}" for _ in range(80)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(60)]
    texts += [base_a.upper()] * 100
    return list(enumerate(rng.sample(texts, len(texts))))


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
    st.booleans(),
)
@settings(deadline=None, database=None)
def test_signature_trees_find_all_similar_pairs(sets, threshold_tenths, bipartite):
    members = [
        Member(np.array(sorted(tokens)), i % 2 * bipartite, i)
        for i, tokens in enumerate(sets)
    ]
    expected = [
        (i, j)
        for i, j in find_similar_pairs(sets, Fraction(threshold_tenths, 10))
        if not bipartite or (i + j) % 2
    ]
    all_pairs, spanning_pairs = (
        sorted(
            tuple(sorted((a.group, b.group)))
            for a, b, _ in similar_pairs(
                members, Fraction(threshold_tenths, 10), spanning_only
            )
        )
        for spanning_only in (False, True)
    )
    assert all_pairs == expected
    assert set(spanning_pairs) <= set(expected) and len(spanning_pairs) < len(sets)
    assert find_connected_components(
        spanning_pairs, len(sets)
    ) == find_connected_components(expected, len(sets))


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_groups(
        read_tuples(sample_dir, "documents", "doc_id", "text"),
        SimilarityConfig(4, 0.85),
    )
    assert Counter(near_duplicates(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(4, 0.85), SimilarityConfig(1, 0.95)],
    ids=str,
)
def test_groups_match_brute_force_with_many_slices_per_block(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(joins, "SLICE_SETS", 10)
    docs = make_near_duplicate_corpus() + make_edge_case_rows()
    assert collect_duplicate_groups(spark, docs, similarity) == brute_force_groups(
        docs, similarity
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_finds_all_pairs_when_shingles_map_to_different_blocks(spark, threshold):
    """Check pairs at the threshold whose individual words also occur in unrelated documents of similar length."""
    rng, texts = random.Random(4), []
    for pair_id in range(60):
        words = [f"p{pair_id}w{i}" for i in range(10 * rng.randrange(1, 7))]
        n_unshared = round(len(words) * (1 - threshold))
        left_trim = rng.randrange(n_unshared + 1)
        texts += [words[left_trim:], words[: len(words) - n_unshared + left_trim]]
    word_pool = [word for text in texts for word in text]
    texts += [rng.sample(word_pool, rng.randrange(5, 60)) for _ in range(300)]
    docs = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert collect_duplicate_groups(
        spark, docs, SimilarityConfig(1, threshold)
    ) == brute_force_groups(docs, SimilarityConfig(1, threshold))


def test_join_returns_each_similar_class_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_SETS", 25)
    docs = make_near_duplicate_corpus()
    class_id_by_shingles = {}
    members = [
        (doc_id, class_id_by_shingles.setdefault(make_shingles(text, 5), doc_id))
        for doc_id, text in docs
    ]
    sets = list(class_id_by_shingles)
    class_ids = list(class_id_by_shingles.values())
    edges = find_similar_pairs(sets, Fraction(4, 5))
    classes, pairs = jaccard_join(frame(spark, docs))
    assert sorted(classes.select("doc_id", "class_id").collect()) == members
    expected = [
        (class_ids[i], class_ids[j], len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in edges
    ]
    assert sorted(pairs.collect()) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    assert collect_duplicate_groups(spark, docs, SimilarityConfig(1, 0.85)) == Counter(
        [(1, 100, 1), (2, 85, 1), (3, 84, 3)]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (4, "same"),
        (2, "SAME"),
        (2, "SAME"),
        (None, "same"),
        (None, "alone"),
        (2, "other"),
        (7, ""),
        (7, ""),
    ]
    expected = [(2, "SAME"), (None, "alone"), (2, "other"), (7, ""), (7, "")]
    assert Counter(drop_near_duplicates(frame(spark, rows)).collect()) == Counter(
        frame(spark, expected).collect()
    )


def test_empty_table(spark, tmp_path):
    assert near_duplicates(spark, write_corpus(tmp_path)).collect() == []
