"""Tests for positional index search against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from muster.llm import decontamination, postings
from muster.llm.decontamination import (
    build_index,
    summarize_contamination,
    drop_contaminated,
    find_matches,
    read_index,
)
from muster.llm.jobs import benchmark_overlap
from tests.llm.corpora import frame, make_edge_case_rows, read_tuples, write_corpus

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_match_end(words, start, phrase, slop):
    remaining = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
    ends = [
        next((end for end, word in remaining if word == term), None) for term in phrase
    ]
    return ends[-1]


def brute_force_matches(docs, items, window=10, slop=0):
    """Yield ``(doc_id, word count, matched word count, matched item ids)`` for each document."""
    phrases_by_first_word = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            phrases_by_first_word[words[start]].add(
                (item_id, words[start : start + window])
            )
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                if slop or words[start : start + len(phrase)] == phrase:
                    if end := find_match_end(words, start, phrase, slop):
                        matched_positions.update(range(start, end))
                        matched_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(matched_item_ids - {None})
        )


def collect_matches(index, items, **options):
    rows = summarize_contamination(
        index,
        find_matches(index, frame(index.sparkSession, items, ITEMS_SCHEMA), **options),
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in rows
    )


def test_sample_corpus_overlap_matches_brute_force(spark, sample_dir):
    docs = read_tuples(sample_dir, "documents", "doc_id", "text")
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_matches(
            docs, read_tuples(sample_dir, "benchmark", "item_id", "text")
        )
    }
    assert set(benchmark_overlap(spark, sample_dir).collect()) == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize(("window", "slop"), [(5, 0), (1, 0), (6, 1), (7, 3)])
def test_phrase_and_proximity_search_across_segments_and_blocks(
    spark, tmp_path, monkeypatch, window, slop
):
    monkeypatch.setattr(decontamination, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 120)
    monkeypatch.setattr(postings, "CANDIDATES", 40)
    rng = random.Random(window)
    docs = [
        (doc_id, " ".join(rng.choices("abcdÉ", k=rng.randrange(40))))
        for doc_id in range(300)
    ]
    items = [
        (item_id, ", ".join(rng.choices("ABcdÉ", k=rng.randrange(4, 11))))
        for item_id in range(12)
    ]
    index = build_index(frame(spark, docs), str(tmp_path / "index"))
    assert index.count() > 20
    assert collect_matches(index, items, window=window, slop=slop) == Counter(
        brute_force_matches(docs, items, window, slop)
    )


def test_edge_case_documents_and_items(spark, tmp_path):
    items = [
        (1, None),
        (2, "?!"),
        (3, "One"),
        (3, "another"),
        (3, "another"),
        (None, "words"),
        (4, "again " * 12),
    ]
    build_index(frame(spark, make_edge_case_rows()), str(tmp_path / "index"))
    index = read_index(spark, str(tmp_path / "index"))
    assert collect_matches(index, items) == Counter(
        brute_force_matches(make_edge_case_rows(), items)
    )
    assert collect_matches(index, []) == Counter(
        brute_force_matches(make_edge_case_rows(), [])
    )


def test_match_spans_do_not_cross_document_boundaries(spark, tmp_path):
    docs = frame(spark, [(1, "x a b c d x a b"), (2, "c d")]).coalesce(1)
    matches = find_matches(
        build_index(docs, str(tmp_path / "index")),
        frame(spark, [(7, "a b c d")], ITEMS_SCHEMA),
        window=3,
    )
    assert matches.drop("key").collect() == [(1, 7, 1, 5)]


def test_drops_only_contaminated_rows(spark):
    docs = frame(spark, make_edge_case_rows())
    clean_docs = drop_contaminated(
        docs, frame(spark, [(1, "another text")], ITEMS_SCHEMA)
    )
    assert Counter(clean_docs.collect()) == Counter(
        row for row in docs.collect() if row.text != "another text"
    )


def test_empty_tables(spark, tmp_path):
    assert benchmark_overlap(spark, write_corpus(tmp_path)).collect() == []
