"""Tests for similarity search against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from muster.functions.text import jaccard, trigrams
from muster.operators import trigram_keys
from muster.operators.similarity import COPIES_PER_TILE, nearest_names, similar_pairs
from muster.plans.client_audits import similar_client_names
from tests.compare import assert_rows_equal, load


def brute_force_similar_pairs(texts):
    """Given ``{item: text}``, return ``{(left, right): similarity}`` for trigram Jaccard similarity >= 0.8."""
    trigram_sets = {
        item: {text[i : i + 3] for i in range(len(text) - 2)}
        for item, text in texts.items()
    }
    return {
        (left, right): similarity
        for left, right in combinations(
            sorted(item for item in trigram_sets if trigram_sets[item]), 2
        )
        if (
            similarity := len(trigram_sets[left] & trigram_sets[right])
            / len(trigram_sets[left] | trigram_sets[right])
        )
        >= 0.8
    }


def assert_recall(rows, expected, min_recall):
    actual = {(left, right): similarity for left, right, similarity, *_ in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert len(actual) >= min_recall * len(expected)
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_similar_client_names(spark, data_dir):
    clients = {row["client_id"]: row for row in load(data_dir, "client_master")}
    name_tokens = {
        client_id: (row["legal_name"] or "").lower().split(" ")
        for client_id, row in clients.items()
    }
    rows = similar_client_names(spark, data_dir).collect()
    assert_recall(
        rows,
        brute_force_similar_pairs(
            {key: " ".join(filter(None, tokens)) for key, tokens in name_tokens.items()}
        ),
        0.98,
    )
    for row in rows:
        left_doc = clients[row.left_id]["doc_number"]
        right_doc = clients[row.right_id]["doc_number"]
        assert row.same_document == (left_doc is not None and left_doc == right_doc)


@pytest.mark.parametrize("crowded_bucket", [3, 10_000])
def test_recall_for_names_sharing_most_tokens(spark, crowded_bucket):
    rng = random.Random(0)
    texts = {
        item: f"transportes del norte {rng.randrange(10**6)} y compañía 🏧"
        for item in range(400)
    }
    items_df = spark.createDataFrame(
        [(text, item) for item, text in texts.items()], "text string, item bigint"
    )
    assert_recall(
        similar_pairs(items_df, crowded_bucket).collect(),
        brute_force_similar_pairs(texts),
        0.98,
    )


def test_rare_trigram_keys_have_full_recall_across_text_lengths(spark, monkeypatch):
    monkeypatch.setattr(trigram_keys, "TEXTS_PER_TILE", 3)
    rng, texts = random.Random(1), set()
    for length in (*range(3, 70), 130, 140, 200):
        base = "".join(rng.choices("abcdefgh", k=length))
        texts |= {
            base[rng.randrange(1 + length // 8) :] + "xyz"[: rng.randrange(4)]
            for _ in range(8)
        }
    candidates_df = trigram_keys.pair_by_rare_trigrams(
        spark.createDataFrame(zip(texts), "text string"), 0.8
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in candidates_df.select("a.text", "b.text").distinct().collect()
    }
    assert candidate_pairs >= brute_force_similar_pairs(dict(zip(texts, texts))).keys()


def test_candidate_count_scales_with_match_count_for_templated_names(spark):
    def count_candidates_and_matches(num_names):
        texts_df = spark.range(num_names).selectExpr(
            "'transportes del norte ' || pmod(hash(id), 1000000) || ' ltda' AS text"
        )
        candidates_df = trigram_keys.pair_by_rare_trigrams(
            texts_df.distinct(), 0.8
        ).checkpoint()
        return (
            candidates_df.count(),
            candidates_df.distinct()
            .filter(jaccard(trigrams("a.text"), trigrams("b.text")) >= 0.8)
            .count(),
        )

    (small_candidates, small_matches), (large_candidates, large_matches) = map(
        count_candidates_and_matches, (5000, 20_000)
    )
    assert large_candidates / small_candidates < 1.2 * large_matches / small_matches
    assert large_candidates < 3 * (20_000 + large_matches)


def test_all_duplicates_are_paired_across_tiles(spark):
    num_duplicates = 2 * COPIES_PER_TILE + 5
    items_df = spark.range(num_duplicates).selectExpr(
        "IF(id < 3, 'ababa', 'abab') AS text", "id AS item"
    )
    counts_df = similar_pairs(items_df).selectExpr(
        "count(*)", "count(DISTINCT left, right)", "count_if(left < right)"
    )
    assert set(counts_df.first()) == {num_duplicates * (num_duplicates - 1) // 2}


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_nearest_names(spark, max_edits):
    rng = random.Random(max_edits)
    words = sorted(
        {"".join(rng.choices("abé🏧", k=rng.randrange(11))) for _ in range(900)}
    )
    names = [
        (name, name_id) for name_id, name in enumerate(["", *rng.sample(words, 25)])
    ]
    closest = {
        text: min((edit_distance(text, name), name_id) for name, name_id in names)
        for text in words
    }
    expected = [
        {"text": text, "edits": edits, "id": name_id}
        for text, (edits, name_id) in closest.items()
        if edits <= max_edits
    ]
    texts_df = spark.createDataFrame([(text,) for text in words], "text string")
    assert_rows_equal(
        nearest_names(
            texts_df, spark.createDataFrame(names, "name string, id bigint"), max_edits
        ),
        expected,
    )
