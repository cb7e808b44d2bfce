"""Tests for token budgets against hand-computed allocations, and for sampling against a sequential per-leaf reference."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from muster.llm.jobs import RECIPE, source_mix
from muster.llm.mixing import Level, Recipe, mix, plan_mix
from muster.llm.tables import read_corpus_table, row_key
from tests.llm.corpora import frame, make_edge_case_rows, write_corpus

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
MIX_LEVELS = (
    Level("domain", {"web": 3, "books": 1}),
    Level("lang", {"en": 2}),
    Level("source", {"banned": 0}),
)


def make_corpus(spark, tokens_per_leaf):
    leaves = [
        leaf for leaf, tokens in tokens_per_leaf.items() for _ in range(tokens // 10)
    ]
    return frame(
        spark,
        [
            (doc_id, "word " * 10, *leaf.split("/"))
            for doc_id, leaf in enumerate(leaves)
        ],
        SCHEMA,
    )


def collect_budgets(docs, recipe):
    return {
        "/".join(leaf.path): leaf.budget for leaf in plan_mix(docs, recipe).collect()
    }


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ((900, 900, 900, 900), (300, 300, 300, 300)),
        ((100, 900, 900, 900), (100, 500, 300, 300)),
        ((100, 200, 900, 900), (100, 200, 600, 300)),
        ((100, 200, 400, 900), (100, 200, 400, 500)),
        ((100, 200, 400, 50), (100, 200, 400, 50)),
    ],
    ids=[
        "plenty",
        "sibling steps in",
        "then the language's sibling",
        "then the domain's",
        "too little in all",
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, supply, expected
):
    leaves = ("web/en/a", "web/en/b", "web/de/a", "books/en/a")
    docs = make_corpus(spark, dict(zip(leaves, supply)) | {"web/en/banned": 900})
    assert collect_budgets(docs, Recipe(MIX_LEVELS, total_tokens=1200)) == dict(
        zip(leaves, expected)
    ) | {"web/en/banned": 0}


def compute_expected_budgets(budget, supply, levels, path=()):
    """Compute exact per-leaf budgets, capping each node at its token supply and redistributing the remainder."""
    if not levels:
        return {path: budget}
    pending, allocated = Counter(), {}
    for leaf, tokens in supply.items():
        if leaf[: len(path)] == path:
            pending[leaf[len(path)]] += tokens
    while pending:
        weights = {
            name: Fraction(levels[0].weights.get(name, levels[0].default))
            for name in pending
        }
        shares = {
            name: (budget - sum(allocated.values()))
            * weights[name]
            / sum(weights.values())
            for name in pending
        }
        allocated |= {
            name: pending[name] for name in pending if pending[name] <= shares[name]
        } or shares
        pending = {
            name: tokens for name, tokens in pending.items() if name not in allocated
        }
    subtree_budgets = (
        compute_expected_budgets(amount, supply, levels[1:], (*path, name))
        for name, amount in allocated.items()
    )
    return {
        leaf: amount for subtree in subtree_budgets for leaf, amount in subtree.items()
    }


def test_sample_corpus_fills_each_leaf_budget_in_shuffle_order(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    sort_keys_col = F.array(
        *(
            RECIPE.draw(row_key(), F.lit(epoch).cast("long"))
            for epoch in range(RECIPE.max_epochs)
        )
    )
    candidates_by_leaf = defaultdict(list)
    for doc_id, text, path, sort_keys in docs.select(
        "doc_id", "text", RECIPE.path(), sort_keys_col
    ).collect():
        candidates_by_leaf[tuple(path)] += [
            (epoch, key, doc_id, len(text.encode().split()))
            for epoch, key in enumerate(sort_keys)
        ]
    supply = {
        path: sum(tokens for *_, tokens in candidates)
        for path, candidates in candidates_by_leaf.items()
    }
    total_budget = int(sum(supply.values()) // RECIPE.max_epochs * RECIPE.share)
    exact_budgets = compute_expected_budgets(total_budget, supply, RECIPE.levels)
    planned_budgets = collect_budgets(docs, RECIPE)
    assert sum(planned_budgets.values()) == total_budget

    expected = []
    for path, candidates in candidates_by_leaf.items():
        remaining_budget = planned_budgets["/".join(path)]
        assert abs(remaining_budget - exact_budgets[path]) <= len(RECIPE.levels)
        for epoch, _, doc_id, tokens in sorted(candidates):
            expected += [(doc_id, epoch)] * (remaining_budget > 0)
            remaining_budget -= tokens
    assert sorted(
        source_mix(spark, sample_dir).select("doc_id", "epoch").collect()
    ) == sorted(expected)
    assert any(epoch for _, epoch in expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"web/en/a": 2000})
    recipe = Recipe(MIX_LEVELS, share=0.5)
    baseline, repartitioned, reseeded = (
        {row.doc_id for row in mix(*args).collect()}
        for args in (
            (docs, recipe),
            (docs.repartition(3), recipe),
            (docs, replace(recipe, seed=1)),
        )
    )
    assert baseline == repartitioned != reseeded
    assert len(baseline) == len(reseeded) == 100


def test_edge_case_rows_preserve_columns_across_epochs(spark):
    rng = random.Random(0)
    docs = frame(
        spark,
        [(*row, None, rng.choice([None, "en"]), None) for row in make_edge_case_rows()],
        SCHEMA,
    )
    mixed = mix(
        docs.withColumn("epoch", F.lit("mine")),
        Recipe(MIX_LEVELS, share=5, max_epochs=2),
    )
    assert Counter(mixed.collect()) == Counter(
        (*row, epoch) for row in docs.collect() for epoch in (0, 1)
    )


def test_corpus_without_tokens_returns_no_rows(spark, tmp_path):
    assert source_mix(spark, write_corpus(tmp_path)).collect() == []
    assert (
        mix(
            frame(spark, [(1, None, "web", "en", "a")], SCHEMA),
            Recipe(MIX_LEVELS, total_tokens=5),
        ).collect()
        == []
    )


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})
    with pytest.raises(ValueError):
        Recipe(MIX_LEVELS, max_epochs=0)
