"""Mix sources to target weights under a hierarchical token budget.

Documents are grouped into a tree, for example by domain, language and source. The budget is allocated top-down in
proportion to the weights, with each node capped at what its subtree can supply in ``max_epochs`` passes. A leaf's
shortfall is redistributed to its siblings first, and only the remainder goes to the siblings of their parent.

Each leaf orders its documents by a new seeded hash (the draw) in every epoch, and keeps the prefix of that stream
that fills its budget. Only the cutoff of the prefix is computed, using token counts. Documents are then filtered
against the cutoff, so their texts are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.columns import named_exprs
from muster.llm.tables import row_key
from muster.operators.joins import skew_safe_join, materialize_join_side
from muster.operators.pinning import materialize
from muster.sources.storage import scratch_folder

WORD_COUNT_SQL = r"regexp_count(text, r'\S+')"


@dataclass(frozen=True)
class Level:
    """One level of the tree: an SQL expression for a document's node name, and the relative weights of sibling nodes.

    Unlisted nodes and nodes with a null name get the ``default`` weight. A weight of 0 excludes the subtree.
    """

    node: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight(self, node_name: Column) -> Column:
        cases = (
            F.when(node_name == name, float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """The tree levels, top-down, and the budget: ``total_tokens`` if set, else ``share`` times the corpus token count.

    ``tokens`` is an SQL expression for a document's token count.
    """

    levels: Sequence[Level]
    share: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0
    tokens: str = WORD_COUNT_SQL

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        return F.array(*(F.expr(level.node).cast("string") for level in self.levels))

    def draw(self, key: Column, epoch: Column) -> Column:
        """Return a document's seeded random sort key for an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch, key)


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per leaf with its ``path``, ``docs``, ``tokens``, ``budget`` and sampling cutoff.

    A leaf contributes ``full_epochs`` complete epochs, plus the next epoch's documents up to ``last_draw`` if that is
    not null. The leaf budgets sum to the recipe's budget or the total available supply, whichever is smaller.
    """
    token_count = F.greatest(F.expr(recipe.tokens).cast("long"), F.lit(0))
    with scratch_folder(docs.sparkSession) as scratch_dir:
        doc_sizes = materialize(
            docs.select(
                recipe.path().alias("path"),
                row_key().alias("key"),
                token_count.alias("size"),
            ),
            scratch_dir,
        )
        leaves = doc_sizes.groupBy("path").agg(
            *named_exprs(docs="count(*)", tokens="sum(size)")
        )
        leaves = _allocate_budgets(leaves, recipe).withColumn(
            "full_epochs", F.expr("budget div greatest(tokens, 1)")
        )
        leaves = materialize_join_side(leaves)
        return materialize(
            leaves.join(_find_cutoff_draws(doc_sizes, leaves, recipe), "path", "left")
        )


def mix(
    docs: DataFrame, recipe: Recipe, epoch_column: str | None = "epoch"
) -> DataFrame:
    """Return the sampled rows with all their columns, once for each epoch in which they are selected.

    The zero-based epoch is written to ``epoch_column``, replacing any column of that name; pass None to omit it.
    Documents are never truncated, so a leaf may exceed its budget by less than its last document. Duplicate rows all
    count towards the budget and are selected or dropped together. A null text has no tokens, and a leaf without tokens
    yields no rows.
    """
    plan = materialize_join_side(
        plan_mix(docs, recipe).select("path", "full_epochs", "last_draw")
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), recipe.path().alias("path"), row_key().alias("key")
    )
    in_partial_epoch = recipe.draw(F.col("key"), F.col("full_epochs")) <= F.col(
        "last_draw"
    )
    num_epochs = (F.col("full_epochs") + F.when(in_partial_epoch, 1).otherwise(0)).cast(
        "int"
    )
    sampled = skew_safe_join(keyed_docs, plan, "path").select(
        "row", F.posexplode(F.array_repeat(F.lit(0), num_epochs))
    )
    if epoch_column:
        sampled = sampled.withColumn(
            "row", F.col("row").withField(f"`{epoch_column}`", F.col("pos"))
        )
    return sampled.select("row.*")


def _allocate_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add each leaf's ``budget`` by allocating the recipe's budget top-down, one level at a time."""
    leaves = materialize(leaves)
    weights = [
        level.weight(F.col("path")[depth]) for depth, level in enumerate(recipe.levels)
    ]
    supply = F.when(
        F.least(F.lit(1.0), *weights) > 0, F.col("tokens") * recipe.max_epochs
    ).otherwise(0)
    target_tokens = (
        F.floor(F.sum("tokens") * recipe.share)
        if recipe.total_tokens is None
        else F.lit(recipe.total_tokens)
    )
    budgets = leaves.agg(
        F.array().cast("array<string>").alias("path"),
        F.least(target_tokens, F.sum(supply)).alias("budget"),
    )
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum(supply).alias("supply")
        )
        nodes = nodes.filter("supply > 0").withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        budgets = _allocate_to_children(
            skew_safe_join(nodes, budgets.toDF("parent", "pot"), "parent")
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _allocate_to_children(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget (``pot``) among its children by ``weight``, capping each at its ``supply``.

    Uses water-filling. For each node, assume that the siblings exhausted before it contribute their full supply, and
    compute the remaining budget per unit of remaining weight. The maximum of these values is the water level.
    """
    sibling_window = Window.partitionBy("parent")
    running_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), "path")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = sibling_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("path")
    )
    level = (
        F.col("pot") - F.zeroifnull(F.sum("supply").over(preceding_window))
    ) / F.sum("weight").over(remaining_window)
    share = F.least("supply", F.col("weight") * F.max("level").over(sibling_window))
    # Round the running totals instead of the individual shares to keep the sum exact.
    budget = F.round(F.sum("share").over(running_window)) - F.round(
        F.zeroifnull(F.sum("share").over(preceding_window))
    )
    allocations = nodes.withColumn("level", level).withColumn("share", share)
    return allocations.select(
        "path", F.least("supply", budget.cast("long")).alias("budget")
    )


def _find_cutoff_draws(
    doc_sizes: DataFrame, leaves: DataFrame, recipe: Recipe
) -> DataFrame:
    """Find the draw at which each leaf's partial epoch fills its budget.

    A leaf's n documents are bucketed into about sqrt(n) draw ranges. A histogram locates the range containing the
    cutoff, and only that range is sorted, so no window partition holds much more than sqrt(n) rows.
    """
    partial_leaves = leaves.withColumn(
        "wanted", F.expr("budget - full_epochs * tokens")
    ).filter("wanted > 0")
    draws = (
        skew_safe_join(doc_sizes, partial_leaves, "path", how="inner")
        .withColumn("draw", recipe.draw(F.col("key"), F.col("full_epochs")))
        .selectExpr(
            "path",
            "wanted",
            "size",
            "draw",
            "shiftright(draw, 63 - int(log2(docs) / 2)) AS range",
        )
    )
    cutoff_ranges = materialize_join_side(_find_budget_cutoff(draws, "range"))
    cutoff_draws = _find_budget_cutoff(
        skew_safe_join(
            draws.drop("wanted"), cutoff_ranges, "path", "range", how="inner"
        ),
        "draw",
    )
    return cutoff_draws.selectExpr("path", "draw AS last_draw")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative size reaches ``wanted``, and the budget left before it."""
    preceding_window = (
        Window.partitionBy("path")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy("path", "wanted", order_col)
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "wanted",
            F.col("wanted") - F.zeroifnull(F.sum("size").over(preceding_window)),
        )
        .filter("wanted BETWEEN 1 AND size")
        .drop("size")
    )
