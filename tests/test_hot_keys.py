"""Check that skew-safe operators, which spread hot keys across tasks, match their standard equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from muster.operators.components import connected_components, aggregate_components
from muster.operators.joins import skew_safe_join
from muster.operators.ordered import max_before, min_after, number_rows, sum_before
from tests.compare import assert_rows_equal, collect_dicts


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which most owners are 1 or null and most values are null."""
    session = spark.newSession()
    # Disable AQE coalescing so that groups span multiple partitions despite the small input.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(3000).selectExpr(
        "CASE WHEN id % 5 < 2 THEN 1 WHEN id % 5 = 2 THEN id % 97 END AS owner",
        "xxhash64(id) AS place",
        "IF(id % 401 = 0, id, NULL) AS value",
    )


@pytest.mark.parametrize(
    ("by", "window_rows"), [(["owner"], 100), (["owner"], 2000), ([], 100), ([], 3000)]
)
def test_running_aggregates_match_window_functions(
    skewed, by, window_rows, monkeypatch
):
    monkeypatch.setattr("muster.operators.ordered.WINDOW_ROWS", window_rows)
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy("place")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    for actual_df, expected_col in [
        (number_rows(skewed, by, ["place"], "result"), F.row_number().over(window)),
        (
            sum_before(skewed, by, ["place"], value, "result"),
            F.zeroifnull(F.sum(value).over(before)),
        ),
        (max_before(skewed, by, ["place"], value, "result"), F.max(value).over(before)),
        (
            max_before(
                skewed, by, ["place"], value, "result", at_most=skewed.union(skewed)
            ),
            F.max(value).over(before),
        ),
        (min_after(skewed, by, ["place"], value, "result"), F.min(value).over(after)),
    ]:
        assert actual_df.columns == [*skewed.columns, "result"]
        assert_rows_equal(
            actual_df, collect_dicts(skewed.withColumn("result", expected_col))
        )


def test_skew_safe_join_with_aggregate_allows_aqe_skew_split(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS owner", "xxhash64(id) AS noise"
    )
    joined_df = skew_safe_join(df, df.groupBy("owner").count(), "owner").selectExpr(
        "sum(count) AS total", "max(noise)"
    )
    assert joined_df.collect()[0].total == 30_000**2 + 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def group_by_label(labels):
    groups = {}
    for node, label in labels:
        groups.setdefault(label, set()).add(node)
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("task_rows", [10, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, task_rows):
    nodes = random.Random(0).sample(range(10_000), 500)
    chain = nodes[:200]
    star = nodes[200:400]
    pairs = list(zip(nodes[400::2], nodes[401::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), task_rows
    ).collect()
    assert len(labels) == len(nodes)
    assert group_by_label(labels) == {
        frozenset(group) for group in (chain, star, *pairs)
    }


def test_null_keys_do_not_connect_components(spark):
    edges = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", None), ("d", None), ("e", 3)]
    edges_df = spark.createDataFrame(edges, "code string, source bigint")
    groups_df = aggregate_components(edges_df, "code", "source", lowest="min(code)")
    assert sorted(groups_df.collect()) == [
        *((code, 3, 2, "a") for code in "abc"),
        ("d", 1, 0, "d"),
        ("e", 1, 1, "e"),
    ]
