"""Connected components, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from muster.functions.columns import named_exprs
from muster.operators.joins import skew_safe_join, broadcast_if_small
from muster.operators.pinning import materialize, materialize_with_count
from muster.sources.storage import scratch_folder

# Maximum number of rows that sequential Python code processes as one chunk.
TASK_ROWS = 200_000


def aggregate_components(
    links: DataFrame, member_col: str, link_col: str, **aggregates: str
) -> DataFrame:
    """Return one row per member with aggregates over its connected component, where shared links connect members.

    ``links`` has one row per member and link, and null links create no edges. The result has the component's
    ``members`` and ``links`` counts, and the given SQL aggregates over its rows.
    """
    links = materialize(links)
    non_null_links = links.where(f"{link_col} IS NOT NULL")
    # Connect each link's members to its minimum member rather than pairwise. Most links have a single
    # member and are filtered out here.
    hubs = (
        non_null_links.groupBy(link_col)
        .agg(*named_exprs(b=f"min({member_col})", highest=f"max({member_col})"))
        .where("b < highest")
    )
    edges = skew_safe_join(non_null_links, hubs, link_col, how="inner").selectExpr(
        f"{member_col} AS a", "b"
    )
    labels = connected_components(edges).toDF(member_col, "group")

    singletons = skew_safe_join(links, labels, member_col, how="left_anti").groupBy(
        member_col
    )
    components = skew_safe_join(links, labels, member_col, how="inner").groupBy("group")
    singleton_stats = singletons.agg(
        *named_exprs(members="1L", links=f"count({link_col})", **aggregates)
    )
    component_stats = components.agg(
        *named_exprs(
            members=f"count(DISTINCT {member_col})",
            links=f"count(DISTINCT {link_col})",
            **aggregates,
        )
    )
    return singleton_stats.unionByName(
        skew_safe_join(labels, component_stats, "group").drop("group")
    )


def connected_components(
    edges: DataFrame, task_rows: int = TASK_ROWS, max_edges: int | None = None
) -> DataFrame:
    """Return materialized ``(node, component)`` for edges ``(a, b)``, labelling each component with one of its nodes.

    Nodes without an edge to another node are omitted. Each iteration sorts the edges, splits them into chunks of
    ``task_rows``, and contracts every node into the lowest-hash node reachable within any chunk. In the worst case that
    is a neighbour, which still shrinks any graph by a constant factor. A node's edges may span many chunks, and all
    other operations are aggregations or many-to-one joins, so high-degree nodes are safe. Stops when no edges remain.

    ``max_edges`` is an upper bound on the count of already materialized edges. If omitted, they are materialized here.
    """
    edges, n_edges = (
        materialize_with_count(_canonicalize_edges(edges))
        if max_edges is None
        else (edges.where("a != b"), max_edges)
    )
    contractions, max_nodes = [], 2 * n_edges
    with scratch_folder(edges.sparkSession) as scratch:
        while n_edges or not contractions:
            n_partitions = 1 + n_edges // task_rows
            sorted_edges = (
                edges.coalesce(n_partitions).sort("a", "b").coalesce(n_partitions)
            )
            roots = materialize(
                _find_local_roots(sorted_edges, task_rows, seed=len(contractions))
            )
            contractions.append(roots)
            # Only edges between components found in different chunks remain, so a single chunk leaves none.
            if n_partitions == 1:
                break
            joined = skew_safe_join(
                skew_safe_join(edges, roots.toDF("a", "leads_a"), "a"),
                roots.toDF("b", "leads_b"),
                "b",
            )
            edges, n_edges = materialize_with_count(
                _canonicalize_edges(
                    joined.select(*named_exprs(a="leads_a", b="leads_b"))
                ),
                scratch,
            )

    labels = contractions.pop().toDF("node", "component")
    for roots in reversed(contractions):
        propagated = skew_safe_join(roots, labels.toDF("leader", "component"), "leader")
        labels = propagated.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return broadcast_if_small(
        materialize(labels) if contractions else labels, max_nodes
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(*named_exprs(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _find_local_roots(edges: DataFrame, task_rows: int, seed: int) -> DataFrame:
    """Return ``(node, leader)`` by running union-find on ``(hash, node)`` pairs within each chunk of edges."""

    def union_find(chunk):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for hash_a, a, hash_b, b in chunk:
            low, high = sorted((find_root((hash_a, a)), find_root((hash_b, b))))
            parent[high] = low
        return [node for _, node in parent], *zip(*map(find_root, parent))

    def find_candidate_roots(batches):
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(rows, task_rows)):
            yield pa.record_batch(
                list(map(pa.array, union_find(chunk), arrow_schema.types)),
                schema=arrow_schema,
            )

    hashed = edges.selectExpr(
        f"xxhash64({seed}, a) AS hash_a", "a", f"xxhash64({seed}, b) AS hash_b", "b"
    )
    schema = hashed.select("a", "hash_b", "b").toDF("node", "hash", "leader").schema
    arrow_schema = to_arrow_schema(schema)
    return (
        hashed.mapInArrow(find_candidate_roots, schema)
        .groupBy("node")
        .agg(F.min_by("leader", "hash").alias("leader"))
    )
