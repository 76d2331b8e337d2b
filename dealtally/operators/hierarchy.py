"""Traverse single-parent hierarchies of any depth, including those with cycles.

Pointer jumping doubles each node's distance to its tracked ancestor on every iteration, so a depth
of a million takes about twenty joins, each materialized before the next. Ancestor and descendant
lists are never built. Joins on an ancestor shared by many nodes are salted to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, least, struct, when

from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import (
    run_concurrently,
    measured_snapshot,
    release_snapshots,
    snapshot,
)


class TraversalResult(NamedTuple):
    """The outcome of following each node's parent chain.

    ``rooted`` has ``node``, ``root`` and ``depth`` for nodes that reach a node without a parent.
    ``looping`` has ``node`` and ``is_head`` for the rest; a cycle's head is its minimum id.
    """

    rooted: DataFrame
    looping: DataFrame


def build_hierarchy(df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Materialize ``df`` with the given columns renamed to ``node`` and ``parent``.

    Unknown parents become null. The input is scanned more than once, so it should come directly
    from a table or snapshot.
    """
    edges = df.withColumnsRenamed({node_col: "node", parent_col: "parent"})
    known_parents = edges.select(
        col("node").alias("parent"), col("node").alias("known_parent")
    )
    joined = lookup_join(edges, known_parents, ["parent"], "left", salt="node")
    return snapshot(joined.drop("parent").withColumnRenamed("known_parent", "parent"))


def traverse_to_roots(hierarchy: DataFrame) -> TraversalResult:
    """Follow ``parent`` from every ``node`` until a root is reached or a cycle is detected."""
    is_root = col("parent").isNull()
    frontier = hierarchy.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        (~is_root).cast("long").alias("depth"),
        is_root.alias("arrived"),
        col("parent").alias("lowest"),
    )
    resolved_dfs = []
    while True:
        ancestors = union_by_name([frontier, *resolved_dfs]).select(
            col("node").alias("ancestor"),
            struct("ancestor", "depth", "arrived", "lowest").alias("above"),
        )
        unresolved = frontier.where("NOT arrived")
        updated = lookup_join(unresolved, ancestors, ["ancestor"], salt="node").select(
            "node",
            "above.ancestor",
            (col("depth") + col("above.depth")).alias("depth"),
            "above.arrived",
            least("lowest", "above.lowest").alias("lowest"),
            (col("above.arrived") | (col("above.lowest") < col("lowest"))).alias(
                "advanced"
            ),
        )
        metric_exprs = {
            "advanced": bool_or("advanced"),
            "unfinished": bool_or(~col("arrived")),
        }
        # Materialize resolved nodes separately so that each iteration reads every node only once.
        (next_frontier, metrics), resolved = run_concurrently(
            hierarchy.sparkSession,
            [
                partial(measured_snapshot, updated, **metric_exprs),
                partial(snapshot, frontier.where("arrived")),
            ],
        )
        release_snapshots(frontier)
        frontier = next_frontier
        resolved_dfs.append(resolved)
        # If no node reached a root or found a lower id, the rest have visited all their ancestors.
        if not (metrics["advanced"] and metrics["unfinished"]):
            break
    rooted = union_by_name([frontier.where("arrived"), *resolved_dfs])
    is_head = (col("lowest") == col("node")).alias("is_head")
    return TraversalResult(
        rooted.select("node", col("ancestor").alias("root"), "depth"),
        frontier.where("NOT arrived").select("node", is_head),
    )


def find_roots(hierarchy: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for all nodes. A cycle's root is its minimum id."""
    rooted, unrooted = traverse_to_roots(hierarchy)
    acyclic = unrooted.join(hierarchy, "node").select(
        "node", when(~col("is_head"), col("parent")).alias("parent")
    )
    return union_by_name([rooted, traverse_to_roots(snapshot(acyclic)).rooted])


def sum_subtrees(hierarchy: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``columns`` over each node and its descendants, counting every node once."""
    cycle_heads = traverse_to_roots(hierarchy).looping.where("is_head")
    is_head = col("is_head").isNotNull()
    # Break each cycle at the edge from its head to the head's parent. That parent is tagged with
    # the head's id, which propagates upwards with the sums and marks exactly the cycle's nodes.
    flagged = hierarchy.join(cycle_heads, "node", "left")
    tree = flagged.select(
        "node", when(~is_head, col("parent")).alias("ancestor"), *columns
    )
    cycle_markers = flagged.where(is_head).select(
        col("parent").alias("node"), col("node").alias("head")
    )
    sums = _propagate_sums_to_ancestors(
        snapshot(tree.join(cycle_markers, "node", "left")), [*columns, "head"]
    )

    # All nodes in a cycle have the same descendants, so they share the head's totals.
    cycle_totals = sums.where(col("node") == col("head")).select("head", *columns)
    cycle_nodes = lookup_join(
        sums.select("node", "head").dropna(), cycle_totals, ["head"], salt="node"
    )
    return union_by_name([sums.where(col("head").isNull()), cycle_nodes]).select(
        "node", *columns
    )


def _propagate_sums_to_ancestors(tree: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute subtree sums. After iteration k, a node covers 2^k levels and points 2^k levels up."""
    dtypes = dict(tree.dtypes)
    sum_exprs = [F.sum(name).cast(dtypes[name]).alias(name) for name in columns]
    while True:
        linked = tree.where(col("ancestor").isNotNull())
        ancestors = linked.select(
            col("node").alias("ancestor"), col("ancestor").alias("next")
        )
        contributions = [
            tree.select("node", *columns),
            linked.select(col("ancestor").alias("node"), *columns),
            lookup_join(linked, ancestors, ["ancestor"], salt="node").select(
                "node", "next"
            ),
        ]
        next_tree = (
            union_by_name(contributions)
            .groupBy("node")
            .agg(F.max("next").alias("ancestor"), *sum_exprs)
        )
        next_tree, metrics = measured_snapshot(next_tree, links=count("ancestor"))
        release_snapshots(tree)
        if not metrics["links"]:
            return next_tree
        tree = next_tree
