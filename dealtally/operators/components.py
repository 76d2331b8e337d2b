"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count, and even long chains converge in a few iterations. Neighbours are aggregated to
their minimum and never collected, so high-degree nodes need no extra memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from dealtally.operators.skew import lookup_join
from dealtally.runtime import measured_snapshot, release_snapshots, snapshot


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` connected to a lower id to its ``component``, the minimum such id."""
    high = greatest(src_col, dst_col)
    low = least(src_col, dst_col)
    oriented_edges = edges.where(high != low).select(
        high.alias("high"), low.alias("low")
    )
    edges = snapshot(oriented_edges.distinct())
    while True:
        large_star_edges = snapshot(_large_star(edges))
        release_snapshots(edges)
        edges, metrics = measured_snapshot(
            _small_star(large_star_edges), moved=bool_or("moved")
        )
        release_snapshots(large_star_edges)
        if not metrics["moved"]:
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is lower."""
    min_neighbours = _get_min_neighbours(edges, "low")
    return lookup_join(edges, min_neighbours, ["low"], "left", salt="high").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("lowest")
    high = when(is_rewired, col("low")).otherwise(col("high"))
    return (
        lookup_join(edges, _get_min_neighbours(edges, "high"), ["high"], salt="low")
        .groupBy(high.alias("high"), col("lowest").alias("low"))
        .agg(bool_or(col("moved") | is_rewired).alias("moved"))
    )
