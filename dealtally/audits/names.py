"""Fuzzy matching for manager names that appear in the feeds but not on the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct, trim

from dealtally.operators.cells import conform_dimensions
from dealtally.operators.fuzzy import find_similar_pairs
from dealtally.operators.rows import union_by_name
from dealtally.runtime import snapshot


def match_manager_names(
    feeds: list[DataFrame], managers: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest roster entry for each name in the typed feeds that has no exact match.

    Matching ignores case and leading or trailing spaces, and breaks ties by lowest ``manager_id``.
    Names with no entry within ``max_distance`` edits are returned with a null suggestion.
    """
    names = union_by_name(
        conform_dimensions(feed).select("manager") for feed in feeds
    ).dropna()
    unmatched = snapshot(
        names.groupBy("manager")
        .agg(count("*").alias("feed_rows"))
        .join(managers, "manager", "left_anti")
        .select(
            col("manager").alias("feed_name"),
            "feed_rows",
            _normalize_manager_name().alias("probe"),
        )
    )
    roster_names = (
        managers.where(col("manager").isNotNull())
        .groupBy(_normalize_manager_name().alias("target"))
        .agg(F.min("manager_id").alias("manager_id"))
    )
    best_matches = (
        find_similar_pairs(
            unmatched.select("probe").distinct(), roster_names, max_distance
        )
        .groupBy("probe")
        .agg(F.min(struct("distance", "manager_id")).alias("best"))
        .select("probe", "best.*")
        .join(managers, "manager_id")
    )
    return unmatched.join(best_matches, "probe", "left").select(
        "feed_name", "feed_rows", "manager_id", "manager", col("distance").cast("long")
    )


def _normalize_manager_name() -> Column:
    return lower(trim("manager"))
