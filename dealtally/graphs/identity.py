"""Entity resolution for account records that represent the same company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    regexp_replace,
    trim,
)

from dealtally.operators.components import connected_components
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import releasing_snapshots, snapshot


@releasing_snapshots
def duplicate_account_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared name or web domain.

    Each account is linked only to the lowest ID that shares a value with it, so a very common
    domain produces one edge per account rather than one per pair.
    """
    match_keys = array(_normalize_name("account_name"), _normalize_name("web_domain"))
    identifiers = accounts.select(
        "account_id", posexplode(match_keys).alias("kind", "value")
    ).where(col("value") != "")
    shared_keys = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("account_id").alias("lowest_id"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = lookup_join(
        identifiers, snapshot(shared_keys), ["kind", "value"], salt="account_id"
    )
    duplicates = connected_components(edges, "account_id", "lowest_id")

    groups = snapshot(
        duplicates.groupBy("component").agg((count("*") + 1).alias("group_size"))
    )
    masters = groups.withColumn("node", col("component"))
    members = union_by_name(
        [masters, lookup_join(duplicates, groups, ["component"], salt="node")]
    )
    return accounts.join(members, col("account_id") == col("node"), "left").select(
        "account_id",
        coalesce("component", "account_id").alias("master_account_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _normalize_name(column_name: str) -> Column:
    return regexp_replace(trim(lower(column_name)), " +", " ")
