"""Data skew helpers that keep a hot key from overloading a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from dealtally.runtime import fits_broadcast, measured_snapshot, snapshot

# Keys are counted in this many hash buckets, which bounds the data collected to the driver.
_NUM_BUCKETS = 16_384
# A bucket is salted so that each salt has at most this share of the rows, unless already small.
_MAX_SHARE = 8 / _NUM_BUCKETS
_MIN_ROWS_PER_SALT = 1_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str,
) -> DataFrame:
    """Perform an inner, left or semi join to a ``lookup`` that has only a few rows per key.

    The lookup is broadcast if it fits the session's threshold. Otherwise, one scan of the join keys
    finds the hot keys in ``df``. Their rows are salted by the column ``salt``, which must vary
    within a key, and only the corresponding lookup rows are replicated.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    num_salts = _estimate_salt_counts(df, keys)
    if num_salts is None:
        return df.join(lookup, keys, how)
    salted_df = df.withColumn("_piece", pmod(F.hash(salt), num_salts))
    replicated_lookup = lookup.withColumn(
        "_piece", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_piece"], how).drop("_piece")


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_size`` rows, and the rest (None if empty)."""
    df = snapshot(df)
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    large_groups, metrics = measured_snapshot(
        group_sizes.where(col("_size") > max_size), groups=count("*")
    )
    if not metrics["groups"]:
        return df, None
    return df.join(large_groups, list(keys), "left_anti"), df.join(
        large_groups, list(keys), "left_semi"
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all cores, ahead of a step with high fan-out."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts each key needs, or None if no key is hot."""
    bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).cast("int")
    bucket_counts = df.select(bucket.alias("bucket")).rollup("bucket").count()
    bucket_sizes = dict(
        bucket_counts.where(col("count") > _MIN_ROWS_PER_SALT).collect()
    )
    total_rows = bucket_sizes.pop(None, 0)
    rows_per_salt = max(total_rows * _MAX_SHARE, _MIN_ROWS_PER_SALT)
    hot_entries = [
        f"{bucket_id}, {math.ceil(size / rows_per_salt)}"
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_salt
    ]
    if not hot_entries:
        return None
    return coalesce(
        try_element_at(expr(f"map({', '.join(hot_entries)})"), bucket), lit(1)
    )
