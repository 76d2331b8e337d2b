"""Generic DataFrame helpers for unions, deduplication, top-N selection and joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(df.columns)


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in the column ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    each task before the shuffle, which avoids shuffling entire groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank, row_number).where(col(rank) <= n)
    return top_rows.withColumn(rank, col(rank).cast("long"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
