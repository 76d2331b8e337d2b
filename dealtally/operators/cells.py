"""Conform cleaned feeds to the report grain with shared column names, filters and rollups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, grouping, when

from dealtally.functions.fields import is_label
from dealtally.model import CELL_KEYS, GLOBAL, Period

# Source-to-report column name mappings for the deal feeds and target sheets.
_DEAL_COLUMN_MAPPING = {
    "reporting_region": "region",
    "product_flag": "product",
    "deal_type": "channel_type",
    "reporting_manager": "manager",
    "net_new_acv_usd": "amount",
}
_TARGET_COLUMN_MAPPING = {"type": "channel_type", "net_new_acv_target": "amount"}


def conform_dimensions(
    df: DataFrame, mapping: Mapping[str, str] = _DEAL_COLUMN_MAPPING
) -> DataFrame:
    """Rename feed columns to their report names, replacing existing columns with those names."""
    renames = {old: new for old, new in mapping.items() if old in df.columns}
    return df.drop(*renames.values()).withColumnsRenamed(renames) if renames else df


def closes_in(period: Period) -> Column:
    return col("close_date").between(period.start, period.end)


def filter_deals_in_period(deals: DataFrame, period: Period) -> DataFrame:
    """Return deals that close in the period, with report column names."""
    return conform_dimensions(deals).where(closes_in(period))


def filter_positive_deals(deals: DataFrame) -> DataFrame:
    """Return deals with a positive amount, with report column names."""
    return conform_dimensions(deals).where(col("amount") > 0)


def get_manager_forecasts(
    forecast: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Return manager-level product forecasts without subtotals, optionally filtered by region."""
    df = conform_dimensions(forecast, {"forecast_value": "amount"}).where(
        (col("level") == "Manager") & ~is_label("product", "total")
    )
    return df if regions is None else df.where(col("region").isin(*regions))


def conform_targets(targets: DataFrame) -> DataFrame:
    """Return all cleaned targets, with report column names."""
    return conform_dimensions(targets, _TARGET_COLUMN_MAPPING)


def leaf_targets(targets: DataFrame) -> DataFrame:
    """Return cell-level targets, excluding null keys and subtotal labels (case-insensitive)."""
    return conform_targets(targets).where(
        ~is_label("region", GLOBAL)
        & ~is_label("product", "total")
        & ~is_label("channel_type", "total")
    )


def has_complete_cell_key() -> Column:
    """Check that region, product and channel are all non-null."""
    return expr(" AND ".join(f"{key} IS NOT NULL" for key in CELL_KEYS))


def aggregate_with_global_rollup(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per cell and, in the same pass, across all regions under the label GLOBAL.

    ``is_rollup`` distinguishes rollup rows from rows whose source region is GLOBAL. ``by`` adds
    keys to both grouping sets.
    """
    keys = [*by, *CELL_KEYS]
    rollup_keys = [key for key in keys if key != "region"]
    grouped = df.groupingSets([keys, rollup_keys], *keys).agg(
        (grouping("region") == 1).alias("is_rollup"), *aggregates
    )
    region = when(col("is_rollup"), GLOBAL).otherwise(col("region"))
    return grouped.withColumn("region", region)


def join_measures(base_df: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
    """Left join per-cell measures to ``base_df`` on the cell keys. Null keys never match."""
    return reduce(
        lambda acc, df: acc.join(df, list(CELL_KEYS), "left"), measure_dfs, base_df
    )


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls last."""
    return report.orderBy(*(asc_nulls_last(key) for key in keys))
