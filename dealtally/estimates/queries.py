"""Entry points that run the approximate aggregations on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.estimates import sketches
from dealtally.sources.sales_folder import SalesDataset


def approx_accounts_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct purchasing accounts per quarter and cell."""
    return sketches.approx_accounts_by_cell(SalesDataset(spark, data_dir).bookings)


def approx_deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deal size quantiles per product for booked and open deals."""
    dataset = SalesDataset(spark, data_dir)
    return sketches.approx_deal_size_quantiles(dataset.bookings, dataset.open_deals)


def approx_rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct purchasing accounts in the 90-day window ending on each booking date."""
    return sketches.approx_rolling_active_accounts(
        SalesDataset(spark, data_dir).bookings
    )


def approx_frequent_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts (heavy hitters) in the weekly exports."""
    return sketches.approx_frequent_accounts(SalesDataset(spark, data_dir).history)
