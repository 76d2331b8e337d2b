"""Entry points that run the graph jobs on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.graphs import identity, rollups
from dealtally.sources.sales_folder import SalesDataset


def org_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up forecast and bookings over each manager's reporting hierarchy."""
    dataset = SalesDataset(spark, data_dir)
    return rollups.org_forecast_rollup(
        dataset.managers, dataset.forecast, dataset.bookings
    )


def account_family_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ultimate parent and the bookings of its corporate family."""
    dataset = SalesDataset(spark, data_dir)
    return rollups.account_family_bookings(dataset.accounts, dataset.bookings)


def renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's current value across all renewals, and whether it churned."""
    return rollups.renewal_chains(SalesDataset(spark, data_dir).bookings)


def duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts linked by a shared name or web domain."""
    return identity.duplicate_account_groups(SalesDataset(spark, data_dir).accounts)
