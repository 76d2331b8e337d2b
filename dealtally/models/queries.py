"""Entry points that run the models on a directory of raw Parquet tables.

Each predictive model trains on data before a historical cutoff, so its predictions can be
backtested against later outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealtally.model import REPORTING_QUARTER, Period
from dealtally.models import (
    accounts,
    balancing,
    deals,
    quarter_end,
    shortfall,
    stage_odds,
    suspects,
)
from dealtally.operators.cleaning import forecast_with_subtotals
from dealtally.sources.layouts import BOOKINGS, FORECAST
from dealtally.sources.sales_folder import SalesDataset


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a deal in each stage is eventually won."""
    return stage_odds.stage_win_probability(SalesDataset(spark, data_dir).history)


def balance_forecast_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile managers' product forecasts with their totals and the regional forecast."""
    sheets = forecast_with_subtotals(SalesDataset(spark, data_dir).raw(FORECAST))
    return balancing.balance_forecast_sheets(sheets)


def predict_deal_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's win probability, training on deals closed before mid-April 2025."""
    return deals.predict_deal_win(
        SalesDataset(spark, data_dir).history, date(2025, 4, 14)
    )


def estimate_missing_acv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ACV of every open deal, including those with a missing or invalid amount."""
    data = SalesDataset(spark, data_dir)
    return deals.estimate_missing_acv(data.bookings, data.open_deals, data.accounts)


def predict_deal_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict exactly one channel for each open deal, training on bookings before 2025."""
    data = SalesDataset(spark, data_dir)
    return deals.predict_deal_channel(
        data.typed(BOOKINGS), data.open_deals, date(2025, 1, 1)
    )


def project_quarter_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each region's final bookings as of day 45 of each of the last four quarters."""
    quarters = Period(date(2024, 7, 1), REPORTING_QUARTER.end)
    return quarter_end.project_quarter_end(
        SalesDataset(spark, data_dir).bookings, quarters
    )


def quarter_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bookings plus open deals, weighted by stage win probability, to target."""
    data = SalesDataset(spark, data_dir)
    probabilities = stage_odds.stage_win_probability(data.history)
    return quarter_end.quarter_outlook(
        data.bookings, data.open_deals, data.targets, probabilities
    )


def predict_account_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of a churn booking in the year starting June 2024."""
    data = SalesDataset(spark, data_dir)
    return accounts.predict_account_churn(
        data.bookings, data.accounts, date(2024, 6, 1)
    )


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into five segments by recency, frequency and monetary value (RFM)."""
    return accounts.segment_accounts(SalesDataset(spark, data_dir).bookings)


def recommend_next_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each account's most likely purchase among products it did not own on 2025-01-01."""
    data = SalesDataset(spark, data_dir)
    return accounts.recommend_next_product(
        data.bookings, data.accounts, date(2025, 1, 1)
    )


def flag_suspect_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bookings that pass all data quality rules by anomaly score and flag likely errors."""
    data = SalesDataset(spark, data_dir)
    return suspects.flag_suspect_bookings(data.bookings, data.accounts)


def explain_target_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the business slices that best explain the quarter's shortfall against target."""
    data = SalesDataset(spark, data_dir)
    return shortfall.explain_target_shortfall(
        data.bookings, data.open_deals, data.targets, data.accounts
    )
