"""Entry points that run the audits on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.audits import duplicates, feed_quality, ledger, names, reconciliation
from dealtally.operators.cleaning import forecast_with_subtotals
from dealtally.sources.layouts import BOOKINGS, FEEDS, FORECAST, OPEN_DEALS, TARGETS
from dealtally.sources.sales_folder import SalesDataset
from dealtally.sources.warehouse import Warehouse


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality failure counts, rates and affected ACV per feed and manager."""
    dataset = SalesDataset(spark, data_dir)
    return feed_quality.dq_scorecard(dataset.bookings, dataset.open_deals)


def unreadable_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable amounts and dates that cleaning silently converts to null."""
    dataset = SalesDataset(spark, data_dir)
    return feed_quality.unreadable_value_audit(
        {feed: dataset.raw(feed) for feed in FEEDS}
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: missing count, distinct count, maximum length and mode."""
    dataset = SalesDataset(spark, data_dir)
    return feed_quality.feed_column_profile({feed: dataset.raw(feed) for feed in FEEDS})


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of bookings, stratified by region and DQ result."""
    return feed_quality.audit_sample(SalesDataset(spark, data_dir).bookings)


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deals in the bookings feed."""
    return duplicates.duplicate_bookings(SalesDataset(spark, data_dir).raw(BOOKINGS))


def open_deals_already_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open deals that are already booked and therefore double-counted in coverage."""
    dataset = SalesDataset(spark, data_dir)
    return duplicates.open_deals_already_booked(dataset.open_deals, dataset.bookings)


def channel_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast and open ACV overcounted by fan-out on managers with multiple channels."""
    dataset = SalesDataset(spark, data_dir)
    return duplicates.channel_fanout_audit(
        dataset.bookings, dataset.open_deals, dataset.forecast
    )


def forecast_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each forecast line's supplied Total with the sum of its products."""
    forecast = forecast_with_subtotals(SalesDataset(spark, data_dir).raw(FORECAST))
    return reconciliation.forecast_subtotal_check(forecast)


def forecast_region_vs_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sheet's regional forecast with the sum of its manager forecasts."""
    return reconciliation.forecast_region_vs_managers(
        SalesDataset(spark, data_dir).forecast
    )


def target_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each supplied GLOBAL or Total target with the sum of its detail rows."""
    return reconciliation.target_subtotal_check(
        SalesDataset(spark, data_dir).typed(TARGETS)
    )


def bookings_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for bookings in the pacing report and for each exclusion reason."""
    return reconciliation.bookings_control_totals(
        SalesDataset(spark, data_dir).bookings
    )


def match_manager_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest roster entry for each misspelt manager name."""
    dataset = SalesDataset(spark, data_dir)
    feeds = [dataset.typed(feed) for feed in (BOOKINGS, OPEN_DEALS, FORECAST)]
    return names.match_manager_names(feeds, dataset.managers)


def deal_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three deal tables into one row per deal, flagging vanished or conflicting deals."""
    dataset = SalesDataset(spark, data_dir)
    tables = dataset.typed(BOOKINGS), dataset.typed(OPEN_DEALS), dataset.history
    return ledger.write_deal_ledger(*tables, Warehouse.temporary(spark))
