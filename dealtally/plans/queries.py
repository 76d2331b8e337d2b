"""Core pipeline queries and measures over a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.model import CELL_KEYS, REPORTING_QUARTER
from dealtally.operators import cleaning, measures, pacing
from dealtally.operators.cells import sort_report
from dealtally.plans import publish, reports
from dealtally.runtime import create_scratch_folder, snapshot
from dealtally.sources.layouts import (
    BOOKINGS,
    FEEDS,
    FORECAST,
    OPEN_DEALS,
    TARGETS,
    TableSpec,
)
from dealtally.sources.sales_folder import SalesDataset
from dealtally.sources.warehouse import Warehouse

# Columns that the standard reports read from each cleaned feed.
_REPORTED_COLUMNS = {
    BOOKINGS: (*OPEN_DEALS.required, "deal_type"),
    FORECAST: FORECAST.required,
    OPEN_DEALS: OPEN_DEALS.required,
    TARGETS: TARGETS.required,
}


def _load_cleaned_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset = SalesDataset(spark, data_dir)
    return {feed.name: dataset.cleaned(feed) for feed in FEEDS}


def reclassify_net_new_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings, reclassifying only negative Net New deals as churn."""
    raw_df = SalesDataset(spark, data_dir).raw(BOOKINGS)
    return cleaning.clean_bookings(raw_df, net_new_only=True).select(
        "row_index",
        "opp_name",
        "opp_type",
        "reporting_region",
        "net_new_acv_usd",
        "dq_flag",
        "outcome",
        "dq_check",
    )


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four dashboard CSV extracts to a scratch directory and return their records."""
    feeds = _load_cleaned_feeds(spark, data_dir)
    bookings = feeds["bookings"]
    targets = feeds["targets"]
    attainment_df = reports.forecast_attainment(feeds["forecast"], targets, bookings)
    coverage_df = reports.open_deal_coverage(feeds["open_deals"], bookings, targets)
    tables = {
        **feeds,
        "forecast_attainment": sort_report(attainment_df, CELL_KEYS),
        "open_deal_coverage": sort_report(coverage_df, CELL_KEYS),
    }
    output_dir = create_scratch_folder(spark, "extracts")
    publish.export_dashboard_extracts(tables, output_dir)
    return publish.read_dashboard_extracts(spark, output_dir)


def manager_channel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels in which each manager has bookings."""
    return measures.get_manager_channels(SalesDataset(spark, data_dir).bookings)


def forecast_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate manager forecasts by cell, with a rollup across regions."""
    dataset = SalesDataset(spark, data_dir)
    return measures.forecast_by_cell(
        dataset.forecast, measures.get_manager_channels(dataset.bookings)
    )


def open_acv_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quarter's open deal ACV by cell, with a rollup across regions."""
    dataset = SalesDataset(spark, data_dir)
    channels_df = measures.get_manager_channels(dataset.bookings)
    return measures.open_acv_by_cell(dataset.open_deals, channels_df, REPORTING_QUARTER)


def targets_computed_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets for the attainment report, with GLOBAL summed from the regions."""
    return measures.targets_computed_global(SalesDataset(spark, data_dir).targets)


def targets_supplied_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets for the coverage report, with GLOBAL taken from the source sheets."""
    return measures.targets_supplied_global(SalesDataset(spark, data_dir).targets)


def daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's daily bookings for each active cell, filling missing days with 0."""
    return pacing.daily_bookings(
        SalesDataset(spark, data_dir).bookings, REPORTING_QUARTER
    )


def daily_plan_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constant daily forecast and target rates for each planned cell."""
    dataset = SalesDataset(spark, data_dir)
    return pacing.daily_plan_rates(dataset.forecast, dataset.targets, REPORTING_QUARTER)
