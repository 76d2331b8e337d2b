"""Entry points that run the analytics reports on a directory of raw Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealtally.analytics import bookings, customers, deal_history, open_deals, pace
from dealtally.sources.sales_folder import SalesDataset


def bookings_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's net bookings and last net-positive day per active cell and rollup."""
    return bookings.bookings_by_cell(SalesDataset(spark, data_dir).bookings)


def bookings_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings per cell for every year, quarter, month and campaign in the calendar."""
    dataset = SalesDataset(spark, data_dir)
    return bookings.bookings_by_period(dataset.bookings, dataset.fiscal_periods)


def bookings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly bookings by every combination of region, product, channel and outcome."""
    return bookings.bookings_cube(SalesDataset(spark, data_dir).bookings)


def monthly_acv_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly bridge from opening to closing contracted ACV."""
    return bookings.monthly_acv_bridge(SalesDataset(spark, data_dir).bookings)


def revenue_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, recognizing each booking over one year from its start date."""
    return bookings.revenue_schedule(SalesDataset(spark, data_dir).bookings)


def sales_cycle_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how long won deals take to qualify and to close."""
    return bookings.sales_cycle_lengths(SalesDataset(spark, data_dir).bookings)


def late_booking_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly bookings to include rows that arrived after month end."""
    return bookings.late_booking_restatement(SalesDataset(spark, data_dir).bookings)


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bookings, open ACV, forecast and target per region and product."""
    dataset = SalesDataset(spark, data_dir)
    return pace.plan_vs_actual(
        dataset.bookings, dataset.open_deals, dataset.forecast, dataset.targets
    )


def manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by the quarter's bookings and include their open ACV and forecast."""
    dataset = SalesDataset(spark, data_dir)
    return pace.manager_scorecard(
        dataset.bookings, dataset.open_deals, dataset.forecast
    )


def manager_daily_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manager's cumulative bookings with their linearly prorated forecast."""
    dataset = SalesDataset(spark, data_dir)
    return pace.manager_daily_pacing(dataset.bookings, dataset.forecast)


def pacing_vs_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarter's daily cumulative bookings year over year."""
    return pace.pacing_vs_last_year(SalesDataset(spark, data_dir).bookings)


def required_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each cell reached its target, or the daily run rate still required."""
    dataset = SalesDataset(spark, data_dir)
    return pace.required_run_rate(dataset.bookings, dataset.targets)


def daily_booking_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily booking z-scores against a trailing four-week baseline."""
    return pace.daily_booking_anomalies(SalesDataset(spark, data_dir).bookings)


def attribute_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each deal in the coverage report to its manager's channels."""
    dataset = SalesDataset(spark, data_dir)
    return open_deals.attribute_open_deals(dataset.open_deals, dataset.bookings)


def open_acv_by_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate open ACV to channels by each manager's booking mix."""
    dataset = SalesDataset(spark, data_dir)
    return open_deals.open_acv_by_channel_share(dataset.open_deals, dataset.bookings)


def top_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest open deals per region and product."""
    return open_deals.top_open_deals(SalesDataset(spark, data_dir).open_deals)


def open_deal_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each manager's open deals by age and report overdue totals."""
    return open_deals.open_deal_aging(SalesDataset(spark, data_dir).open_deals)


def account_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net bookings and add their cumulative share of the total."""
    dataset = SalesDataset(spark, data_dir)
    return customers.account_concentration(dataset.bookings, dataset.accounts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ACV retention for each quarterly cohort of new customers."""
    return customers.cohort_retention(SalesDataset(spark, data_dir).bookings)


def open_deal_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly changes in the quarter's open ACV by movement type."""
    return deal_history.open_deal_waterfall(SalesDataset(spark, data_dir).history)


def weekly_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage of the remaining target as of each weekly export."""
    dataset = SalesDataset(spark, data_dir)
    return deal_history.weekly_coverage_trend(
        dataset.history, dataset.bookings, dataset.targets
    )


def close_date_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how far each deal's expected close date slipped."""
    return deal_history.close_date_slips(SalesDataset(spark, data_dir).history)


def booked_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each booking with its open-deal export record as of four weeks before it closed."""
    dataset = SalesDataset(spark, data_dir)
    return deal_history.booked_vs_expected(dataset.bookings, dataset.history)


def stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time in stage and count the stalled deals in each stage."""
    return deal_history.stage_velocity(SalesDataset(spark, data_dir).history)
