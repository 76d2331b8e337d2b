"""The four standard reports, built from cleaned feeds. All include rows that failed validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealtally.functions.money import coalesce_zero, ratio
from dealtally.model import CELL_KEYS, REPORTING_QUARTER, Period
from dealtally.operators import measures, pacing
from dealtally.operators.cells import join_measures, filter_deals_in_period
from dealtally.operators.pacing import DAY_COLUMN


def forecast_attainment(
    forecast: DataFrame, targets: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Compare manager forecasts to targets for each cell with a forecast and across regions.

    Forecasts have no channel, so the full amount is attributed to every channel in which the
    manager has ever booked.
    """
    cell_forecast_df = measures.forecast_by_cell(
        forecast, measures.get_manager_channels(bookings)
    )
    cells_df = join_measures(
        cell_forecast_df, measures.targets_computed_global(targets)
    )
    return cells_df.withColumn("attainment_ratio", ratio("forecast", "target", 2))


def open_deal_coverage(
    open_deals: DataFrame,
    bookings: DataFrame,
    targets: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Compute the ratio of open ACV to remaining target for each cell with open deals.

    The ratio is negative once bookings exceed the target.
    """
    cells_df = join_measures(
        measures.open_acv_by_cell(
            open_deals, measures.get_manager_channels(bookings), period
        ),
        measures.net_bookings_by_cell(bookings, period),
        measures.targets_supplied_global(targets),
    )
    return add_coverage_ratio(cells_df)


def add_coverage_ratio(cells_df: DataFrame) -> DataFrame:
    """Add ``coverage_ratio``. A null target is reported as 0 but yields a null ratio."""
    remaining_target = col("target") - coalesce_zero("bookings")
    return cells_df.withColumns(
        {
            "bookings": coalesce_zero("bookings"),
            "target": coalesce_zero("target"),
            "coverage_ratio": ratio("open_acv", remaining_target, 2),
        }
    )


def daily_pacing(
    bookings: DataFrame,
    forecast: DataFrame,
    targets: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Return daily and cumulative bookings per active cell, with its constant daily plan rates."""
    rates_df = pacing.daily_rates(forecast, targets, period)
    return build_pacing_table(pacing.daily_bookings(bookings, period), rates_df, period)


def build_pacing_table(
    daily_df: DataFrame, rates_df: DataFrame, period: Period
) -> DataFrame:
    """Build the :func:`daily_pacing` report from gap-filled daily bookings and daily plan rates."""
    series_df = pacing.add_running_total_to_last_booking(daily_df, CELL_KEYS)
    series_df = pacing.add_period_elapsed(series_df, period.start, period.end, places=3)
    return join_measures(series_df, rates_df).select(
        DAY_COLUMN,
        *CELL_KEYS,
        "daily_acv",
        "forecast_value",
        "target_value",
        "cumulative_acv",
        "pacing_day",
        "pct_qtr_elapsed",
    )


def pacing_rollup(bookings: DataFrame, period: Period = REPORTING_QUARTER) -> DataFrame:
    """Return company-wide daily and cumulative bookings with the linear pace.

    The result is empty if there are no bookings. The windows are unpartitioned, but process only
    one row per day of the period.
    """
    daily_df = pacing.sum_daily_acv(
        pacing.sum_by_cell_and_day(filter_deals_in_period(bookings, period))
    )
    series_df = pacing.add_running_total(
        pacing.fill_date_gaps(daily_df, [], period.start, period.end), []
    )
    return add_linear_pace(
        pacing.add_period_elapsed(series_df, period.start, period.end, places=4)
    )


def add_linear_pace(rollup_df: DataFrame) -> DataFrame:
    """Add ``linear_pace_acv``, interpolated linearly from 0 to peak cumulative bookings."""
    peak_acv = F.max("cumulative_acv").over(Window.partitionBy())
    linear_pace = (col("pct_qtr_elapsed") * peak_acv).cast("decimal(38,6)")
    return rollup_df.withColumn("linear_pace_acv", linear_pace)
