"""Daily time series of bookings.

Deals are pre-aggregated by key and day, so a date grid or window partition holds one row per day,
regardless of how many deals the key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from dealtally.functions.fields import is_label
from dealtally.functions.money import coalesce_zero, ratio, total
from dealtally.model import CELL_KEYS, DIRECT, GLOBAL, TOTAL, Period
from dealtally.operators.cells import (
    has_complete_cell_key,
    filter_deals_in_period,
    get_manager_forecasts,
    conform_targets,
)
from dealtally.operators.rows import union_by_name

DAY_COLUMN = "calendar_day"


def sum_by_day(deals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``booking_rows`` and ``daily_acv`` for each key and close date that has a deal."""
    return deals.groupBy(*keys, col("close_date").alias(DAY_COLUMN)).agg(
        count("*").alias("booking_rows"), total("amount").alias("daily_acv")
    )


def sum_by_cell_and_day(deals: DataFrame) -> DataFrame:
    """Compute ``daily_acv`` per cell and close date. Cells with a null key get a null amount."""
    masked_acv = when(has_complete_cell_key(), col("daily_acv")).alias("daily_acv")
    return sum_by_day(deals, CELL_KEYS).select(*CELL_KEYS, DAY_COLUMN, masked_acv)


def daily_bookings(bookings: DataFrame, period: Period) -> DataFrame:
    """Return ``daily_acv`` for every day of the period, for each cell with a booking in it."""
    return fill_date_gaps(
        sum_by_cell_and_day(filter_deals_in_period(bookings, period)),
        CELL_KEYS,
        period.start,
        period.end,
    )


def get_active_cells(daily_df: DataFrame) -> DataFrame:
    """Return the distinct cells in the input, regardless of amount."""
    return daily_df.select(*CELL_KEYS).distinct()


def sum_daily_acv(daily_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``daily_acv`` per day and ``keys``, or company-wide if no keys are given."""
    return daily_df.groupBy(*keys, DAY_COLUMN).agg(
        total("daily_acv").alias("daily_acv")
    )


def date_sequence(start_date: Column | date, end_date: Column | date) -> Column:
    """Return an inclusive date range as an array, or null if a bound is null or start > end."""
    start, end = lit(start_date), lit(end_date)
    return when(start <= end, sequence(start, end))


def explode_date_range(
    df: DataFrame, start_date: Column | date, end_date: Column | date
) -> DataFrame:
    """Explode each row into one row per day of the :func:`date_sequence`, without a join."""
    return df.withColumn(DAY_COLUMN, explode(date_sequence(start_date, end_date)))


def join_periods(daily_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each daily row to every period whose ``first_day`` to ``last_day`` range contains it.

    Exploding each period into the years it spans turns the range join into an equi-join.
    """
    start_date = col("first_day")
    end_date = col("last_day")
    years = explode(sequence(year(start_date), year(end_date)))
    return (
        daily_df.withColumn("_year", year(DAY_COLUMN))
        .join(periods.withColumn("_year", years), "_year")
        .where(col(DAY_COLUMN).between(start_date, end_date))
        .drop("_year")
    )


def collect_daily_acv_map(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with ``latest_day`` and a date-to-ACV map for :func:`get_acv_for_day`.

    This finds the active keys and lets their date grid be filled without a join or a second scan.
    """
    acv_by_day = map_from_entries(collect_list(struct(DAY_COLUMN, "daily_acv")))
    aggregated = daily_df.groupBy(*keys).agg(
        acv_by_day.alias("_by_day"), F.max(DAY_COLUMN).alias("latest_day")
    )
    return aggregated.where(col("latest_day").isNotNull())


def get_acv_for_day(day: Column) -> Column:
    """Look up a day's ACV in the map from :func:`collect_daily_acv_map`, defaulting to 0."""
    return coalesce_zero(try_element_at("_by_day", day))


def fill_date_gaps(
    daily_df: DataFrame,
    keys: Sequence[str],
    start_date: Column | date,
    end_date: Column | date,
) -> DataFrame:
    """Return one row per key and day in the range, filling missing ``daily_acv`` with 0."""
    date_grid = explode_date_range(
        collect_daily_acv_map(daily_df, keys), start_date, end_date
    )
    return date_grid.select(
        *keys, DAY_COLUMN, get_acv_for_day(col(DAY_COLUMN)).alias("daily_acv")
    )


def cumulative_window(keys: Sequence[str], date_col: str = DAY_COLUMN) -> WindowSpec:
    """Return a window from each key's first day through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def add_running_total(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``cumulative_acv``, the running total of ``daily_acv`` per key."""
    running_total = F.sum("daily_acv").over(cumulative_window(keys))
    return daily_df.withColumn("cumulative_acv", running_total.cast(TOTAL))


def last_booking_date() -> Column:
    """Return an aggregate expression for the latest day with a positive net ``daily_acv``."""
    return F.max(when(col("daily_acv") > 0, col(DAY_COLUMN)))


def add_last_booking_date(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's ``last_booking_date`` to all of its rows."""
    key_window = Window.partitionBy(*keys)
    return daily_df.withColumn(
        "last_booking_date", last_booking_date().over(key_window)
    )


def add_running_total_to_last_booking(
    daily_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`add_running_total`, but null after a key's last positive day, where charts end."""
    series = add_last_booking_date(add_running_total(daily_df, keys), keys)
    masked_total = when(
        col(DAY_COLUMN) <= col("last_booking_date"), col("cumulative_acv")
    )
    return series.withColumn("cumulative_acv", masked_total).drop("last_booking_date")


def add_period_elapsed(
    daily_df: DataFrame, start_date: Column | date, end_date: Column | date, places: int
) -> DataFrame:
    """Add ``pacing_day`` and ``pct_qtr_elapsed``, the fraction of the range elapsed at day's end."""
    day_number = pacing_day(start_date)
    num_days = datediff(lit(end_date), lit(start_date)) + 1
    elapsed = ratio(day_number, num_days, places).cast(
        f"decimal({places + 1},{places})"
    )
    return daily_df.withColumns({"pacing_day": day_number, "pct_qtr_elapsed": elapsed})


def pacing_day(start_date: Column | date) -> Column:
    """Return each row's day number, counting ``start_date`` as day 1."""
    return (datediff(DAY_COLUMN, lit(start_date)) + 1).cast("long")


def daily_forecast_rate(forecast: DataFrame, period: Period) -> DataFrame:
    """Spread manager forecasts evenly over the period, attributing them to the Direct channel."""
    manager_forecasts = get_manager_forecasts(forecast).withColumn(
        "channel_type", lit(DIRECT)
    )
    return _daily_rate(
        manager_forecasts.where(has_complete_cell_key()), period, "forecast_value"
    )


def daily_target_rate(targets: DataFrame, period: Period) -> DataFrame:
    """Spread regional targets evenly over the period, including product subtotals."""
    regional_targets = conform_targets(targets).where(
        ~is_label("region", GLOBAL) & has_complete_cell_key()
    )
    return _daily_rate(regional_targets, period, "target_value")


def daily_rates(forecast: DataFrame, targets: DataFrame, period: Period) -> DataFrame:
    """Combine the daily forecast and target rates into a per-cell lookup for pacing."""
    rates = union_by_name(
        [daily_forecast_rate(forecast, period), daily_target_rate(targets, period)]
    )
    return rates.groupBy(*CELL_KEYS).agg(
        F.max("forecast_value").alias("forecast_value"),
        F.max("target_value").alias("target_value"),
    )


def daily_plan_rates(
    forecast: DataFrame, targets: DataFrame, period: Period
) -> DataFrame:
    """Return :func:`daily_rates` for each planned cell, excluding the targets' product subtotals."""
    return daily_rates(forecast, targets, period).where(~is_label("product", "total"))


def _daily_rate(df: DataFrame, period: Period, output_col: str) -> DataFrame:
    return df.groupBy(*CELL_KEYS).agg(
        ratio(total("amount"), period.days, 3).alias(output_col)
    )
