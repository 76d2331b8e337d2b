"""Pacing reports that compare the quarter's bookings with the plan, last year and recent weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from dealtally.functions.fields import is_label
from dealtally.functions.money import coalesce_zero, ratio, total
from dealtally.model import (
    CELL_KEYS,
    REPORTING_DAY,
    REPORTING_QUARTER,
    SALES_REGIONS,
    TOTAL,
    Period,
)
from dealtally.operators import pacing
from dealtally.operators.cells import (
    join_measures,
    closes_in,
    conform_dimensions,
    filter_deals_in_period,
    leaf_targets,
    get_manager_forecasts,
    filter_positive_deals,
    conform_targets,
)
from dealtally.operators.measures import pivot_amounts
from dealtally.operators.pacing import DAY_COLUMN
from dealtally.operators.ranking import rank_descending

_MARKET_KEYS = ["region", "product"]


def plan_vs_actual(
    bookings: DataFrame,
    open_deals: DataFrame,
    forecast: DataFrame,
    targets: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Sum all four feeds by sales region and product. Omitting channels avoids double counting."""
    market_totals = pivot_amounts(
        _MARKET_KEYS,
        bookings=filter_deals_in_period(bookings, period),
        open_acv=filter_positive_deals(filter_deals_in_period(open_deals, period)),
        forecast=get_manager_forecasts(forecast),
        target=conform_targets(targets),
    ).where(col("region").isin(*SALES_REGIONS) & ~is_label("product", "total"))
    gap = (col("target") - col("bookings")).cast(TOTAL)
    return market_totals.withColumns(
        {"gap": gap, "booked_ratio": ratio("bookings", "target", 2)}
    )


def manager_scorecard(
    bookings: DataFrame,
    open_deals: DataFrame,
    forecast: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Rank managers by bookings and include their open ACV and forecast. Ties share a rank."""
    manager_totals = pivot_amounts(
        ["manager"],
        bookings=filter_deals_in_period(bookings, period),
        open_acv=filter_positive_deals(filter_deals_in_period(open_deals, period)),
        forecast=get_manager_forecasts(forecast),
    ).where(col("manager").isNotNull())
    scorecard = manager_totals.withColumn(
        "booked_ratio", ratio("bookings", "forecast", 2)
    )
    return rank_descending(
        scorecard, "bookings", rank="bookings_rank", identity="manager"
    )


def manager_daily_pacing(
    bookings: DataFrame, forecast: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Compare each active manager's cumulative bookings with their linearly prorated forecast."""
    keys = ["manager"]
    daily_totals = pacing.sum_by_day(
        filter_deals_in_period(bookings, period).dropna(subset=keys), keys
    )
    series = pacing.add_running_total(
        pacing.fill_date_gaps(daily_totals, keys, period.start, period.end), keys
    )
    forecast_totals = (
        get_manager_forecasts(forecast)
        .groupBy(*keys)
        .agg(total("amount").alias("forecast"))
    )
    forecast_to_date = ratio(
        col("forecast") * pacing.pacing_day(period.start), period.days, 2
    )
    return (
        series.join(forecast_totals, keys, "left")
        .withColumn("forecast_to_date", forecast_to_date)
        .withColumn(
            "ahead_by", (col("cumulative_acv") - col("forecast_to_date")).cast(TOTAL)
        )
        .drop("forecast")
    )


def pacing_vs_last_year(
    bookings: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Compare daily cumulative bookings year over year, aligned by days since the period start."""
    if period.days > 365:
        raise ValueError(
            "a period of more than a year overlaps the one it is compared with"
        )
    year_offset = period.start - _subtract_one_year(period.start)
    last_year_period = Period(period.start - year_offset, period.end - year_offset)
    deals = conform_dimensions(bookings).where(
        closes_in(period) | closes_in(last_year_period)
    )
    daily_totals = pacing.sum_by_day(deals.dropna(subset=_MARKET_KEYS), _MARKET_KEYS)

    date_spine = pacing.explode_date_range(
        pacing.collect_daily_acv_map(daily_totals, _MARKET_KEYS),
        period.start,
        period.end,
    )
    market_window = pacing.cumulative_window(_MARKET_KEYS)
    last_year_date = date_sub(DAY_COLUMN, year_offset.days)
    series = date_spine.select(
        *_MARKET_KEYS,
        pacing.pacing_day(period.start).alias("pacing_day"),
        F.sum(pacing.get_acv_for_day(col(DAY_COLUMN)))
        .over(market_window)
        .cast(TOTAL)
        .alias("cumulative_acv"),
        F.sum(pacing.get_acv_for_day(last_year_date))
        .over(market_window)
        .cast(TOTAL)
        .alias("last_year_acv"),
    )
    growth_ratio = when(
        col("last_year_acv") > 0, ratio("cumulative_acv", "last_year_acv", 2)
    )
    return series.withColumn("growth_ratio", growth_ratio)


def required_run_rate(
    bookings: DataFrame,
    targets: DataFrame,
    period: Period = REPORTING_QUARTER,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Return the date each cell's target was first reached and the daily run rate still required.

    Only bookings closed before ``today`` are counted. The remaining days include ``today``.
    """
    if today > period.end:
        raise ValueError(f"no days are left of the period on {today}")
    days_left = Period(max(today, period.start), period.end).days
    cell_targets = (
        leaf_targets(targets).groupBy(*CELL_KEYS).agg(total("amount").alias("target"))
    )
    bookings_to_date = filter_deals_in_period(bookings, period).where(
        col("close_date") < today
    )
    series = pacing.add_running_total(
        pacing.sum_by_day(bookings_to_date, CELL_KEYS), CELL_KEYS
    )
    has_reached_target = col("cumulative_acv") >= col("target")
    booked_acv = coalesce_zero(total("daily_acv"))
    remaining_acv = greatest(col("target") - booked_acv, lit(0)).cast(TOTAL)
    return (
        join_measures(cell_targets.where(col("target") > 0), series)
        .groupBy(*CELL_KEYS, "target")
        .agg(
            booked_acv.alias("booked"),
            remaining_acv.alias("remaining"),
            ratio(remaining_acv, days_left, 2).alias("required_daily_acv"),
            F.min(when(has_reached_target, col(DAY_COLUMN))).alias("reached_on"),
        )
    )


def daily_booking_anomalies(
    bookings: DataFrame,
    period: Period = REPORTING_QUARTER,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute daily booking z-scores per region and product against the prior ``baseline_days``."""
    date_range = Period(period.start - timedelta(baseline_days), period.end)
    daily_totals = pacing.sum_by_day(
        filter_deals_in_period(bookings, date_range).dropna(subset=_MARKET_KEYS),
        _MARKET_KEYS,
    )
    active_markets = pacing.collect_daily_acv_map(daily_totals, _MARKET_KEYS).where(
        col("latest_day") >= period.start
    )
    series = pacing.explode_date_range(
        active_markets, date_range.start, date_range.end
    ).select(
        *_MARKET_KEYS,
        DAY_COLUMN,
        pacing.get_acv_for_day(col(DAY_COLUMN)).alias("daily_acv"),
    )

    acv = col("daily_acv")
    baseline_window = (
        Window.partitionBy(*_MARKET_KEYS)
        .orderBy(DAY_COLUMN)
        .rowsBetween(-baseline_days, -1)
    )
    baseline_stats = {
        "baseline_mean": F.sum(acv).over(baseline_window).cast("double")
        / baseline_days,
        "baseline_sd": stddev_samp(acv).over(baseline_window),
    }
    z_score = try_divide(acv - col("baseline_mean"), "baseline_sd")
    is_anomaly = (F.abs(z_score) > threshold).eqNullSafe(True)
    return (
        series.withColumns(baseline_stats)
        .where(col(DAY_COLUMN) >= period.start)
        .withColumns({"z_score": z_score, "is_anomaly": is_anomaly})
    )


def _subtract_one_year(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - 1, day.month, 28 if is_leap_day else day.day)
