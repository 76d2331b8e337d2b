"""Tests for the standard reports, using a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import lit

from dealtally import Period
from dealtally.plans import reports
from dealtally.sources.layouts import BOOKINGS, FORECAST, OPEN_DEALS, TARGETS
from tests.support import assert_same_rows, cleaned, collect_tuples


@pytest.fixture(scope="module")
def bookings(spark):
    return cleaned(
        spark,
        BOOKINGS,
        "reporting_region deal_type reporting_manager close_date net_new_acv_usd",
        ("AMER", "Direct", "m1", "4/1/25", "100"),
        ("AMER", "Direct", "m1", "4/3/25", "50"),
        ("AMER", "Direct", "m1", "6/30/25", "-30"),
        ("AMER", "Channel", "m1", "3/31/25", "999"),
        ("EMEA", "Direct", "m2", "5/1/25", "80"),
    )


@pytest.fixture(scope="module")
def open_deals(spark):
    return cleaned(
        spark,
        OPEN_DEALS,
        "reporting_region reporting_manager close_date net_new_acv_usd",
        ("AMER", "m1", "5/5/25", "160"),
        ("AMER", "m1", "7/1/25", "500"),
        ("EMEA", "m2", "6/30/25", "20"),
        ("EMEA", "m2", "5/5/25", "-9"),
        ("EMEA", "m9", "5/5/25", "7"),
    )


@pytest.fixture(scope="module")
def forecast(spark):
    return cleaned(
        spark,
        FORECAST,
        "region level manager forecast_value",
        ("AMER", "Manager", "m1", "201"),
        ("EMEA", "Manager", "m9", "10"),
        ("DASH", "Manager", "m8", "$-"),
        ("AMER", "Region", None, "5000"),
    )


@pytest.fixture(scope="module")
def targets(spark):
    return cleaned(
        spark,
        TARGETS,
        "region type net_new_acv_target",
        ("AMER", "Direct", "200"),
        ("AMER", "Channel", "0"),
        ("EMEA", "Direct", "40"),
        ("GLOBAL", "Direct", "300"),
    )


def test_attainment_counts_forecast_in_each_channel_and_recomputes_global(
    forecast, targets, bookings
):
    assert_same_rows(
        reports.forecast_attainment(forecast, targets, bookings).drop("product"),
        [
            ("AMER", "Channel", 201, 0, None),
            ("AMER", "Direct", 201, 200, D("1.01")),
            ("DASH", "Direct", None, None, None),
            ("EMEA", "Direct", 10, 40, D("0.25")),
            ("GLOBAL", "Channel", 201, 0, None),
            ("GLOBAL", "Direct", 211, 240, D("0.88")),
        ],
    )


def test_coverage_uses_supplied_global_target_and_can_be_negative(
    open_deals, bookings, targets
):
    assert_same_rows(
        reports.open_deal_coverage(open_deals, bookings, targets).drop("product"),
        [
            ("AMER", "Channel", 160, 0, 0, None),
            ("AMER", "Direct", 160, 120, 200, 2),
            ("EMEA", "Direct", 20, 80, 40, D("-0.50")),
            ("EMEA", "UNKNOWN", 7, 0, 0, None),
            ("GLOBAL", "Channel", 160, 0, 0, None),
            ("GLOBAL", "Direct", 180, 200, 300, D("1.80")),
            ("GLOBAL", "UNKNOWN", 7, 0, 0, None),
        ],
    )


def test_coverage_ignores_extra_columns_with_conflicting_names(
    open_deals, bookings, targets
):
    extra_cols = dict.fromkeys(
        ["region", "amount", "manager", "channel_type"], lit("other")
    )
    assert_same_rows(
        reports.open_deal_coverage(
            open_deals.withColumns(extra_cols),
            bookings.withColumns(extra_cols),
            targets,
        ),
        reports.open_deal_coverage(open_deals, bookings, targets),
    )


def test_pacing_cumulative_acv_is_null_after_last_positive_day(
    bookings, forecast, targets
):
    pacing = reports.daily_pacing(bookings, forecast, targets)
    rows = {(row[1], f"{row[0]:%m-%d}"): row[4:] for row in collect_tuples(pacing)}
    assert len(rows) == 182
    assert rows["AMER", "04-01"] == (100, D("2.209"), D("2.198"), 100, 1, D("0.011"))
    assert rows["AMER", "04-03"] == (50, D("2.209"), D("2.198"), 150, 3, D("0.033"))
    assert rows["AMER", "04-04"] == (0, D("2.209"), D("2.198"), None, 4, D("0.044"))
    assert rows["AMER", "06-30"] == (-30, D("2.209"), D("2.198"), None, 91, 1)
    assert rows["EMEA", "04-30"] == (0, D("0.110"), D("0.440"), 0, 30, D("0.330"))


def test_pacing_group_with_null_key_has_daily_rows_without_amounts(
    spark, forecast, targets
):
    bookings = cleaned(spark, BOOKINGS, "product_flag", (None,))
    pacing = reports.daily_pacing(bookings, forecast, targets)
    assert (
        collect_tuples(pacing, "daily_acv", "cumulative_acv", "target_value")
        == [(0, None, None)] * 91
    )
    assert (
        collect_tuples(reports.pacing_rollup(bookings), "cumulative_acv") == [(0,)] * 91
    )


def test_pacing_uses_any_regional_target_matching_a_booking(spark, forecast):
    keys = [("AMER", "Total"), ("GLOBAL", "Keel")]
    bookings = cleaned(spark, BOOKINGS, "reporting_region product_flag", *keys)
    targets = cleaned(spark, TARGETS, "region product", *keys)
    rates = reports.daily_pacing(bookings, forecast, targets).select(
        "region", "target_value"
    )
    assert_same_rows(rates.distinct(), [("AMER", D("1.099")), ("GLOBAL", None)])


def test_daily_rates_depend_on_period_length(bookings, forecast, targets):
    period = Period(date(2025, 3, 1), date(2025, 5, 31))
    pacing = reports.daily_pacing(bookings, forecast, targets, period).where(
        "region = 'EMEA'"
    )
    assert collect_tuples(pacing, "target_value") == [(D("0.435"),)] * 92


def test_pace_line_ends_at_max_cumulative_acv(bookings):
    rows = {
        f"{row[0]:%m-%d}": row[1:]
        for row in collect_tuples(reports.pacing_rollup(bookings))
    }
    assert len(rows) == 91
    assert rows["04-01"] == (100, 100, 1, D("0.0110"), D("2.53"))
    assert rows["05-01"] == (80, 230, 31, D("0.3407"), D("78.361"))
    assert rows["06-30"] == (-30, 200, 91, 1, 230)


def test_pacing_rollup_is_empty_for_period_without_bookings(bookings):
    assert reports.pacing_rollup(
        bookings, Period(date(2020, 1, 1), date(2020, 3, 31))
    ).isEmpty()


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2025, 7, 1), date(2025, 6, 30))
