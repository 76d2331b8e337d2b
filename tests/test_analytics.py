"""Test the analytics reports and audits against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from dealtally import Period
from dealtally.analytics import bookings as booking_reports
from dealtally.analytics import customers, deal_history, open_deals, pace
from dealtally.audits import duplicates, reconciliation
from dealtally.operators.cleaning import cast_columns
from dealtally.sources.layouts import BOOKINGS, FISCAL_PERIODS, OPEN_DEALS, TARGETS
from tests.support import assert_same_rows, cleaned, history, raw, collect_tuples, week


def make_dated_bookings(spark, *rows):
    return cleaned(spark, BOOKINGS, "close_date net_new_acv_usd", *rows)


def test_periods_can_span_years_or_be_open_ended(spark):
    periods = raw(
        spark,
        FISCAL_PERIODS,
        "first_day last_day",
        (date(2024, 12, 31), date(2025, 1, 1)),
        (date(2025, 1, 1), date(9999, 12, 31)),
        (date(2025, 1, 2), date(2024, 12, 30)),
    )
    bookings = make_dated_bookings(
        spark, ("12/31/24", "1"), ("1/1/25", "10"), ("1/2/25", "100")
    )
    result = booking_reports.bookings_by_period(bookings, periods)
    assert_same_rows(result.select("period_id", "bookings"), [(0, 11), (1, 110)])


def test_revenue_schedule_spans_365_days_in_leap_year(spark):
    schedule = booking_reports.revenue_schedule(
        make_dated_bookings(spark, ("1/31/24", "365"))
    )
    revenue = dict(collect_tuples(schedule, "month_start", "revenue"))
    assert len(revenue) == 13
    assert sum(revenue.values()) == 365
    assert [
        revenue[date(*month, 1)] for month in [(2024, 1), (2024, 2), (2025, 1)]
    ] == [1, 29, 29]


def test_churn_does_not_reset_target_attainment_date(spark):
    bookings = make_dated_bookings(
        spark, ("1/2/25", "60"), ("1/3/25", "40"), ("1/4/25", "-30"), ("1/8/25", "500")
    )
    targets = cleaned(spark, TARGETS, "net_new_acv_target", ("100",))
    args = (bookings, targets, Period(date(2025, 1, 1), date(2025, 1, 10)))
    (row,) = collect_tuples(pace.required_run_rate(*args, today=date(2025, 1, 8)))
    assert row[3:] == (100, 70, 30, 10, date(2025, 1, 3))
    with pytest.raises(ValueError, match="no days are left"):
        pace.required_run_rate(*args, today=date(2025, 1, 11))


def test_pacing_aligns_leap_day_by_day_of_period(spark):
    bookings = make_dated_bookings(
        spark, ("2/29/24", "30"), ("3/1/23", "20"), ("3/2/23", "99")
    )
    result = pace.pacing_vs_last_year(
        bookings, Period(date(2024, 2, 28), date(2024, 2, 29))
    )
    assert_same_rows(
        result.drop("region", "product"), [(1, 0, 0, None), (2, 30, 20, D("1.5"))]
    )


def test_z_score_is_null_for_zero_variance_baseline(spark):
    bookings = make_dated_bookings(
        spark, *[(f"1/{n}/25", "0.1") for n in (1, 2, 3)], ("1/4/25", "3.1")
    )
    period = Period(date(2025, 1, 4), date(2025, 1, 5))
    result = pace.daily_booking_anomalies(
        bookings, period, baseline_days=3, threshold=0.5
    )
    assert_same_rows(
        result.select("calendar_day", "baseline_mean", "z_score", "is_anomaly"),
        [(period.start, 0.1, None, False), (period.end, 1.1, -1.1 / 3**0.5, True)],
    )


def test_top_deals_break_ties_by_row_index_and_report_share_of_market_total(spark):
    deals = cleaned(
        spark, OPEN_DEALS, "net_new_acv_usd", ("20",), ("60",), ("20",), ("-5",)
    )
    result = open_deals.top_open_deals(deals, count=2)
    assert_same_rows(
        result.select("deal_rank", "row_index", "share"), [(1, 1, 0.6), (2, 0, 0.2)]
    )


def test_cohort_starts_at_first_purchase(spark):
    rows = [
        (1, "12/1/23", "-7"),
        (1, "1/5/24", "60"),
        (2, "3/5/24", "40"),
        (1, "7/1/24", "-25"),
    ]
    bookings = cleaned(spark, BOOKINGS, "account_id close_date net_new_acv_usd", *rows)
    assert_same_rows(
        customers.cohort_retention(bookings).drop("cohort_start"),
        [(0, 2, 0, 100, 100, 1), (2, 2, 1, -25, 75, D("0.75"))],
    )


def test_waterfall_classifies_each_movement(spark):
    before = [(opp_id, week(0), "Commit", "100", "5/1/25") for opp_id in range(6)]
    after = [
        (0, week(1), "Won", "100", "5/1/25"),
        (1, week(1), "Lost", "100", "5/1/25"),
        (2, week(1), None, "100", "7/1/25"),
        (3, week(1), "Commit", "999", "5/1/25"),
        (3, week(1), "Commit", "130", "5/1/25"),
        (4, week(1), "Qualify", "100", "6/1/25"),
        (6, week(0), "Commit", "40", "TBD"),
        (6, week(1), "Commit", "40", "6/30/25"),
        (7, week(1), "Prospect", "5", "6/30/25"),
    ]
    records = history(
        spark, "opp_id export_date stage net_new_acv_usd close_date", *before, *after
    )
    assert dict(
        collect_tuples(
            deal_history.open_deal_waterfall(records), "movement", "acv_change"
        )
    ) == {
        **dict.fromkeys(["won", "lost", "slipped", "dropped"], -100),
        **{"resized": 30, "pulled_in": 40, "added": 5},
    }


def test_booked_vs_expected_uses_latest_export_as_of_lead_time_cutoff(spark):
    records = history(
        spark, "opp_id export_date", (1, week(0)), (1, week(1)), (1, week(2))
    )
    booking_rows = [
        (1, str(day)) for day in (week(0), date(2025, 3, 16), week(2), week(9))
    ]
    bookings = cleaned(spark, BOOKINGS, "opp_id close_date", *booking_rows)
    result = deal_history.booked_vs_expected(bookings, records, lead_days=7)
    assert dict(collect_tuples(result, "row_index", "export_date")) == {
        1: week(0),
        2: week(1),
        3: week(2),
    }


def test_reformatted_values_are_duplicates_and_changed_values_are_amendments(spark):
    april = datetime(2025, 4, 1)
    may = datetime(2025, 5, 1)
    bookings = raw(
        spark,
        BOOKINGS,
        "opp_id net_new_acv_usd close_date received_at",
        (1, "$1,200", "4/1/25", april),
        (1, "1200", "2025-04-01", april),
        (2, "70", "4/1/25", may),
        (2, "50", "4/1/25", april),
        *[(None, "5", "4/1/25", april)] * 2,
    )
    result = duplicates.duplicate_bookings(bookings)
    assert_same_rows(result, [(1, 2, 1, 1, 1200), (2, 2, 2, 2, 50)])


def test_detail_row_with_null_dimension_counts_only_in_rollups_over_that_dimension(
    spark,
):
    targets = raw(
        spark,
        TARGETS,
        "region product net_new_acv_target",
        ("AMER", "Keel", "10"),
        (None, "Keel", "1"),
        ("Global", "Keel", "11"),
        ("AMER", "TOTAL", "12"),
        (None, "Total", "1"),
    )
    result = reconciliation.target_subtotal_check(cast_columns(targets, TARGETS))
    actual = result.select("row_index", "computed", "adds_up")
    assert_same_rows(actual, [(2, 11, True), (3, 10, False), (4, 0, False)])
