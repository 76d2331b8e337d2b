from decimal import Decimal

import pytest

from dealtally.operators.cleaning import (
    clean_bookings,
    clean_forecast,
    clean_open_deals,
)
from dealtally.operators.quality import build_issue_log
from dealtally.sources.layouts import BOOKINGS, FORECAST, OPEN_DEALS, TARGETS, FeedError
from tests.support import assert_same_rows, cleaned, raw, collect_tuples

REGION_REPAIRED_MESSAGE = (
    "Reporting Region was missing or invalid and was set to CRM Region"
)
NAME_PREFIXED_MESSAGE = "Opp name prefixed with 'CHURN' to reflect negative ACV"
RECLASSIFIED_MESSAGE = (
    "Deal type changed from 'Net New' to 'Renewal' due to churn status"
)
UNMARKED_CHURN_MESSAGE = "ACV is negative, but opportunity is not marked as churn"


def build_dq_flag(*messages):
    return "".join(f"{message}; " for message in messages)


@pytest.fixture
def churn(spark):
    return raw(
        spark,
        BOOKINGS,
        "net_new_acv_usd opp_name opp_type",
        ("-5", "Acme", "Net New"),
        ("-5", "CHURN x", "Churn"),
        ("-5", "churn x", "Partial churn"),
        ("-5", None, None),
        ("$-", "Acme", "Upsell"),
    )


def test_negative_bookings_are_reclassified_as_renewals_and_flagged(churn):
    assert collect_tuples(
        clean_bookings(churn), "opp_name", "opp_type", "outcome", "dq_flag"
    ) == [
        (
            "CHURN - Acme",
            "Renewal",
            "Churn",
            build_dq_flag(
                NAME_PREFIXED_MESSAGE, RECLASSIFIED_MESSAGE, UNMARKED_CHURN_MESSAGE
            ),
        ),
        (
            "CHURN x",
            "Renewal",
            "Churn",
            build_dq_flag(RECLASSIFIED_MESSAGE, UNMARKED_CHURN_MESSAGE),
        ),
        (
            "CHURN - churn x",
            "Renewal",
            "Churn",
            build_dq_flag(
                NAME_PREFIXED_MESSAGE, RECLASSIFIED_MESSAGE, UNMARKED_CHURN_MESSAGE
            ),
        ),
        (
            None,
            "Renewal",
            "Churn",
            build_dq_flag(
                NAME_PREFIXED_MESSAGE, RECLASSIFIED_MESSAGE, UNMARKED_CHURN_MESSAGE
            ),
        ),
        ("Acme", "Upsell", "Upsell", ""),
    ]


def test_net_new_only_does_not_reclassify_other_opp_types(churn):
    assert collect_tuples(
        clean_bookings(churn, net_new_only=True), "opp_type", "dq_flag", "dq_check"
    ) == [
        (
            "Renewal",
            build_dq_flag(
                NAME_PREFIXED_MESSAGE, RECLASSIFIED_MESSAGE, UNMARKED_CHURN_MESSAGE
            ),
            "Failed",
        ),
        ("Churn", "", "Pass"),
        ("Partial churn", build_dq_flag(NAME_PREFIXED_MESSAGE), "Failed"),
        (None, build_dq_flag(NAME_PREFIXED_MESSAGE, UNMARKED_CHURN_MESSAGE), "Failed"),
        ("Upsell", "", "Pass"),
    ]


def test_invalid_region_falls_back_to_unvalidated_crm_region(spark):
    regions = [("amer", "LATAM"), (None, "EMEA"), ("NA", None), ("GLOBAL", "EMEA")]
    bookings = cleaned(spark, BOOKINGS, "reporting_region crm_region", *regions)
    assert collect_tuples(bookings, "reporting_region", "dq_flag") == [
        ("LATAM", build_dq_flag(REGION_REPAIRED_MESSAGE)),
        ("EMEA", build_dq_flag(REGION_REPAIRED_MESSAGE)),
        (None, build_dq_flag(REGION_REPAIRED_MESSAGE)),
        ("GLOBAL", ""),
    ]


def test_drops_subtotal_rows_and_preserves_row_index(spark):
    labels = [("TOTAL",), ("Keel",), (None,), ("Total ",), ("total",)]
    assert collect_tuples(
        cleaned(spark, FORECAST, "product", *labels), "row_index"
    ) == [(1,), (2,), (3,)]
    assert collect_tuples(cleaned(spark, TARGETS, "type", *labels), "row_index") == [
        (1,),
        (2,),
        (3,),
    ]
    assert cleaned(spark, TARGETS, "product", *labels).count() == 5


def test_forecast_without_crm_region_is_not_repaired(spark):
    forecast = clean_forecast(
        raw(spark, FORECAST, "region", ("amer",)).drop("crm_region")
    )
    assert collect_tuples(forecast, "region", "dq_flag", "dq_check") == [
        ("amer", "", "Pass")
    ]


def test_open_deals_require_only_close_date_and_positive_amount(spark):
    deals = raw(
        spark, OPEN_DEALS, "net_new_acv_usd", ("0.01",), ("0",), ("-1",), ("?",)
    )
    result = clean_open_deals(deals.drop(*OPEN_DEALS.days[1:]))
    assert collect_tuples(result, "net_new_acv_usd", "dq_check") == [
        (Decimal("0.01"), "Pass"),
        (0, "Failed"),
        (-1, "Failed"),
        (None, "Failed"),
    ]
    with pytest.raises(FeedError, match="close_date"):
        clean_open_deals(deals.drop("close_date"))


def test_issue_log_shows_values_after_repair(spark):
    feeds = {
        "bookings": cleaned(
            spark, BOOKINGS, "net_new_acv_usd reporting_region", ("-$5", "?")
        ),
        "targets": cleaned(
            spark, TARGETS, "type net_new_acv_target", ("Total", "0"), (None, "$-")
        ),
    }
    assert_same_rows(
        build_issue_log(feeds),
        [
            ("bookings", 0, "reporting_region", REGION_REPAIRED_MESSAGE, "AMER"),
            ("bookings", 0, "opp_name", NAME_PREFIXED_MESSAGE, "CHURN - Deal"),
            ("bookings", 0, "deal_type", RECLASSIFIED_MESSAGE, "Direct"),
            ("bookings", 0, "net_new_acv_usd", UNMARKED_CHURN_MESSAGE, "-5.00"),
            (
                "targets",
                1,
                "net_new_acv_target",
                "Target ACV is missing or not positive",
                None,
            ),
        ],
    )
