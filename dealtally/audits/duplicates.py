"""Audits for amounts that are double-counted in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from dealtally.functions.money import coalesce_zero, total_or_zero
from dealtally.model import REPORTING_QUARTER, SALES_REGIONS, TOTAL, Period
from dealtally.operators.cells import (
    conform_dimensions,
    filter_deals_in_period,
    get_manager_forecasts,
    filter_positive_deals,
)
from dealtally.operators.cleaning import cast_columns
from dealtally.operators.history import BOOKING_ORDER, get_latest_bookings
from dealtally.operators.measures import get_manager_channels, pivot_amounts
from dealtally.operators.skew import lookup_join
from dealtally.runtime import snapshot
from dealtally.sources.layouts import BOOKINGS


def duplicate_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Find deals with multiple rows in the raw feed, compared after casting but before repairs.

    ``versions`` is 1 for exact duplicates and higher for amendments. ``surplus_acv`` is the total
    ACV of all rows except the latest.
    """
    # Find the few duplicate ids first to avoid casting and shuffling the other rows.
    duplicate_ids = snapshot(
        raw_bookings.groupBy("opp_id").count().where("count > 1").drop("count")
    )
    raw_duplicates = lookup_join(
        raw_bookings, duplicate_ids, ["opp_id"], "left_semi", salt="row_index"
    )
    typed_duplicates = cast_columns(raw_duplicates, BOOKINGS)

    amount = col("net_new_acv_usd")
    content_cols = [
        name for name in typed_duplicates.columns if name not in BOOKING_ORDER
    ]
    versions = typed_duplicates.groupBy(*content_cols).agg(
        count("*").alias("_rows"),
        total_or_zero(amount).alias("_acv"),
        F.max(struct(*BOOKING_ORDER)).alias("_newest"),
    )
    surplus_acv = F.sum("_acv") - coalesce_zero(max_by(amount, "_newest"))
    return versions.groupBy("opp_id").agg(
        F.sum("_rows").alias("row_count"),
        count("*").alias("versions"),
        F.max("_newest")["row_index"].alias("kept_row_index"),
        surplus_acv.cast(TOTAL).alias("surplus_acv"),
    )


def open_deals_already_booked(open_deals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return open deals that are already booked, each joined to its latest booking."""
    latest_bookings = get_latest_bookings(
        bookings, "net_new_acv_usd", "close_date"
    ).select(
        "opp_id",
        col("row_index").alias("booked_row_index"),
        col("net_new_acv_usd").alias("booked_acv"),
        col("close_date").alias("booked_close_date"),
    )
    deals = conform_dimensions(open_deals).select(
        "row_index", "opp_id", "manager", col("amount").alias("open_acv")
    )
    matched = lookup_join(deals, latest_bookings, ["opp_id"], salt="row_index")
    return matched.select(*deals.columns, *latest_bookings.columns[1:])


def channel_fanout_audit(
    bookings: DataFrame,
    open_deals: DataFrame,
    forecast: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Return managers with multiple channels and the amounts overcounted by the channel fan-out."""
    channels = get_manager_channels(bookings).where(col("manager").isNotNull())
    channel_counts = channels.groupBy("manager").agg(count("*").alias("channel_count"))
    manager_totals = pivot_amounts(
        ["manager"],
        open_acv=filter_positive_deals(filter_deals_in_period(open_deals, period)),
        forecast=get_manager_forecasts(forecast, SALES_REGIONS),
    )
    extra_copies = col("channel_count") - 1
    return (
        channel_counts.where(extra_copies > 0)
        .join(manager_totals, "manager", "left")
        .select(
            "manager",
            "channel_count",
            coalesce_zero("open_acv").alias("open_acv"),
            coalesce_zero("forecast").alias("forecast"),
            coalesce_zero(col("open_acv") * extra_copies).alias("extra_open_acv"),
            coalesce_zero(col("forecast") * extra_copies).alias("extra_forecast"),
        )
    )
