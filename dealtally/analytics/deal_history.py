"""Historical reports on the weekly open-deal exports.

Records are first deduplicated by deal and export, so a window partitioned by deal contains at most
one row per export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    trunc,
    when,
)

from dealtally.functions.money import coalesce_zero, ratio, total
from dealtally.model import LOST, REPORTING_QUARTER, SALES_REGIONS, TOTAL, WON, Period
from dealtally.operators.cells import (
    closes_in,
    conform_dimensions,
    filter_deals_in_period,
    conform_targets,
)
from dealtally.operators.history import deal_export_window, is_closed, weekly_records
from dealtally.operators.pacing import cumulative_window
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join


def open_deal_waterfall(
    history: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Break down changes in the period's open ACV between consecutive exports by movement type."""
    records = weekly_records(
        conform_dimensions(history),
        (col("stage") == WON).alias("won"),
        (col("stage") == LOST).alias("lost"),
        closes_in(period).eqNullSafe(True).alias("due"),
        coalesce(_open_amount(period), lit(0)).alias("value"),
    )
    # Safe to collect: at most one value per calendar day, regardless of the size of the history.
    (export_dates,) = history.agg(sort_array(collect_set("export_date"))).first()
    date_array = lit(export_dates).cast("array<date>")

    deal_window = deal_export_window()
    week = col("week")
    transitions = records.withColumn(
        "week", array_position(date_array, col("export_date"))
    ).withColumns(
        {
            "was_listed": lag(week).over(deal_window).eqNullSafe(week - 1),
            "stays_listed": lead(week).over(deal_window).eqNullSafe(week + 1),
            "was_due": lag("due").over(deal_window),
            "old_value": lag("value").over(deal_window),
        }
    )
    movement = (
        when(col("won"), "won")
        .when(col("lost"), "lost")
        .when(~col("was_listed"), "added")
        .when(~col("due"), "slipped")
        .when(~col("was_due"), "pulled_in")
        .otherwise("resized")
    )
    old_value = when(col("was_listed"), col("old_value")).otherwise(0)
    change_event = struct(
        when(week > 1, col("export_date")).alias("export_date"),
        movement.alias("movement"),
        (col("value") - old_value).alias("change"),
    )
    drop_event = struct(
        when(~col("stays_listed"), get(date_array, week.cast("int"))).alias(
            "export_date"
        ),
        lit("dropped").alias("movement"),
        (-col("value")).alias("change"),
    )
    return (
        transitions.select(inline(array(change_event, drop_event)))
        .where(col("export_date").isNotNull() & (col("change") != 0))
        .groupBy("export_date", "movement")
        .agg(count("*").alias("deals"), total("change").alias("acv_change"))
    )


def weekly_coverage_trend(
    history: DataFrame,
    bookings: DataFrame,
    targets: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Compute point-in-time coverage per region and product as of each export date."""
    market_keys = ["region", "product"]
    deals = weekly_records(
        conform_dimensions(history),
        *market_keys,
        _open_amount(period).alias("open_acv"),
    )
    # A booking becomes visible the day after it is received. After the union with the exports, a
    # running sum gives the bookings as of each export date.
    booking_events = filter_deals_in_period(bookings, period).select(
        *market_keys,
        date_add(col("received_at").cast("date"), 1).alias("export_date"),
        "amount",
    )
    timeline = (
        union_by_name([deals, booking_events])
        .where(col("region").isin(*SALES_REGIONS) & col("product").isNotNull())
        .groupBy("export_date", *market_keys)
        .agg(total("open_acv").alias("open_acv"), total("amount").alias("arrived"))
        .withColumn(
            "bookings",
            coalesce_zero(
                F.sum("arrived").over(cumulative_window(market_keys, "export_date"))
            ),
        )
    )
    market_targets = (
        conform_targets(targets)
        .groupBy(*market_keys)
        .agg(total("amount").alias("target"))
    )
    return (
        timeline.where(col("open_acv").isNotNull())
        .join(market_targets, market_keys, "left")
        .select("export_date", *market_keys, "open_acv", "bookings", "target")
        .withColumn(
            "coverage_ratio", ratio("open_acv", col("target") - col("bookings"), 2)
        )
    )


def close_date_slips(history: DataFrame) -> DataFrame:
    """Measure how often and how far each deal's expected close date slipped while it was open."""
    expected_close = col("expected")
    previous_close = col("earlier")
    records = weekly_records(
        history, when(~is_closed(), col("close_date")).alias("expected")
    )
    is_quarter_slip = trunc(expected_close, "quarter") > trunc(
        previous_close, "quarter"
    )
    return (
        records.where(expected_close.isNotNull())
        .withColumn("earlier", lag(expected_close).over(deal_export_window()))
        .groupBy("opp_id")
        .agg(
            count("*").alias("exports"),
            min_by(expected_close, "export_date").alias("first_close_date"),
            max_by(expected_close, "export_date").alias("last_close_date"),
            count_if(expected_close > previous_close).alias("slips"),
            F.sum(greatest(datediff(expected_close, previous_close), lit(0))).alias(
                "days_slipped"
            ),
            count_if(is_quarter_slip).alias("quarter_slips"),
        )
    )


def stage_velocity(history: DataFrame) -> DataFrame:
    """Compute time-in-stage percentiles and stalled stay counts per product and open stage.

    A stay is a run of exports that show a deal in one stage. An ongoing stay is stalled once it
    exceeds the 90th percentile duration of completed stays. Percentiles are exact: they come from
    a histogram of durations, whose size is bounded by the number of days in the history.
    """
    deal_window = deal_export_window()
    group_keys = ["product", "stage"]
    full_deal_window = deal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    records = weekly_records(history, "stage", col("product_flag").alias("product"))
    days_in_stage = datediff(coalesce("left_on", "last_seen"), "export_date").cast(
        "long"
    )
    histogram = (
        records.where(col("stage").isNotNull())
        .withColumn("enters", ~lag("stage").over(deal_window).eqNullSafe(col("stage")))
        .withColumn("last_seen", F.max("export_date").over(full_deal_window))
        .where("enters")
        .withColumn("left_on", lead("export_date").over(deal_window))
        .where(~is_closed())
        .groupBy(*group_keys, days_in_stage.alias("days"))
        .agg(
            count("left_on").alias("ended"),
            count_if(isnull("left_on")).alias("ongoing"),
        )
    )
    stage_window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumn(
        "all_ended", F.sum("ended").over(stage_window)
    ).withColumn("ended_by_now", F.sum("ended").over(stage_window.orderBy("days")))

    def percentile(percent: int) -> Column:
        is_reached = 100 * col("ended_by_now") >= percent * col("all_ended")
        return F.min(when(is_reached & (col("ended") > 0), col("days"))).over(
            stage_window
        )

    stalled_count = when(col("days") > col("p90"), col("ongoing")).otherwise(0)
    return (
        cumulative_counts.withColumns({"median": percentile(50), "p90": percentile(90)})
        .groupBy(*group_keys)
        .agg(
            F.sum("ended").alias("ended_stays"),
            F.sum("ongoing").alias("ongoing_stays"),
            F.min("median").alias("median_days"),
            F.min("p90").alias("p90_days"),
            F.sum(stalled_count).alias("stalled_stays"),
        )
    )


def booked_vs_expected(
    bookings: DataFrame, history: DataFrame, lead_days: int = 28
) -> DataFrame:
    """Join each booking to its export record as of ``lead_days`` before the close date."""
    records = weekly_records(
        history,
        "stage",
        col("net_new_acv_usd").alias("expected_acv"),
        col("close_date").alias("expected_close"),
    ).withColumn("replaced_on", lead("export_date").over(deal_export_window()))
    booked_deals = bookings.select(
        "row_index", "opp_id", col("net_new_acv_usd").alias("booked_acv"), "close_date"
    )
    as_of = date_sub("close_date", lead_days)
    replaced_on = col("replaced_on")
    return (
        lookup_join(booked_deals, records, ["opp_id"], salt="row_index")
        .where(
            (col("export_date") <= as_of)
            & (replaced_on.isNull() | (as_of < replaced_on))
        )
        .select(
            "row_index",
            "opp_id",
            "booked_acv",
            "export_date",
            "stage",
            "expected_acv",
            (col("booked_acv") - col("expected_acv")).cast(TOTAL).alias("acv_change"),
            datediff("close_date", "expected_close").cast("long").alias("days_late"),
        )
    )


def _open_amount(period: Period) -> Column:
    """Return a record's amount if it counts toward the period's open ACV, otherwise null."""
    amount = col("amount")
    return when((amount > 0) & closes_in(period) & ~is_closed(), amount)
