"""Drill-down reports on the open deals in the coverage report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lit,
    when,
)

from dealtally.functions.money import share, total, total_or_zero
from dealtally.model import (
    CELL_KEYS,
    REPORTING_DAY,
    REPORTING_QUARTER,
    UNKNOWN_CHANNEL,
    Period,
)
from dealtally.operators.cells import filter_deals_in_period, filter_positive_deals
from dealtally.operators.measures import (
    sum_and_attribute_channels,
    get_manager_channels,
)
from dealtally.operators.rows import null_safe_join, get_top_n_rows
from dealtally.operators.skew import lookup_join
from dealtally.runtime import snapshot


def attribute_open_deals(
    open_deals: DataFrame, bookings: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Fan out each deal counted in coverage to one row per manager channel (``copies`` rows)."""
    channel_count = F.count("*").over(Window.partitionBy("manager"))
    channels = snapshot(
        get_manager_channels(bookings).withColumn("copies", channel_count)
    )
    deals = filter_positive_deals(filter_deals_in_period(open_deals, period)).drop(
        "channel_type"
    )
    return lookup_join(deals, channels, ["manager"], "left", salt="row_index").select(
        "row_index",
        "region",
        "product",
        "manager",
        coalesce("channel_type", lit(UNKNOWN_CHANNEL)).alias("channel_type"),
        col("amount").alias("open_acv"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def open_acv_by_channel_share(
    open_deals: DataFrame, bookings: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Sum open ACV per cell, allocated to channels by each manager's historical booking mix."""
    channel_totals = (
        filter_positive_deals(bookings)
        .dropna(subset=["manager", "channel_type"])
        .groupBy("manager", "channel_type")
        .agg(total("amount").alias("booked"))
    )
    channel_share = share("booked", F.sum("booked").over(Window.partitionBy("manager")))
    deals = filter_positive_deals(filter_deals_in_period(open_deals, period))
    attributed = sum_and_attribute_channels(
        deals, channel_totals.withColumn("mix", channel_share), UNKNOWN_CHANNEL
    )
    allocated_acv = col("amount") * coalesce("mix", lit(1.0))
    return attributed.groupBy(*CELL_KEYS).agg(F.sum(allocated_acv).alias("open_acv"))


def top_open_deals(
    open_deals: DataFrame, period: Period = REPORTING_QUARTER, count: int = 10
) -> DataFrame:
    """Return the largest deals per region and product, with their share of the group's open ACV."""
    market_keys = ["region", "product"]
    deals = filter_positive_deals(filter_deals_in_period(open_deals, period))
    top_deals = get_top_n_rows(
        deals, market_keys, [desc("amount"), asc("row_index")], count, "deal_rank"
    )
    market_totals = deals.groupBy(*market_keys).agg(total("amount").alias("market_acv"))
    return null_safe_join(top_deals, market_totals, market_keys).select(
        *market_keys,
        "deal_rank",
        "row_index",
        "opp_name",
        "manager",
        col("amount").alias("open_acv"),
        share("amount", "market_acv").alias("share"),
    )


def open_deal_aging(open_deals: DataFrame, today: date = REPORTING_DAY) -> DataFrame:
    """Bucket each manager's positive open deals by age and count those past their close date."""
    age = col("age")
    age_band = (
        when(age > 90, "91+")
        .when(age > 60, "61-90")
        .when(age > 30, "31-60")
        .when(age >= 0, "0-30")
        .otherwise("unknown")
    )
    is_overdue = col("close_date") < today
    return (
        filter_positive_deals(open_deals)
        .withColumn("age", datediff(lit(today), "created_date"))
        .groupBy("manager", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("deals"),
            total("amount").alias("open_acv"),
            count_if(is_overdue).alias("overdue_deals"),
            total_or_zero("amount", where=is_overdue).alias("overdue_acv"),
        )
    )
