"""Bookings by cell, period and month."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    getbit,
    greatest,
    lag,
    last_day,
    least,
    lit,
    lower,
    posexplode,
    row_number,
    sequence,
    trunc,
    when,
)

from dealtally.functions.money import ratio, share, total, total_or_zero
from dealtally.model import CELL_KEYS, REPORTING_QUARTER, TOTAL, Period
from dealtally.operators.cells import (
    conform_dimensions,
    filter_deals_in_period,
    aggregate_with_global_rollup,
)
from dealtally.operators.pacing import (
    DAY_COLUMN,
    cumulative_window,
    last_booking_date,
    join_periods,
    sum_by_day,
)

_CONTRACT_DAYS = 365
# Grouping ID bit for each cube dimension, set when that dimension is rolled up.
_CUBE_DIMENSION_BITS = {"region": 8, "product": 4, "channel_type": 2, "outcome": 1}
# Every grouping set of those dimensions is a prefix of one of these sort orders.
_CUBE_SORT_ORDERS = (
    ("region", "product", "channel_type", "outcome"),
    ("product", "channel_type", "outcome"),
    ("channel_type", "outcome", "region"),
    ("outcome", "region", "product"),
    ("region", "channel_type"),
    ("product", "outcome"),
)


def bookings_by_cell(
    bookings: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Return net bookings and the last net-positive day per active cell and its global rollup."""
    daily_totals = aggregate_with_global_rollup(
        filter_deals_in_period(bookings, period).withColumnRenamed(
            "close_date", DAY_COLUMN
        ),
        count("*").alias("booking_rows"),
        total("amount").alias("daily_acv"),
        by=[DAY_COLUMN],
    )
    return daily_totals.groupBy(*CELL_KEYS, "is_rollup").agg(
        F.sum("booking_rows").alias("booking_rows"),
        total("daily_acv").alias("bookings"),
        last_booking_date().alias("last_booking_date"),
    )


def bookings_by_period(bookings: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate net bookings by cell and calendar period. Periods may overlap."""
    daily_totals = join_periods(
        sum_by_day(conform_dimensions(bookings), CELL_KEYS), periods
    )
    return daily_totals.groupBy("period_id", "period_name", *CELL_KEYS).agg(
        F.sum("booking_rows").alias("booking_rows"),
        total("daily_acv").alias("bookings"),
    )


def bookings_cube(bookings: DataFrame, rows_per_task: int = 200_000) -> DataFrame:
    """Compute quarterly bookings and distinct accounts for all 16 grouping sets of the cube.

    A plain cube with a distinct count would shuffle every account 16 times. Instead, one row per
    account and group is flagged in each grouping set, which turns the distinct count into a sum.
    Only the small pre-aggregated table is exploded.

    Flagging sorts each partition six times, which takes far more memory than its shuffle size
    suggests. The bookings are therefore counted first to size partitions at about ``rows_per_task``.
    """
    default_parallelism = bookings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(bookings.count() / rows_per_task)
    )
    account_totals = (
        conform_dimensions(bookings)
        .groupBy(
            trunc("close_date", "quarter").alias("quarter_start"),
            "account_id",
            *_CUBE_DIMENSION_BITS,
        )
        .agg(count("*").alias("booking_rows"), total("amount").alias("net_acv"))
        .where(col("quarter_start").isNotNull())
        .repartition(num_partitions, "quarter_start", "account_id")
    )
    first_row_flags = [
        col("account_id").isNotNull() & (getbit("marks", lit(grouping_id)) == 1)
        for grouping_id in range(2 ** len(_CUBE_DIMENSION_BITS))
    ]
    sum_exprs = [
        F.sum("booking_rows").alias("booking_rows"),
        total("net_acv").alias("net_acv"),
    ]
    leaf_totals = (
        _flag_first_account_rows(account_totals)
        .groupBy("quarter_start", *_CUBE_DIMENSION_BITS)
        .agg(*sum_exprs, array(*map(count_if, first_row_flags)).alias("marked"))
    )
    masked_dimensions = [
        when(col("rolled_up").bitwiseAND(bit) == 0, col(dimension)).alias(dimension)
        for dimension, bit in _CUBE_DIMENSION_BITS.items()
    ]
    return (
        leaf_totals.select("*", posexplode("marked").alias("rolled_up", "accounts"))
        .groupBy(
            "quarter_start",
            col("rolled_up").cast("long").alias("rolled_up"),
            *masked_dimensions,
        )
        .agg(*sum_exprs, F.sum("accounts").alias("accounts"))
    )


def _flag_first_account_rows(account_totals: DataFrame) -> DataFrame:
    """Add the ``marks`` bitmask: one bit per grouping set, set on an account's first row per group.

    The bits are set after each sort so that lagged string columns are not carried into the next.
    """
    flagged = account_totals.withColumn("marks", lit(0))
    seen_ids = set()
    for sort_order in _CUBE_SORT_ORDERS:
        account_window = Window.partitionBy("quarter_start", "account_id").orderBy(
            *sort_order
        )
        is_first = row_number().over(account_window) == 1
        grouping_id = sum(_CUBE_DIMENSION_BITS.values())
        flags_by_id = {grouping_id: is_first}
        for dimension in sort_order:
            is_first |= ~col(dimension).eqNullSafe(lag(dimension).over(account_window))
            grouping_id -= _CUBE_DIMENSION_BITS[dimension]
            flags_by_id[grouping_id] = is_first
        bits = [
            flags_by_id[gid].cast("int") * 2**gid
            for gid in flags_by_id
            if gid not in seen_ids
        ]
        flagged = flagged.withColumn("marks", sum(bits, col("marks")))
        seen_ids.update(flags_by_id)
    return flagged


def monthly_acv_bridge(bookings: DataFrame) -> DataFrame:
    """Break down each month's opening-to-closing ACV into new business, expansion and churn."""
    amount = col("amount")
    is_new = lower("opp_type").contains("net new").eqNullSafe(True)
    monthly_totals = (
        conform_dimensions(bookings)
        .groupBy("region", "product", trunc("close_date", "month").alias("month_start"))
        .agg(
            total(amount).alias("net_acv"),
            total_or_zero(amount, where=(amount > 0) & is_new).alias("new_acv"),
            total_or_zero(amount, where=(amount > 0) & ~is_new).alias("expansion_acv"),
            total_or_zero(amount, where=amount < 0).alias("churn_acv"),
        )
        .dropna(subset=["month_start", "net_acv"])
    )
    closing_acv = F.sum("net_acv").over(
        cumulative_window(["region", "product"], "month_start")
    )
    return monthly_totals.withColumn("closing_acv", closing_acv.cast(TOTAL)).select(
        "region",
        "product",
        "month_start",
        (col("closing_acv") - col("net_acv")).cast(TOTAL).alias("opening_acv"),
        "new_acv",
        "expansion_acv",
        "churn_acv",
        "closing_acv",
    )


def revenue_schedule(bookings: DataFrame) -> DataFrame:
    """Compute monthly revenue, recognizing each booking straight-line over 365 days from its start.

    Bookings are pre-aggregated by start date before being exploded into months.
    """
    totals_by_start_date = (
        conform_dimensions(bookings)
        .groupBy(
            "region", "product", coalesce("start_date", "close_date").alias("first_day")
        )
        .agg(count("amount").alias("booking_rows"), total("amount").alias("amount"))
        .dropna(subset=["first_day", "amount"])
        .withColumn("last_day", date_add("first_day", _CONTRACT_DAYS - 1))
    )
    contract_months = (
        totals_by_start_date.withColumn("month", explode(sequence(lit(0), lit(12))))
        .withColumn("month_start", add_months(trunc("first_day", "month"), "month"))
        .where(col("month_start") <= col("last_day"))
    )
    overlap_start = greatest("first_day", "month_start")
    overlap_days = (
        datediff(least("last_day", last_day("month_start")), overlap_start) + 1
    )
    return contract_months.groupBy("month_start", "region", "product").agg(
        F.sum("booking_rows").alias("booking_rows"),
        ratio(F.sum(col("amount") * overlap_days), _CONTRACT_DAYS, 2).alias("revenue"),
    )


def sales_cycle_lengths(bookings: DataFrame) -> DataFrame:
    """Summarize days from creation to qualification and to close for won, non-renewal deals.

    Exact percentiles come from a histogram of whole days, which avoids sorting each group's deals.
    """
    group_keys = ["quarter_start", "region", "product"]
    created_date = col("created_date")
    close_date = col("close_date")
    is_qualified = col("qualified_date").between(created_date, close_date)
    days_to_qualify = when(is_qualified, datediff("qualified_date", created_date))
    histogram = (
        conform_dimensions(bookings)
        .where(
            col("renews_opp_id").isNull()
            & (col("amount") > 0)
            & (created_date <= close_date)
        )
        .withColumn("quarter_start", trunc(close_date, "quarter"))
        .groupBy(
            *group_keys, datediff(close_date, created_date).cast("long").alias("days")
        )
        .agg(
            count("*").alias("n"),
            count(days_to_qualify).alias("qualified"),
            F.sum(days_to_qualify).alias("days_to_qualify"),
        )
        .withColumn("n_through", F.sum("n").over(cumulative_window(group_keys, "days")))
        .withColumn("n_all", F.sum("n").over(Window.partitionBy(*group_keys)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("n_through") * 100 >= col("n_all") * percent, col("days"))
        )

    return histogram.groupBy(*group_keys).agg(
        F.sum("n").alias("deals"),
        share(F.sum(col("days") * col("n")), F.sum("n")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        share(F.sum("days_to_qualify"), F.sum("qualified")).alias(
            "mean_days_to_qualify"
        ),
    )


def late_booking_restatement(bookings: DataFrame) -> DataFrame:
    """Return monthly bookings per region as of month end and restated with late-arriving rows."""
    received_date = col("received_at").cast("date")
    is_late = received_date > last_day("close_date")
    return (
        conform_dimensions(bookings)
        .where(col("close_date").isNotNull())
        .groupBy(trunc("close_date", "month").alias("month_start"), "region")
        .agg(
            total_or_zero("amount", where=~is_late).alias("reported_acv"),
            total_or_zero("amount", where=is_late).alias("late_acv"),
            total_or_zero("amount").alias("restated_acv"),
            count_if(is_late).alias("late_rows"),
            F.max(when(is_late, datediff(received_date, "close_date")))
            .cast("long")
            .alias("max_days_late"),
        )
    )
