"""Per-cell aggregations of the four feeds, and channel attribution by manager."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from dealtally.functions.fields import is_label
from dealtally.functions.money import total, total_or_zero
from dealtally.model import (
    CELL_KEYS,
    DIRECT,
    GLOBAL,
    SALES_REGIONS,
    UNKNOWN_CHANNEL,
    Period,
)
from dealtally.operators.cells import (
    conform_dimensions,
    filter_deals_in_period,
    get_manager_forecasts,
    filter_positive_deals,
    conform_targets,
    aggregate_with_global_rollup,
)
from dealtally.operators.rows import union_by_name


def get_manager_channels(bookings: DataFrame) -> DataFrame:
    """Count all-time booking rows per manager and channel, including the null channel."""
    grouped = conform_dimensions(bookings).groupBy("manager", "channel_type")
    return grouped.agg(count("*").alias("booking_rows"))


def attribute_channel(
    df: DataFrame, channels: DataFrame, default_channel: str
) -> DataFrame:
    """Replicate each row in full per channel of its manager, falling back to ``default_channel``.

    The lookup grows with the number of managers, so Spark decides whether to broadcast it.
    """
    joined = df.join(channels.drop("booking_rows"), "manager", "left")
    return joined.withColumn(
        "channel_type", coalesce("channel_type", lit(default_channel))
    )


def net_bookings_by_cell(bookings: DataFrame, period: Period) -> DataFrame:
    """Sum the period's bookings net of churn per cell, with a global rollup."""
    return _sum_with_global_rollup(filter_deals_in_period(bookings, period), "bookings")


def open_acv_by_cell(
    open_deals: DataFrame, channels: DataFrame, period: Period
) -> DataFrame:
    """Sum the positive open deals closing in the period per cell, with a global rollup."""
    deals = filter_positive_deals(filter_deals_in_period(open_deals, period))
    return _sum_with_global_rollup(
        sum_and_attribute_channels(deals, channels, UNKNOWN_CHANNEL), "open_acv"
    )


def forecast_by_cell(forecast: DataFrame, channels: DataFrame) -> DataFrame:
    """Sum the manager forecasts in the sales regions per cell, with a global rollup."""
    manager_forecasts = get_manager_forecasts(forecast, SALES_REGIONS)
    return _sum_with_global_rollup(
        sum_and_attribute_channels(manager_forecasts, channels, DIRECT), "forecast"
    )


def targets_computed_global(targets: DataFrame) -> DataFrame:
    """Sum targets per cell, computing GLOBAL as a rollup of the other regions."""
    is_regional = (col("region") != GLOBAL) & ~is_label("product", "total")
    return _sum_with_global_rollup(
        conform_targets(targets).where(is_regional), "target"
    )


def targets_supplied_global(targets: DataFrame) -> DataFrame:
    """Sum targets per cell, using the GLOBAL values supplied in the source sheets."""
    product_targets = conform_targets(targets).where(
        col("region").isNotNull() & (col("product") != "Total")
    )
    return product_targets.groupBy(*CELL_KEYS).agg(total("amount").alias("target"))


def sum_and_attribute_channels(
    df: DataFrame, channels: DataFrame, default_channel: str
) -> DataFrame:
    """Sum amounts per manager, region and product, then attribute the sums to channels.

    Pre-aggregating avoids join skew: a manager with a third of all deals is reduced to a few rows.
    """
    sums = df.groupBy("manager", "region", "product").agg(
        total("amount").alias("amount")
    )
    return attribute_channel(sums, channels, default_channel)


def pivot_amounts(keys: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Sum each input's ``amount`` by ``keys`` into a column named after its keyword argument.

    Missing amounts default to 0. This is a full outer join implemented as a single aggregation.
    """
    combined = union_by_name(
        df.select(*keys, col("amount").alias(name)) for name, df in named_dfs.items()
    )
    return combined.groupBy(*keys).agg(
        *(total_or_zero(name).alias(name) for name in named_dfs)
    )


def _sum_with_global_rollup(df: DataFrame, output_col: str) -> DataFrame:
    return aggregate_with_global_rollup(df, total("amount").alias(output_col)).drop(
        "is_rollup"
    )
