"""Clean raw feeds by casting columns, repairing values and adding data quality flags.

Cleaning only filters and projects, so it never shuffles and supports both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from dealtally.functions.fields import is_label, read_day, read_money, read_text
from dealtally.operators.quality import add_dq_check, get_feed_rules, flag_rows
from dealtally.sources.layouts import BOOKINGS, FORECAST, OPEN_DEALS, TARGETS, TableSpec


def clean_currency(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given string columns as monetary amounts."""
    return df.withColumns({name: read_money(name) for name in columns})


def clean_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given string columns as dates, skipping columns that do not exist."""
    return df.withColumns(
        {name: read_day(name) for name in columns if name in df.columns}
    )


def clean_text(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: read_text(name) for name in string_columns})


def cast_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check required columns and cast a raw table, without repairing values or dropping rows."""
    spec.require(raw_df.columns)
    return clean_text(clean_dates(clean_currency(raw_df, [spec.money]), spec.days))


def drop_subtotals(df: DataFrame, label_col: str) -> DataFrame:
    """Drop rows labelled ``total`` (case-insensitive). Rows with a null label are kept."""
    return df.where(~is_label(label_col, "total").eqNullSafe(True))


def derive_outcome(bookings: DataFrame) -> DataFrame:
    """Add ``outcome``: Churn for a negative amount, otherwise ``opp_type``."""
    is_churn = col("net_new_acv_usd") < 0
    return bookings.withColumn(
        "outcome", when(is_churn, "Churn").otherwise(col("opp_type"))
    )


def clean_bookings(raw_df: DataFrame, net_new_only: bool = False) -> DataFrame:
    """Clean closed deals, repairing and flagging invalid regions and unlabelled churn.

    Every negative booking is reclassified as a renewal. With ``net_new_only``, only those labelled
    as new business are reclassified.
    """
    flagged = flag_rows(
        cast_columns(raw_df, BOOKINGS), get_feed_rules(BOOKINGS.name, net_new_only)
    )
    return add_dq_check(derive_outcome(flagged))


def clean_open_deals(raw_df: DataFrame) -> DataFrame:
    """Clean open deals, flagging amounts that are not positive. Regions are not repaired."""
    return add_dq_check(
        flag_rows(cast_columns(raw_df, OPEN_DEALS), get_feed_rules(OPEN_DEALS.name))
    )


def forecast_with_subtotals(raw_df: DataFrame) -> DataFrame:
    """Clean forecast sheets, keeping subtotals. Regions are repaired if ``crm_region`` exists."""
    rules = get_feed_rules(FORECAST.name) if "crm_region" in raw_df.columns else []
    return add_dq_check(flag_rows(cast_columns(raw_df, FORECAST), rules))


def clean_forecast(raw_df: DataFrame) -> DataFrame:
    """Clean forecast sheets and drop product subtotals. Missing amounts pass validation."""
    return drop_subtotals(forecast_with_subtotals(raw_df), "product")


def clean_targets(raw_df: DataFrame) -> DataFrame:
    """Clean target sheets and drop channel subtotals, keeping product and region subtotals."""
    detail_df = drop_subtotals(cast_columns(raw_df, TARGETS), "type")
    return add_dq_check(flag_rows(detail_df, get_feed_rules(TARGETS.name)))


def clean_feed(raw_df: DataFrame, feed: TableSpec) -> DataFrame:
    """Dispatch to the cleaning function for ``feed``."""
    cleaners = {
        BOOKINGS: clean_bookings,
        FORECAST: clean_forecast,
        OPEN_DEALS: clean_open_deals,
        TARGETS: clean_targets,
    }
    return cleaners[feed](raw_df)
