"""Data quality audits for the feeds: scorecard, parse failures, column profiles and sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from dealtally.functions.fields import quote_identifier, read_day, read_money, read_text
from dealtally.functions.money import share, total_or_zero
from dealtally.operators.cells import conform_dimensions
from dealtally.operators.quality import FAILED, MESSAGE_TERMINATOR
from dealtally.operators.rows import null_safe_join, union_by_name, get_top_n_rows
from dealtally.sources.layouts import TableSpec


def dq_scorecard(bookings: DataFrame, open_deals: DataFrame) -> DataFrame:
    """Return the count and ACV of cleaned deals that failed a DQ rule, per feed and manager."""
    deals = union_by_name(
        conform_dimensions(df).select(
            lit(name).alias("dataset"), "manager", "amount", "dq_flag", "dq_check"
        )
        for name, df in {"bookings": bookings, "open_deals": open_deals}.items()
    )
    is_failed = col("dq_check") == FAILED
    return deals.groupBy("dataset", "manager").agg(
        count("*").alias("row_count"),
        count_if(is_failed).alias("failed_rows"),
        F.sum(regexp_count("dq_flag", lit(MESSAGE_TERMINATOR))).alias("issue_count"),
        share(count_if(is_failed), count("*")).alias("failed_share"),
        total_or_zero(F.abs("amount"), where=is_failed).alias("failed_acv"),
    )


def unreadable_value_audit(raw_feeds: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Report raw amounts and dates that fail to parse, excluding missing-value markers."""

    def find_parse_failures(feed: TableSpec, raw_df: DataFrame) -> DataFrame:
        parsed = {feed.money: read_money(feed.money)}
        parsed |= {name: read_day(name) for name in feed.days if name in raw_df.columns}
        failures = [
            when(v.isNull(), read_text(name)).alias(name) for name, v in parsed.items()
        ]
        values = raw_df.select(
            "row_index", posexplode(array(*failures)).alias("at", "raw_value")
        )
        return values.where(col("raw_value").isNotNull()).select(
            lit(feed.name).alias("dataset"),
            lit(list(parsed))[col("at")].alias("column_name"),
            "raw_value",
            "row_index",
        )

    values = union_by_name(
        find_parse_failures(feed, raw_df) for feed, raw_df in raw_feeds.items()
    )
    return values.groupBy("dataset", "column_name", "raw_value").agg(
        count("*").alias("row_count"), F.min("row_index").alias("first_row_index")
    )


def feed_column_profile(raw_feeds: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Profile each string column: missing count, distinct count, maximum length and mode."""

    def unpivot_feed(feed: TableSpec, raw_df: DataFrame) -> DataFrame:
        string_cols = [
            quote_identifier(name) for name, dtype in raw_df.dtypes if dtype == "string"
        ]
        # Add a zero-weight row of nulls so an empty table's columns still appear in the profile.
        placeholder = raw_df.sparkSession.range(1).select(lit(0).alias("_weight"))
        weighted = union_by_name(
            [raw_df.select(*string_cols, lit(1).alias("_weight")), placeholder]
        )
        unpivoted = weighted.unpivot("_weight", string_cols, "column_name", "value")
        return unpivoted.withColumns(
            {"dataset": lit(feed.name), "value": read_text("value")}
        )

    value_counts = (
        union_by_name(unpivot_feed(feed, raw_df) for feed, raw_df in raw_feeds.items())
        .groupBy("dataset", "column_name", "value")
        .agg(F.sum("_weight").alias("rows"))
    )
    has_value = col("value").isNotNull()
    row_count = col("rows")
    return value_counts.groupBy("dataset", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(has_value, 0).otherwise(row_count)).alias("missing_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).cast("long").alias("max_length"),
        F.min(when(has_value, struct(-row_count, "value")))["value"].alias("top_value"),
        F.max(when(has_value, row_count).otherwise(0)).alias("top_count"),
    )


def audit_sample(
    bookings: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Return a random sample of bookings for manual review, stratified by region and DQ result.

    Sampling depends only on ``row_index`` and ``seed``, so it is deterministic regardless of
    partitioning. ``weight`` is the number of bookings that each sampled row represents.
    """
    stratum_keys = ["region", "dq_check"]
    population = bookings.select(
        "row_index",
        col("reporting_region").alias("region"),
        "dq_check",
        "net_new_acv_usd",
    )
    hash_order = [xxhash64("row_index", lit(seed)), col("row_index")]
    sample = get_top_n_rows(
        population, stratum_keys, hash_order, per_stratum, rank="_draw"
    ).drop("_draw")
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    weight = share("stratum_rows", least("stratum_rows", lit(per_stratum)))
    return null_safe_join(sample, stratum_sizes, stratum_keys).withColumn(
        "weight", weight
    )
