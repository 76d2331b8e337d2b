"""Approximate aggregations that shuffle bounded-size sketches instead of accounts or amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    unix_date,
    when,
)

from dealtally.model import AMOUNT_TYPE, CELL_KEYS
from dealtally.operators.cells import (
    filter_positive_deals,
    aggregate_with_global_rollup,
)
from dealtally.operators.pacing import DAY_COLUMN
from dealtally.operators.rows import union_by_name
from dealtally.runtime import measured_snapshot

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error below 0.03%, with 99% confidence.
_KLL_SIZE = 16_384
_QUANTILES = {"p50_acv": 0.5, "p90_acv": 0.9, "p99_acv": 0.99}


def approx_accounts_by_cell(bookings: DataFrame) -> DataFrame:
    """Estimate distinct purchasing accounts per quarter and cell, merging sketches for rollups."""
    quarter_start = trunc("close_date", "quarter").alias("quarter_start")
    return aggregate_with_global_rollup(
        _build_buyer_sketches(bookings, quarter_start, *CELL_KEYS),
        F.sum("booking_rows").alias("booking_rows"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("accounts"),
        by=["quarter_start"],
    )


def approx_rolling_active_accounts(bookings: DataFrame, days: int = 90) -> DataFrame:
    """Estimate distinct purchasing accounts per region and booking date over trailing ``days``."""
    daily = _build_buyer_sketches(
        bookings, "region", col("close_date").alias(DAY_COLUMN)
    )
    window = (
        Window.partitionBy("region")
        .orderBy(unix_date(DAY_COLUMN))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "region",
        DAY_COLUMN,
        F.sum("booking_rows").over(window).alias("booking_rows"),
        hll_sketch_estimate(hll_union_agg("buyers").over(window)).alias("accounts"),
    )


def approx_deal_size_quantiles(bookings: DataFrame, open_deals: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive amounts per feed and product.

    The sketch stores integer cents, so each estimate is an actual input amount, with no loss of
    precision for large values.
    """
    deals = union_by_name(
        filter_positive_deals(df).select(
            lit(name).alias("dataset"), "product", "amount"
        )
        for name, df in {"bookings": bookings, "open_deals": open_deals}.items()
    )
    sketch = kll_sketch_agg_bigint((col("amount") * 100).cast("long"), _KLL_SIZE)
    aggregated = deals.groupBy("dataset", "product").agg(
        count("*").alias("deals"),
        kll_sketch_get_quantile_bigint(sketch, lit(list(_QUANTILES.values()))).alias(
            "cents"
        ),
    )
    cents = col("cents").cast("array<decimal(18,0)>")
    quantiles = {
        name: (cents[i] / 100).cast(AMOUNT_TYPE) for i, name in enumerate(_QUANTILES)
    }
    return aggregated.withColumns(quantiles).drop("cents")


def approx_frequent_accounts(history: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find accounts that appear in more than ``min_share`` of the rows with a non-null account.

    The first pass uses a fixed number of counters to find candidates, with no false negatives.
    The second pass counts those candidates. Neither pass shuffles the other accounts.
    """
    account_ids = history.select("account_id").dropna()
    (candidates,) = account_ids.freqItems(["account_id"], support=min_share / 2).first()
    candidate_id = when(col("account_id").isin(candidates), col("account_id"))
    counts, metrics = measured_snapshot(
        account_ids.groupBy(candidate_id.alias("account_id")).agg(
            count("*").alias("estimated_rows")
        ),
        rows=F.sum("estimated_rows"),
    )
    return (
        counts.withColumn("total_rows", lit(metrics["rows"]).cast("long"))
        .where(col("estimated_rows") > col("total_rows") * min_share)
        .dropna()
    )


def _build_buyer_sketches(bookings: DataFrame, *keys: Column | str) -> DataFrame:
    purchases = filter_positive_deals(bookings).dropna(
        subset=["account_id", "close_date"]
    )
    return purchases.groupBy(*keys).agg(
        count("*").alias("booking_rows"),
        hll_sketch_agg("account_id", _HLL_BITS).alias("buyers"),
    )
