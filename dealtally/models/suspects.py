"""Detect likely data entry errors in bookings that pass all data quality rules."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    datediff,
    desc,
    exp,
    greatest,
    lit,
    log,
    log10,
    log1p,
    lower,
    percentile_approx,
    struct,
    trim,
    when,
    zeroifnull,
)

from dealtally.models.deals import SIZE_FEATURES, add_account_features
from dealtally.models.linear import fit_mean
from dealtally.operators.cells import conform_dimensions
from dealtally.operators.fuzzy import find_similar_pairs
from dealtally.operators.quality import PASSED
from dealtally.operators.ranking import add_running_totals
from dealtally.operators.skew import lookup_join
from dealtally.runtime import (
    run_concurrently,
    measured_snapshot,
    releasing_snapshots,
    snapshot,
)

_OUTPUT_COLUMNS = (
    "row_index",
    "opp_id",
    "account_id",
    "manager",
    "region",
    "product",
    "channel_type",
)
# Residuals vary more for renewals and for accounts of unknown size.
_DISPERSION_KEYS = ["is_renewal", "is_sized"]
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_SD_PER_MAD = 1.4826
# Amounts within about this fraction of the expected amount are never outliers.
_MIN_DISPERSION = 0.1
# Additive smoothing: a value that a manager has never used counts as this fraction of a deal.
_SMOOTHING_PSEUDOCOUNT = 0.02
# Up to this share of a manager's deals may be errors; discount it so repeats do not look normal.
_ERROR_RATE = 0.05
# Minimum anomaly score for an impossible value, regardless of its frequency.
_IMPOSSIBLE_VALUE_SCORE = 4.0
# A label is a misspelling if another within edit distance 1 is at least this many times as common.
_MISSPELLING_ODDS = 5


@releasing_snapshots
def flag_suspect_bookings(
    bookings: DataFrame, accounts: DataFrame, min_surprise: float = 3.0
) -> DataFrame:
    """Rank the bookings that passed data quality checks by descending anomaly score.

    ``surprise`` is the score: 3 means about one valid booking in 10^3 would be as unusual.
    ``is_suspect`` is true when it is at least ``min_surprise``. ``reason`` names the top signal: an
    ``amount`` far from the ``expected_acv`` for similar deals and accounts, a ``region`` or
    ``channel`` that is unusual for the manager, a rare or misspelt ``product`` label, or ``dates``
    where the deal closed before it was created. Errors are flagged even when they recur.
    """
    deals, metrics = measured_snapshot(
        _add_expected_acv(bookings, accounts), deals=count("*")
    )
    residual = F.abs(log("amount") - log("expected_acv"))
    dispersion = greatest(
        percentile_approx(residual, 0.5) * _SD_PER_MAD, lit(_MIN_DISPERSION)
    )
    lookups = [
        deals.groupBy(*_DISPERSION_KEYS).agg(F.round(dispersion, 2).alias("scatter")),
        _score_rarity_by_manager(deals, "region", "odd_region"),
        _score_rarity_by_manager(deals, "channel_type", "odd_channel"),
        _score_label_anomalies(deals, metrics["deals"]),
    ]
    for lookup in run_concurrently(
        deals.sparkSession, [partial(snapshot, lookup) for lookup in lookups]
    ):
        deals = lookup_join(
            deals, lookup, lookup.columns[:-1], "left", salt="row_index"
        )

    signals = (
        struct(col(f"odd_{reason}").alias("surprise"), lit(reason).alias("reason"))
        for reason in ("amount", "region", "channel", "product", "dates")
    )
    anomaly_score = F.round(zeroifnull("oddest.surprise"), 3)
    scored = (
        deals.withColumn(
            "odd_amount", _normal_tail_surprisal(residual / col("scatter"))
        )
        .withColumn("odd_dates", _IMPOSSIBLE_VALUE_SCORE + log10("days_backdated"))
        .withColumn("oddest", greatest(*signals))
        .select(
            *_OUTPUT_COLUMNS,
            col("amount").alias("net_new_acv_usd"),
            F.round("expected_acv", 2).alias("expected_acv"),
            "oddest.reason",
            anomaly_score.alias("surprise"),
            (anomaly_score >= min_surprise).alias("is_suspect"),
        )
    )
    return add_running_totals(
        scored, [desc("surprise"), asc("row_index")], suspect_rank=lit(1)
    )


def _add_expected_acv(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the valid bookings with ``expected_acv`` from a regression fitted on them."""
    valid_bookings = conform_dimensions(bookings).where(col("dq_check") == PASSED)
    booking_features = valid_bookings.select(
        *_OUTPUT_COLUMNS,
        "opp_type",
        "type",
        "amount",
        col("renews_opp_id").isNotNull().alias("is_renewal"),
        datediff("created_date", "close_date").alias("days_backdated"),
    )
    deals = add_account_features(booking_features, accounts)
    train_df = deals.where(col("amount") > 0)
    model = fit_mean(train_df, [*SIZE_FEATURES, "is_renewal"], log("amount"))
    return model.score(deals, "log_acv").select(
        *booking_features.columns,
        col("size_class").isNotNull().alias("is_sized"),
        exp("log_acv").alias("expected_acv"),
    )


def _normal_tail_surprisal(z: Column) -> Column:
    """Approximate -log10 of the two-tailed normal p-value for the z-score ``z``."""
    return (z * z / 2 + log1p(z * math.sqrt(math.pi / 2))) / math.log(10)


def _score_label_anomalies(deals: DataFrame, num_deals: int) -> DataFrame:
    """Score product labels by rarity or, if misspelt, by the correct label's relative frequency."""
    label_counts = snapshot(deals.dropna(subset="product").groupBy("product").count())
    normalized = lower(trim("product"))
    similar_pairs = find_similar_pairs(
        label_counts.withColumn("probe", normalized),
        label_counts.groupBy(normalized.alias("target")).agg(
            F.max("count").alias("other_count")
        ),
        max_distance=1,
    )
    count_ratio = F.max("other_count") / col("count")
    typo_score = when(
        count_ratio >= _MISSPELLING_ODDS, _IMPOSSIBLE_VALUE_SCORE + log10(count_ratio)
    )
    score = greatest(typo_score, log10(num_deals / col("count")))
    return (
        similar_pairs.groupBy("product", "count")
        .agg(score.alias("odd_product"))
        .drop("count")
    )


def _score_rarity_by_manager(
    deals: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Score each value as -log10 of its smoothed frequency among the manager's other deals."""
    counts = (
        deals.dropna(subset=["manager", input_col])
        .groupBy("manager", input_col)
        .count()
    )
    num_other_deals = F.sum("count").over(Window.partitionBy("manager")) - 1
    support = greatest(col("count") - 1 - _ERROR_RATE * num_other_deals, lit(0))
    probability = (support + _SMOOTHING_PSEUDOCOUNT) / (
        num_other_deals + _SMOOTHING_PSEUDOCOUNT
    )
    return counts.select("manager", input_col, (-log10(probability)).alias(output_col))
