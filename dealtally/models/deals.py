"""Deal-level models for win probability, ACV and sales channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    floor,
    lit,
    log,
    log2,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from dealtally.model import CHANNEL, DIRECT, WON
from dealtally.models.linear import fit_mean, fit_probability, round_to_step
from dealtally.operators.cells import conform_dimensions, filter_positive_deals
from dealtally.operators.history import is_closed
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import releasing_snapshots, snapshot

SIZE_FEATURES = ("product", "opp_type", "type", "size_class", "industry")
_WIN_FEATURES = (
    "opp_type",
    "type",
    "stage",
    "product_flag",
    "log_amount",
    "has_amount",
)
_CHANNEL_FEATURES = ("type", "product", "region")


@releasing_snapshots
def predict_deal_win(history: DataFrame, closed_before: date) -> DataFrame:
    """Predict each deal's win probability using only its first record in the typed history.

    The model trains on deals that are closed and were last exported before ``closed_before``, and
    scores the rest. ``won`` is the actual outcome, or null while the deal is open.
    """
    amount = when(col("net_new_acv_usd") > 0, col("net_new_acv_usd"))
    sort_key = struct("export_date", "record_id")
    deals = snapshot(
        history.where(col("opp_id").isNotNull())
        .withColumns(
            {
                "log_amount": round_to_step(log(amount), 0.5),
                "has_amount": amount.isNotNull(),
            }
        )
        .groupBy("opp_id")
        .agg(
            min_by(struct(*_WIN_FEATURES), sort_key).alias("first"),
            max_by(when(is_closed(), col("stage") == WON), sort_key).alias("won"),
            F.max("export_date").alias("last_export"),
        )
        .select("opp_id", "first.*", "won", "last_export")
        .where(~is_closed())
    )
    is_training = col("won").isNotNull() & (col("last_export") < closed_before)
    model = fit_probability(deals.where(is_training), _WIN_FEATURES, "won")
    scored = model.score(deals.where(~is_training), "win_probability")
    return scored.select("opp_id", "won", "win_probability")


def add_account_features(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's ``industry`` and ``size_class`` (segment, or headcount bucket if null)."""
    headcount_bucket = concat(lit("staff 2^"), floor(log2("employees")).cast("string"))
    size_class = coalesce("segment", headcount_bucket).alias("size_class")
    account_features = accounts.select("account_id", "industry", size_class)
    return lookup_join(
        deals, account_features, ["account_id"], "left", salt="row_index"
    )


@releasing_snapshots
def estimate_missing_acv(
    bookings: DataFrame, open_deals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate each open deal's ACV with a log-linear model trained on non-renewal bookings."""

    def build_features(deals: DataFrame) -> DataFrame:
        columns = ["row_index", "account_id", "amount", "product", "opp_type", "type"]
        return add_account_features(deals.select(*columns), accounts)

    train_df = build_features(
        filter_positive_deals(bookings).where(col("renews_opp_id").isNull())
    )
    model = fit_mean(train_df, SIZE_FEATURES, log("amount"))
    return model.score(
        build_features(conform_dimensions(open_deals)), "log_acv"
    ).select(
        "row_index",
        when(col("amount") > 0, col("amount")).alias("stated_acv"),
        exp("log_acv").alias("estimated_acv"),
    )


@releasing_snapshots
def predict_deal_channel(
    bookings: DataFrame, open_deals: DataFrame, closed_before: date
) -> DataFrame:
    """Predict one channel for each open deal and each booking outside the training set.

    The model trains on bookings that closed before ``closed_before``. The main feature is the
    manager's historical channel mix; the others are lead source, product and region.
    """

    def select_features(
        dataset_name: str, feed: DataFrame, known_channel: Column
    ) -> DataFrame:
        return conform_dimensions(feed).select(
            lit(dataset_name).alias("dataset"),
            "row_index",
            known_channel.alias("known_channel"),
            "close_date",
            "manager",
            *_CHANNEL_FEATURES,
        )

    channel = col("channel_type")
    booked_df = select_features(
        "bookings", bookings, when(channel.isin(DIRECT, CHANNEL), channel)
    )
    open_df = select_features("open_deals", open_deals, lit(None).cast("string"))
    is_before_cutoff = (col("close_date") < closed_before).eqNullSafe(True)
    is_training = col("known_channel").isNotNull() & is_before_cutoff

    is_indirect = col("indirect")
    counts = snapshot(
        booked_df.where(is_training)
        .withColumn("indirect", col("known_channel") == CHANNEL)
        .groupBy("manager", *_CHANNEL_FEATURES, "indirect")
        .agg(count("*").alias("deals"))
    )
    manager_counts = snapshot(
        counts.groupBy("manager").agg(
            F.sum(when(is_indirect, col("deals"))).alias("indirect_deals"),
            F.sum(when(~is_indirect, col("deals"))).alias("direct_deals"),
        )
    )
    # Leave-one-out encoding: exclude each deal from its manager's counts to avoid target leakage.
    loo_log_odds = _log_odds(
        col("indirect_deals") - is_indirect.cast("int"),
        col("direct_deals") - (~is_indirect).cast("int"),
    )
    train_df = counts.join(manager_counts, "manager", "left").withColumn(
        "habit", loo_log_odds
    )
    model = fit_probability(
        train_df, [*_CHANNEL_FEATURES, "habit"], "indirect", weight="deals"
    )

    inference_df = union_by_name([booked_df.where(~is_training), open_df])
    deals = lookup_join(
        inference_df, manager_counts, ["manager"], "left", salt="row_index"
    )
    manager_log_odds = _log_odds(col("indirect_deals"), col("direct_deals"))
    predicted = when(col("chance") > 0.5, CHANNEL).otherwise(DIRECT)
    return model.score(deals.withColumn("habit", manager_log_odds), "chance").select(
        "dataset", "row_index", "known_channel", predicted.alias("predicted_channel")
    )


def _log_odds(positives: Column, negatives: Column) -> Column:
    return round_to_step(
        log((zeroifnull(positives) + 0.5) / (zeroifnull(negatives) + 0.5)), 0.25
    )
