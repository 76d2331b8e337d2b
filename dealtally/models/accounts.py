"""Account-level models: churn prediction, segmentation and next-product recommendation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    log,
    log1p,
    row_number,
    stddev_pop,
)

from dealtally.functions.money import total
from dealtally.model import REPORTING_DAY
from dealtally.models.linear import fit_probability, round_to_step
from dealtally.operators.cells import conform_dimensions, filter_positive_deals
from dealtally.operators.ranking import add_running_totals
from dealtally.operators.skew import lookup_join
from dealtally.runtime import measured_snapshot, releasing_snapshots, snapshot

_YEAR = timedelta(days=365)
_CHURN_FEATURES = ("segment", "industry", "recent_purchases", "has_churned")


@releasing_snapshots
def predict_account_churn(
    bookings: DataFrame, accounts: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each customer's probability of a churn booking in the 365 days from ``cutoff``.

    Training uses features as of one year before the cutoff and churn labels from the year that
    follows, so no data on or after the cutoff leaks in. ``churned`` holds the actual outcome.
    """
    attributes_df = accounts.select("account_id", "segment", "industry")
    train_df = _build_customer_snapshot(cutoff - _YEAR, bookings).join(
        attributes_df, "account_id", "left"
    )
    model = fit_probability(train_df, _CHURN_FEATURES, "churned")
    customers_df = _build_customer_snapshot(cutoff, bookings).join(
        attributes_df, "account_id", "left"
    )
    scored_df = model.score(customers_df, "churn_probability")
    return scored_df.select("account_id", "churned", "churn_probability")


def _build_customer_snapshot(as_of_date: date, bookings: DataFrame) -> DataFrame:
    """Build features and next-year churn labels for accounts that bought before ``as_of_date``."""
    close_date = col("close_date")
    amount = col("amount")
    is_prior_purchase = (amount > 0) & (close_date < as_of_date)
    is_churn = amount < 0
    # Contracts last one year, so only the prior year's purchases can churn in the next year.
    recent_purchases = count_if(is_prior_purchase & (close_date >= as_of_date - _YEAR))
    return (
        conform_dimensions(bookings)
        .where(col("account_id").isNotNull() & (close_date < as_of_date + _YEAR))
        .groupBy("account_id")
        .agg(
            bool_or(is_prior_purchase).alias("is_customer"),
            round_to_step(log(recent_purchases + 0.25), 0.1).alias("recent_purchases"),
            (count_if(is_churn & (close_date < as_of_date)) > 0).alias("has_churned"),
            (count_if(is_churn & (close_date >= as_of_date)) > 0).alias("churned"),
        )
        .where("is_customer")
    )


@releasing_snapshots
def segment_accounts(
    bookings: DataFrame,
    as_of_date: date = REPORTING_DAY,
    n_clusters: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by recency, frequency and value (RFM); cluster 0 has the lowest spend."""
    features = {
        "recency": log1p("recency_days"),
        "frequency": log("deals"),
        "value": log("gross_acv"),
    }
    customers_df, stats = measured_snapshot(
        filter_positive_deals(bookings)
        .where(col("account_id").isNotNull() & (col("close_date") <= as_of_date))
        .groupBy("account_id")
        .agg(
            datediff(lit(as_of_date), F.max("close_date"))
            .cast("long")
            .alias("recency_days"),
            count("*").alias("deals"),
            total("amount").alias("gross_acv"),
        ),
        customers=count("*"),
        **{f"mean_{name}": avg(feature) for name, feature in features.items()},
        **{f"sd_{name}": stddev_pop(feature) for name, feature in features.items()},
    )
    if not stats["customers"]:
        return customers_df.withColumn("cluster_id", lit(0).cast("long"))

    z_scores = [
        (features[name] - stats[f"mean_{name}"]) / (stats[f"sd_{name}"] or 1)
        for name in features
    ]
    features_df = customers_df.withColumn("features", array_to_vector(array(*z_scores)))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=5e-3, solver="row").fit(
        features_df
    )
    centroid_spend = [float(centroid[-1]) for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    cluster_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers_df.columns, cluster_id.alias("cluster_id")
    )


@releasing_snapshots
def recommend_next_product(
    bookings: DataFrame, accounts: DataFrame, cutoff: date
) -> DataFrame:
    """Recommend the most popular unowned product in each customer's industry as of ``cutoff``.

    Falls back to overall popularity if the customer already owns every product its peers own.
    """
    industries_df = accounts.select("account_id", "industry")
    owned_df = snapshot(
        filter_positive_deals(bookings)
        .where(col("close_date") < cutoff)
        .select("account_id", "product")
        .dropna()
        .distinct()
        .join(industries_df, "account_id", "left")
        .fillna({"industry": ""})
    )
    industry_counts_df = snapshot(
        owned_df.groupBy("industry", "product").agg(count("*").alias("peers"))
    )
    owner_counts_df = industry_counts_df.groupBy("product").agg(
        F.sum("peers").alias("owners")
    )
    global_ranking_df = add_running_totals(
        owner_counts_df, [desc("owners"), asc("product")], place=lit(1)
    )
    industry_rank = row_number().over(
        Window.partitionBy("industry").orderBy(desc("peers"), "place")
    )
    industry_ranking_df = industry_counts_df.join(
        global_ranking_df, "product"
    ).withColumn("place", industry_rank)

    peer_recommendations_df = _find_top_unowned_product(
        owned_df, industry_ranking_df, ["industry"]
    ).select("account_id", col("product").alias("peer_choice"))
    candidates_df = _find_top_unowned_product(owned_df, global_ranking_df, []).join(
        peer_recommendations_df, "account_id", "left"
    )
    product = coalesce("peer_choice", "product").alias("product")
    return candidates_df.select("account_id", "owned_products", product)


def _find_top_unowned_product(
    owned_df: DataFrame, ranking_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return each account's top-ranked unowned product within its group, if any.

    Finding the first gap in the ranks of owned products avoids a cross join with the catalogue.
    """
    ranking_df = snapshot(ranking_df.select(*group_cols, "product", "place"))
    owned_rank = row_number().over(Window.partitionBy("account_id").orderBy("place"))
    first_gaps_df = (
        lookup_join(owned_df, ranking_df, [*group_cols, "product"], salt="account_id")
        .withColumn("before_gap", col("place") == owned_rank)
        .groupBy("account_id", *group_cols)
        .agg(
            count("*").alias("owned_products"),
            (count_if("before_gap") + 1).alias("place"),
        )
    )
    return lookup_join(
        first_gaps_df, ranking_df, [*group_cols, "place"], salt="account_id"
    )
