"""Bookings by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    months_between,
    trunc,
    when,
)

from dealtally.functions.money import ratio, share, total
from dealtally.model import TOTAL
from dealtally.operators.cells import conform_dimensions
from dealtally.operators.pacing import cumulative_window
from dealtally.operators.ranking import add_running_totals
from dealtally.runtime import measured_snapshot, releasing_snapshots


@releasing_snapshots
def account_concentration(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank customers with positive net bookings, largest first, and add their cumulative share."""
    account_totals, metrics = measured_snapshot(
        bookings.where(col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(total("net_new_acv_usd").alias("net_acv"))
        .where(col("net_acv") > 0)
        .join(accounts.select("account_id", "account_name"), "account_id", "left"),
        net_acv=total("net_acv"),
    )
    ranked = add_running_totals(
        account_totals,
        [desc("net_acv"), asc("account_id")],
        account_rank=lit(1),
        cumulative_acv=col("net_acv"),
    )
    return ranked.select(
        "account_id",
        "account_name",
        "net_acv",
        "account_rank",
        col("cumulative_acv").cast(TOTAL),
        share("cumulative_acv", lit(metrics["net_acv"])).alias("cumulative_share"),
    )


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute quarterly ACV retention and churn for customer cohorts by first-purchase quarter."""
    account_quarters = (
        conform_dimensions(bookings)
        .groupBy("account_id", trunc("close_date", "quarter").alias("quarter"))
        .agg(
            total("amount").alias("net_acv"),
            (F.max("amount") > 0).alias("bought"),
            (F.min("amount") < 0).alias("churned"),
        )
        .dropna()
    )
    first_purchase = F.min(when(col("bought"), col("quarter")))
    quarters_since = (months_between("quarter", "cohort_start") / 3).cast("long")
    cohorts = (
        account_quarters.withColumn(
            "cohort_start", first_purchase.over(Window.partitionBy("account_id"))
        )
        .where(col("quarter") >= col("cohort_start"))
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(
            count("*").alias("accounts"),
            count_if("churned").alias("churning_accounts"),
            total("net_acv").alias("net_acv"),
        )
    )
    # Every account buys in its cohort's first quarter, so the first row gives the cohort size.
    cohort_window = cumulative_window(["cohort_start"], "quarters_since")
    cumulative_acv = col("cumulative_acv")
    initial_acv = col("initial_acv")
    return (
        cohorts.select(
            "cohort_start",
            "quarters_since",
            first("accounts").over(cohort_window).alias("cohort_accounts"),
            "churning_accounts",
            "net_acv",
            F.sum("net_acv").over(cohort_window).cast(TOTAL).alias("cumulative_acv"),
            first("net_acv").over(cohort_window).alias("initial_acv"),
        )
        .withColumn(
            "retention_ratio",
            when(initial_acv > 0, ratio(cumulative_acv, initial_acv, 3)),
        )
        .drop("initial_acv")
    )
