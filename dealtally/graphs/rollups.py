"""Forecast and bookings rollups over manager, account and renewal hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dealtally.functions.money import coalesce_zero, total, total_or_zero
from dealtally.model import REPORTING_QUARTER, Period
from dealtally.operators.cells import filter_deals_in_period, get_manager_forecasts
from dealtally.operators.hierarchy import (
    build_hierarchy,
    traverse_to_roots,
    find_roots,
    sum_subtrees,
)
from dealtally.operators.history import get_latest_bookings
from dealtally.operators.measures import pivot_amounts
from dealtally.operators.skew import lookup_join
from dealtally.runtime import releasing_snapshots, snapshot


@releasing_snapshots
def org_forecast_rollup(
    managers: DataFrame,
    forecast: DataFrame,
    bookings: DataFrame,
    period: Period = REPORTING_QUARTER,
) -> DataFrame:
    """Return headcount, forecast and bookings for each manager's subtree, including the manager.

    The feeds identify managers by name only, so amounts for a duplicate name are assigned to the
    lowest ``manager_id`` with that name.
    """
    amounts = pivot_amounts(
        ["manager"],
        forecast=get_manager_forecasts(forecast),
        bookings=filter_deals_in_period(bookings, period),
    )
    manager_ids = managers.groupBy("manager").agg(
        F.min("manager_id").alias("manager_id")
    )
    manager_metrics = managers.join(
        manager_ids.join(amounts, "manager"), "manager_id", "left"
    ).select(
        "manager_id",
        "reports_to",
        lit(1).cast("long").alias("team_size"),
        "forecast",
        "bookings",
    )
    hierarchy = build_hierarchy(snapshot(manager_metrics), "manager_id", "reports_to")
    team_totals = sum_subtrees(hierarchy, ["team_size", "forecast", "bookings"])
    return team_totals.select(
        col("node").alias("manager_id"),
        "team_size",
        coalesce_zero("forecast").alias("team_forecast"),
        coalesce_zero("bookings").alias("team_bookings"),
    )


@releasing_snapshots
def account_family_bookings(accounts: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return each account's root account, its own bookings and its family's total bookings."""
    edges = accounts.select("account_id", "parent_account_id")
    roots = find_roots(build_hierarchy(edges, "account_id", "parent_account_id"))
    account_totals = bookings.groupBy(col("account_id").alias("node")).agg(
        total("net_new_acv_usd").alias("own_acv")
    )
    members = snapshot(roots.join(account_totals, "node", "left"))
    family_totals = members.groupBy("root").agg(
        count("*").alias("family_size"), total_or_zero("own_acv").alias("family_acv")
    )
    return lookup_join(members, snapshot(family_totals), ["root"], salt="node").select(
        col("node").alias("account_id"),
        col("root").alias("root_account_id"),
        "depth",
        "family_size",
        coalesce_zero("own_acv").alias("own_acv"),
        "family_acv",
    )


@releasing_snapshots
def renewal_chains(bookings: DataFrame) -> DataFrame:
    """Aggregate each original deal with all of its renewals. Deals in a cycle are excluded."""
    deals = snapshot(
        get_latest_bookings(bookings, "renews_opp_id", "net_new_acv_usd", "close_date")
    )
    hierarchy = build_hierarchy(
        deals.select("opp_id", "renews_opp_id"), "opp_id", "renews_opp_id"
    )
    return (
        traverse_to_roots(hierarchy)
        .rooted.join(deals.withColumnRenamed("opp_id", "node"), "node")
        .groupBy(col("root").alias("origin_opp_id"))
        .agg(
            count("*").alias("deals"),
            F.max("depth").alias("depth"),
            total_or_zero("net_new_acv_usd").alias("net_acv"),
            F.max("close_date").alias("last_close_date"),
            (F.min("net_new_acv_usd") < 0).eqNullSafe(True).alias("churned"),
        )
    )
