"""Spark SQL definitions of the two report views, since catalogs store views as SQL.

Results and query plans match the functions of the same name in :mod:`dealtally.plans.reports`:
amounts are aggregated by manager before the channel join, and the GLOBAL rollup is computed in the
same pass as the cell totals.
"""

from __future__ import annotations

from dealtally.functions.fields import sql_list
from dealtally.functions.money import ratio_sql
from dealtally.model import (
    CELL_KEYS,
    DIRECT,
    GLOBAL,
    SALES_REGIONS,
    TOTAL,
    UNKNOWN_CHANNEL,
    Period,
)
from dealtally.sources.warehouse import Warehouse

_CELL_KEYS_SQL = ", ".join(CELL_KEYS)
_ORDER_BY_SQL = "ORDER BY " + ", ".join(f"{key} NULLS LAST" for key in CELL_KEYS)
_DEAL_COLUMNS_SQL = (
    "reporting_region AS region, product_flag AS product, net_new_acv_usd AS amount"
)
_TARGET_COLUMNS_SQL = (
    "region, product, type AS channel_type, net_new_acv_target AS amount"
)


def forecast_attainment(warehouse: Warehouse) -> str:
    """Return SQL that compares manager forecasts to targets using the warehouse tables."""
    forecasts_sql = f"""
        SELECT manager, region, product, forecast_value AS amount
        FROM {warehouse.qualified("forecast")}
        WHERE level = 'Manager' AND lower(product) != 'total'
            AND region IN {sql_list(SALES_REGIONS)}"""
    targets_sql = f"""
        SELECT {_TARGET_COLUMNS_SQL} FROM {warehouse.qualified("targets")}
        WHERE region != '{GLOBAL}' AND lower(product) != 'total'"""
    return f"""
        SELECT {_CELL_KEYS_SQL}, forecast, target, {ratio_sql("forecast", "target", 2)} AS attainment_ratio
        FROM ({_build_rollup_sql(_build_attribution_sql(forecasts_sql, warehouse, DIRECT), "forecast")})
        LEFT JOIN ({_build_rollup_sql(targets_sql, "target")}) USING ({_CELL_KEYS_SQL})
        {_ORDER_BY_SQL}"""


def open_deal_coverage(warehouse: Warehouse, period: Period) -> str:
    """Return SQL for the ratio of open ACV to remaining target using the warehouse tables."""
    period_filter = f"close_date BETWEEN DATE '{period.start}' AND DATE '{period.end}'"
    open_deals_sql = f"""
        SELECT reporting_manager AS manager, {_DEAL_COLUMNS_SQL} FROM {warehouse.qualified("open_deals")}
        WHERE {period_filter} AND net_new_acv_usd > 0"""
    bookings_sql = f"""
        SELECT deal_type AS channel_type, {_DEAL_COLUMNS_SQL} FROM {warehouse.qualified("bookings")}
        WHERE {period_filter}"""
    targets_sql = f"""
        SELECT {_CELL_KEYS_SQL}, CAST(sum(amount) AS {TOTAL}) AS goal
        FROM (SELECT {_TARGET_COLUMNS_SQL} FROM {warehouse.qualified("targets")} WHERE product != 'Total')
        GROUP BY {_CELL_KEYS_SQL}"""
    return f"""
        SELECT {_CELL_KEYS_SQL}, open_acv, coalesce(booked, 0) AS bookings, coalesce(goal, 0) AS target,
            {ratio_sql("open_acv", "goal - coalesce(booked, 0)", 2)} AS coverage_ratio
        FROM ({_build_rollup_sql(_build_attribution_sql(open_deals_sql, warehouse, UNKNOWN_CHANNEL), "open_acv")})
        LEFT JOIN ({_build_rollup_sql(bookings_sql, "booked")}) USING ({_CELL_KEYS_SQL})
        LEFT JOIN ({targets_sql}) USING ({_CELL_KEYS_SQL})
        {_ORDER_BY_SQL}"""


def _build_attribution_sql(
    source_sql: str, warehouse: Warehouse, default_channel: str
) -> str:
    return f"""
        SELECT region, product, coalesce(deal_type, '{default_channel}') AS channel_type, amount
        FROM (SELECT manager, region, product, sum(amount) AS amount FROM ({source_sql}) GROUP BY ALL)
        LEFT JOIN (
            SELECT DISTINCT reporting_manager, deal_type FROM {warehouse.qualified("bookings")}
        ) ON manager = reporting_manager"""


def _build_rollup_sql(source_sql: str, measure_name: str) -> str:
    return f"""
        SELECT IF(grouping(region) = 1, '{GLOBAL}', region) AS region, product, channel_type,
            CAST(sum(amount) AS {TOTAL}) AS {measure_name}
        FROM ({source_sql})
        GROUP BY GROUPING SETS (({_CELL_KEYS_SQL}), (product, channel_type))"""
