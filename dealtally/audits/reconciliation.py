"""Reconcile totals with their detail rows."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    grouping,
    lit,
    when,
)

from dealtally.functions.fields import is_label
from dealtally.functions.money import coalesce_zero, total, total_or_zero
from dealtally.model import CELL_KEYS, REPORTING_QUARTER, TOTAL, Period
from dealtally.operators.cells import (
    closes_in,
    conform_dimensions,
    has_complete_cell_key,
)
from dealtally.operators.pacing import DAY_COLUMN, add_last_booking_date, sum_by_day
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join
from dealtally.runtime import snapshot

# The label in each dimension that marks a target row as a subtotal.
_SUBTOTAL_LABELS = {"region": "global", "type": "total", "product": "total"}
_BUCKETS = [
    "no_date",
    "outside_period",
    "no_amount",
    "null_key",
    "after_cutoff",
    "shown",
]


def forecast_subtotal_check(forecast_with_subtotals: DataFrame) -> DataFrame:
    """Reconcile each forecast line that has a Total with the sum of its products."""
    is_total = is_label("product", "total").eqNullSafe(True)
    line_totals = forecast_with_subtotals.groupBy(
        "division_id", "region", "level", "manager"
    ).agg(
        bool_or(is_total).alias("_has_total"),
        total("forecast_value", where=is_total).alias("supplied"),
        total_or_zero("forecast_value", where=~is_total).alias("computed"),
    )
    return _add_difference_columns(line_totals.where("_has_total").drop("_has_total"))


def forecast_region_vs_managers(forecast: DataFrame) -> DataFrame:
    """Reconcile each sheet's regional forecast per product with its summed manager forecasts."""
    is_manager_level = col("level") == "Manager"
    filtered = forecast.where(col("level").isin("Region", "Manager"))
    totals = filtered.groupBy("division_id", "region", "product").agg(
        total("forecast_value", where=~is_manager_level).alias("region_forecast"),
        total("forecast_value", where=is_manager_level).alias("manager_forecast"),
        count_distinct(when(is_manager_level, col("manager"))).alias("managers"),
    )
    difference = col("region_forecast") - col("manager_forecast")
    return totals.withColumn("difference", difference.cast(TOTAL))


def target_subtotal_check(typed_targets: DataFrame) -> DataFrame:
    """Reconcile each GLOBAL or Total row of the typed targets with the sum of its detail rows.

    Detail rows are aggregated once using grouping sets, with each rolled-up dimension replaced by
    its subtotal label. Each subtotal is then matched to its computed sum with an equi-join.
    """
    has_label = {
        d: is_label(d, label).eqNullSafe(True) for d, label in _SUBTOTAL_LABELS.items()
    }
    is_subtotal = has_label["region"] | has_label["type"] | has_label["product"]

    def build_join_keys(is_rolled_up: Callable[[str], Column]) -> list[Column]:
        return [
            when(is_rolled_up(d), label).otherwise(col(d)).alias(f"_{d}")
            for d, label in _SUBTOTAL_LABELS.items()
        ]

    grouping_sets = [
        ["division_id", *dimensions]
        for size in range(len(_SUBTOTAL_LABELS))
        for dimensions in combinations(_SUBTOTAL_LABELS, size)
    ]
    detail_sums = (
        typed_targets.where(~is_subtotal)
        .groupingSets(grouping_sets, "division_id", *_SUBTOTAL_LABELS)
        .agg(
            *build_join_keys(lambda d: grouping(d) == 1),
            total("net_new_acv_target").alias("_sum"),
        )
        .drop(*_SUBTOTAL_LABELS)
    )
    subtotals = typed_targets.where(is_subtotal).select(
        "*", *build_join_keys(has_label.get)
    )
    join_keys = ["division_id", "_region", "_type", "_product"]
    joined = lookup_join(
        subtotals, snapshot(detail_sums), join_keys, "left", salt="row_index"
    )
    return _add_difference_columns(
        joined.select(
            "row_index",
            "division_id",
            *_SUBTOTAL_LABELS,
            col("net_new_acv_target").alias("supplied"),
            coalesce_zero("_sum").alias("computed"),
        )
    )


def bookings_control_totals(
    bookings: DataFrame, period: Period = REPORTING_QUARTER
) -> DataFrame:
    """Total all bookings by bucket: shown in the pacing report, or the first exclusion reason."""
    exclusion_reason = (
        when(col("close_date").isNull(), "no_date")
        .when(~closes_in(period), "outside_period")
        .when(col("amount").isNull(), "no_amount")
        .when(~has_complete_cell_key(), "null_key")
    )
    keys = ["bucket", *CELL_KEYS]
    daily = sum_by_day(
        conform_dimensions(bookings).withColumn("bucket", exclusion_reason), keys
    )
    is_shown = col(DAY_COLUMN) <= col("last_booking_date")
    bucket = coalesce("bucket", when(is_shown, "shown").otherwise("after_cutoff"))

    all_buckets = bookings.sparkSession.range(1).select(
        explode(lit(_BUCKETS)).alias("bucket"), lit(0).alias("booking_rows")
    )
    return (
        union_by_name(
            [
                add_last_booking_date(daily, keys).withColumn("bucket", bucket),
                all_buckets,
            ]
        )
        .groupBy("bucket")
        .agg(
            F.sum("booking_rows").alias("row_count"),
            total_or_zero("daily_acv").alias("amount"),
        )
    )


def _add_difference_columns(df: DataFrame) -> DataFrame:
    difference = (col("supplied") - col("computed")).cast(TOTAL)
    return df.withColumns(
        {"difference": difference, "adds_up": difference.eqNullSafe(0)}
    )
