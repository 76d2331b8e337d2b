"""Reconcile forecast sheets with their totals using iterative proportional fitting (IPF)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from dealtally.functions.fields import is_label
from dealtally.functions.money import total
from dealtally.operators.rows import union_by_name
from dealtally.operators.skew import lookup_join, split_by_group_size
from dealtally.runtime import release_snapshots, releasing_snapshots, snapshot

_SHEET_KEYS = ["division_id", "region"]
_ENTRY_COLUMNS = [*_SHEET_KEYS, "manager", "product", "forecast_value"]
# (grouping key, target total column) for each of the two scaling steps in an IPF pass.
_MARGINS = (("manager", "manager_total"), ("product", "product_total"))


@releasing_snapshots
def balance_forecast_sheets(
    forecast_with_subtotals: DataFrame,
    passes: int = 20,
    max_entries_in_task: int = 500_000,
) -> DataFrame:
    """Alternately scale managers' product forecasts to match manager and regional product totals.

    Each (division, region) group is fitted independently. Groups with at most
    ``max_entries_in_task`` entries run all passes in a single task; larger groups use distributed
    joins for each pass.
    """
    entries = _get_entries_with_margins(forecast_with_subtotals)
    small_df, large_df = split_by_group_size(entries, _SHEET_KEYS, max_entries_in_task)
    fitted = _balance_with_arrow(small_df, passes)
    return (
        fitted
        if large_df is None
        else union_by_name([fitted, _balance_with_joins(large_df, passes)])
    )


def _get_entries_with_margins(sheets: DataFrame) -> DataFrame:
    forecasts = snapshot(
        sheets.where(col("forecast_value") > 0)
        .dropna(subset=[*_SHEET_KEYS, "product"])
        .groupBy(*_SHEET_KEYS, "level", "manager", "product")
        .agg(total("forecast_value").alias("forecast_value"))
    )
    by_manager = forecasts.where(
        (col("level") == "Manager") & col("manager").isNotNull()
    )
    is_total = is_label("product", "total")
    sources = {
        "manager": by_manager.where(is_total),
        "product": forecasts.where("level = 'Region'"),
    }

    entries = by_manager.where(~is_total)
    for key, margin_col in _MARGINS:
        entries = _add_marginal_sum(
            entries, sources[key], key, "forecast_value", margin_col
        )
    return entries.withColumn("balanced_value", col("forecast_value").cast("double"))


def _add_marginal_sum(
    entries: DataFrame, source: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Sum ``value_col`` in ``source`` by sheet and ``key``, and join it as ``output_col``."""
    join_keys = [*_SHEET_KEYS, key]
    sums = source.groupBy(*join_keys).agg(
        F.sum(value_col).cast("double").alias(output_col)
    )
    salt_col = "product" if key == "manager" else "manager"
    return lookup_join(entries, sums, join_keys, "left", salt=salt_col)


def _balance_with_arrow(entries: DataFrame, passes: int) -> DataFrame:
    def balance_sheet(sheet: pa.Table) -> pa.Table:
        values = sheet["balanced_value"].to_numpy()
        margins = []
        for key, target in _MARGINS:
            encoded_keys = sheet[key].combine_chunks().dictionary_encode().indices
            margins.append((encoded_keys.to_numpy(), sheet[target].to_numpy()))
        for _ in range(passes):
            for group_ids, target in margins:
                factor = target / np.bincount(group_ids, weights=values)[group_ids]
                values = np.where(np.isnan(target), values, values * factor)
        return sheet.select(_ENTRY_COLUMNS).append_column(
            "balanced_value", pa.array(values)
        )

    schema = entries.select(*_ENTRY_COLUMNS, "balanced_value").schema
    return entries.groupBy(*_SHEET_KEYS).applyInArrow(balance_sheet, schema)


def _balance_with_joins(entries: DataFrame, passes: int) -> DataFrame:
    for _ in range(passes):
        for key, margin_col in _MARGINS:
            summed = _add_marginal_sum(
                entries, entries, key, "balanced_value", "line_sum"
            )
            scaled = col("balanced_value") * coalesce(
                try_divide(margin_col, "line_sum"), lit(1)
            )
            rescaled = snapshot(
                summed.withColumn("balanced_value", scaled).drop("line_sum")
            )
            release_snapshots(entries)
            entries = rescaled
    return entries.select(*_ENTRY_COLUMNS, "balanced_value")
