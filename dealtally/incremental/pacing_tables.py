"""Persisted pacing tables: incremental updates for one period and backfills for all quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealtally.model import CELL_KEYS, REPORTING_QUARTER, Period
from dealtally.operators import pacing
from dealtally.operators.cells import conform_dimensions, filter_deals_in_period
from dealtally.operators.pacing import DAY_COLUMN
from dealtally.operators.rows import null_safe_join, union_by_name
from dealtally.plans.reports import build_pacing_table
from dealtally.runtime import release_snapshots, snapshot
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.stored_tables import PartitionedTable

_CELL_SCHEMA = "region string, product string, channel_type string"
_RATES_SCHEMA = (
    f"{_CELL_SCHEMA}, forecast_value decimal(28,3), target_value decimal(28,3)"
)
_PACING_SCHEMA = f"""calendar_day date, {_CELL_SCHEMA}, daily_acv decimal(28,2), forecast_value decimal(28,3),
    target_value decimal(28,3), cumulative_acv decimal(28,2), pacing_day bigint,
    pct_qtr_elapsed decimal(4,3)"""
_QUARTERLY_PACING_SCHEMA = f"""period_id bigint, calendar_day date, {_CELL_SCHEMA}, daily_acv decimal(28,2),
    cumulative_acv decimal(28,2), pacing_day bigint, pct_qtr_elapsed decimal(4,3)"""


class IncrementalPacing:
    """The daily pacing table for one period, stored under ``location``."""

    def __init__(
        self, spark: SparkSession, location: str, period: Period = REPORTING_QUARTER
    ) -> None:
        self._period = period
        self._rates = KeyedTable(spark, f"{location}/rates", _RATES_SCHEMA, CELL_KEYS)
        self.table = KeyedTable(
            spark,
            f"{location}/pacing",
            _PACING_SCHEMA,
            [*CELL_KEYS, DAY_COLUMN],
            fold_every=1,
        )

    def set_plan(self, forecast: DataFrame, targets: DataFrame) -> None:
        """Store daily rates from the cleaned forecast and targets. Later calls have no effect."""
        self._rates.merge("plan", pacing.daily_rates(forecast, targets, self._period))

    def fold_in(self, delivery_id: str, bookings: DataFrame) -> None:
        """Merge a delivery of cleaned bookings, unless ``delivery_id`` was already applied.

        The stored daily totals are reused instead of rereading earlier bookings, and only the
        cells affected by the delivery are recomputed.
        """
        if not self._rates.applied():
            raise RuntimeError("call set_plan before the first delivery")
        if delivery_id in self.table.applied():
            return
        period = self._period
        incoming = snapshot(
            pacing.sum_by_cell_and_day(filter_deals_in_period(bookings, period))
        )
        existing = null_safe_join(
            self.table.read(), pacing.get_active_cells(incoming), CELL_KEYS, "left_semi"
        )
        daily_totals = pacing.sum_daily_acv(
            union_by_name([existing, incoming]), CELL_KEYS
        )
        series = pacing.fill_date_gaps(
            daily_totals, CELL_KEYS, period.start, period.end
        )
        self.table.merge(
            delivery_id, build_pacing_table(series, self._rates.read(), period)
        )
        release_snapshots(incoming)


def quarterly_pacing(bookings: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute daily and cumulative bookings per cell for every fiscal quarter in a single scan."""
    first_day = col("first_day")
    last_day = col("last_day")
    keys = ["period_id", "first_day", "last_day", *CELL_KEYS]
    daily_totals = pacing.join_periods(
        pacing.sum_by_cell_and_day(conform_dimensions(bookings)),
        _select_quarters(periods),
    )
    series = pacing.fill_date_gaps(daily_totals, keys, first_day, last_day)
    series = pacing.add_running_total_to_last_booking(series, keys)
    return pacing.add_period_elapsed(series, first_day, last_day, 3).drop(
        "first_day", "last_day"
    )


def pacing_backfill(
    bookings: DataFrame, periods: DataFrame, location: str
) -> DataFrame:
    """Write :func:`quarterly_pacing` for the given periods and return the full stored table.

    Only those periods' partitions are overwritten, so a quarter can be restated independently.
    """
    table = PartitionedTable(
        bookings.sparkSession, location, _QUARTERLY_PACING_SCHEMA, ["period_id"]
    )
    new_pacing = snapshot(quarterly_pacing(bookings, periods))
    # A stored quarter with no remaining bookings is not overwritten, so it must be cleared.
    stale_quarters = (
        _select_quarters(periods)
        .join(table.read(), "period_id", "left_semi")
        .join(new_pacing, "period_id", "left_anti")
        .collect()
    )
    table.replace_partitions(new_pacing)
    for quarter in stale_quarters:
        table.clear_partition(quarter.period_id)
    release_snapshots(new_pacing)
    return table.read()


def _select_quarters(periods: DataFrame) -> DataFrame:
    return periods.where(col("kind") == "quarter").select(
        "period_id", "first_day", "last_day"
    )
