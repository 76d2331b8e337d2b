"""Compute pipeline coverage from the stream of raw open deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dealtally.functions.money import total
from dealtally.model import (
    CELL_KEYS,
    REPORTING_QUARTER,
    SALES_REGIONS,
    UNKNOWN_CHANNEL,
    Period,
)
from dealtally.operators import measures
from dealtally.operators.cells import (
    join_measures,
    filter_deals_in_period,
    filter_positive_deals,
)
from dealtally.operators.cleaning import clean_open_deals
from dealtally.operators.rows import union_by_name
from dealtally.plans.reports import add_coverage_ratio
from dealtally.runtime import run_concurrently, snapshot
from dealtally.sources.keyed_table import KeyedTable
from dealtally.streaming.job import StreamJob

_COVERAGE_SCHEMA = """region string, product string, channel_type string, open_acv decimal(28,2),
    bookings decimal(28,2), target decimal(28,2), coverage_ratio decimal(28,2)"""


class CoverageStream(StreamJob):
    """Maintain coverage for the sales regions against static, cleaned bookings and targets.

    Both static inputs are aggregated once at initialization and reused by every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        bookings: DataFrame,
        targets: DataFrame,
        period: Period = REPORTING_QUARTER,
    ) -> None:
        super().__init__(spark, location)
        self._period = period
        self._channels, self._booked, self._targets = run_concurrently(
            spark,
            [
                lambda: snapshot(measures.get_manager_channels(bookings)),
                lambda: snapshot(measures.net_bookings_by_cell(bookings, period)),
                lambda: snapshot(measures.targets_supplied_global(targets)),
            ],
        )
        self.table = KeyedTable(
            spark, f"{location}/coverage", _COVERAGE_SCHEMA, CELL_KEYS, fold_every=1
        )

    def transform(self, raw_open_deals: DataFrame) -> DataFrame:
        return (
            filter_positive_deals(
                filter_deals_in_period(clean_open_deals(raw_open_deals), self._period)
            )
            .where(col("region").isin(*SALES_REGIONS) & col("product").isNotNull())
            .select("manager", "region", "product", "amount")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = measures.sum_and_attribute_channels(
            batch_df, self._channels, UNKNOWN_CHANNEL
        )
        stored_totals = self.table.read().select(
            *CELL_KEYS, col("open_acv").alias("amount")
        )
        cell_totals = (
            union_by_name([stored_totals, batch_totals])
            .groupBy(*CELL_KEYS)
            .agg(total("amount").alias("open_acv"))
        )
        coverage = add_coverage_ratio(
            join_measures(cell_totals, self._booked, self._targets)
        )
        self.table.merge(str(batch_id), coverage)

    def result(self) -> DataFrame:
        return self.table.read()
