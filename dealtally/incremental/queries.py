"""Queries that build the incremental tables from a directory of raw Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dealtally.incremental import pacing_tables
from dealtally.incremental.current_deals import BookedDeals, CurrentOpenDeals
from dealtally.incremental.versions import DealVersions
from dealtally.runtime import create_scratch_folder
from dealtally.sources.layouts import BOOKINGS
from dealtally.sources.sales_folder import SalesDataset


def _split_into_deliveries(
    bookings: DataFrame, *cutoffs: date
) -> Iterator[tuple[str, DataFrame]]:
    """Split bookings at each ``received_at`` cutoff, yielding ``(delivery_id, delivery)`` pairs."""
    for cutoff in cutoffs:
        is_before = col("received_at") < lit(cutoff).cast("timestamp_ntz")
        yield f"before-{cutoff}", bookings.where(is_before)
        bookings = bookings.where(~is_before)
    yield f"from-{cutoffs[-1]}", bookings


def upsert_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bookings in three deliveries and return the latest record for each deal."""
    deals = BookedDeals(spark, create_scratch_folder(spark, "booked-deals"))
    raw_bookings = SalesDataset(spark, data_dir).raw(BOOKINGS)
    for delivery_id, delivery in _split_into_deliveries(
        raw_bookings, date(2025, 4, 1), date(2025, 5, 1)
    ):
        deals.upsert(delivery_id, delivery)
    return deals.table.read()


def merge_weekly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly exports in order and return the deals that are still open."""
    deals = CurrentOpenDeals(spark, create_scratch_folder(spark, "open-deals"))
    deals.merge_exports(SalesDataset(spark, data_dir).history)
    return deals.table.read()


def deal_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 deal history from earlier exports, then merge the latest export."""
    versions = DealVersions(spark, create_scratch_folder(spark, "deal-versions"))
    history = SalesDataset(spark, data_dir).history
    latest_date = history.agg(F.max("export_date")).first()[0]
    versions.merge_exports(history.where(col("export_date") < latest_date))
    versions.merge_exports(history.where(col("export_date") == latest_date))
    return versions.table.read()


def incremental_pacing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily pacing table as of the end of April, then apply two later deliveries."""
    dataset = SalesDataset(spark, data_dir)
    pacing = pacing_tables.IncrementalPacing(
        spark, create_scratch_folder(spark, "pacing")
    )
    pacing.set_plan(dataset.forecast, dataset.targets)
    for delivery_id, delivery in _split_into_deliveries(
        dataset.bookings, date(2025, 5, 1), date(2025, 5, 16)
    ):
        pacing.fold_in(delivery_id, delivery)
    return pacing.table.read()


def pacing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bookings pacing for every quarter in the fiscal calendar."""
    dataset = SalesDataset(spark, data_dir)
    location = create_scratch_folder(spark, "quarterly-pacing")
    return pacing_tables.pacing_backfill(
        dataset.bookings, dataset.fiscal_periods, location
    )
