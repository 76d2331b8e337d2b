"""Current-state tables for booked deals and open deals."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dealtally.operators.cleaning import clean_bookings
from dealtally.operators.history import BOOKING_ORDER, is_closed, records_digest
from dealtally.runtime import get_scratch_root
from dealtally.sources.filesystem import TemporaryFolder
from dealtally.sources.keyed_table import KeyedTable
from dealtally.sources.stored_tables import PartitionedTable

_BOOKED_DEAL_SCHEMA = """opp_id bigint, row_index bigint, opp_name string, reporting_region string,
    product_flag string, deal_type string, net_new_acv_usd decimal(18,2), close_date date,
    received_at timestamp_ntz, dq_check string"""
_OPEN_DEAL_SCHEMA = """opp_id bigint, record_id bigint, export_date date, stage string,
    product_flag string, reporting_region string, reporting_manager string,
    net_new_acv_usd decimal(18,2), close_date date"""


class BookedDeals:
    """The latest cleaned record for each booked deal, stored under ``location``.

    Precedence is based on column values, so out-of-order and duplicate deliveries are safe.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(
            spark,
            f"{location}/deals",
            _BOOKED_DEAL_SCHEMA,
            ["opp_id"],
            precedence=BOOKING_ORDER,
        )
        self.quarantine = PartitionedTable(
            spark,
            f"{location}/quarantine",
            f"{_BOOKED_DEAL_SCHEMA}, delivery string",
            ["delivery"],
        )

    def upsert(self, delivery_id: str, raw_bookings: DataFrame) -> None:
        """Clean and upsert a delivery. Rows with a null ``opp_id`` are quarantined."""
        if delivery_id in self.table.applied():
            return
        cleaned = clean_bookings(raw_bookings).withColumn("delivery", lit(delivery_id))
        self.quarantine.replace_partitions(_get_rows_without_deal_id(cleaned))
        self.table.merge(delivery_id, cleaned.where(col("opp_id").isNotNull()))


class CurrentOpenDeals:
    """The deals that are open according to the weekly exports, stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.table = KeyedTable(
            spark,
            f"{location}/deals",
            _OPEN_DEAL_SCHEMA,
            ["opp_id"],
            ["export_date", "record_id"],
        )
        self.quarantine = KeyedTable(
            spark, f"{location}/quarantine", _OPEN_DEAL_SCHEMA, ["record_id"]
        )

    def merge_exports(self, history: DataFrame) -> list[date]:
        """Merge typed history records one export at a time, oldest first.

        Won and lost deals are deleted, other deals are upserted, and records with a null
        ``opp_id`` are quarantined. Each deal's latest record takes precedence, so late records and
        corrections can arrive at any time. An export is skipped only if exactly the same records
        were already merged for it. Returns the dates of the merged exports.
        """
        # Safe to collect: one row per export, regardless of the history size.
        export_digests = sorted(
            history.groupBy("export_date").agg(records_digest()).collect()
        )
        delivery_ids = {day: f"{digest}-{day}" for day, digest in export_digests}
        applied_ids = set(self.table.applied())
        pending_dates = [
            day
            for day, delivery_id in delivery_ids.items()
            if delivery_id not in applied_ids
        ]
        if not pending_dates:
            return []

        # Stage the new records by export date in one pass, so each merge reads only its partition.
        staging_dir = TemporaryFolder(
            self._spark, get_scratch_root(self._spark), "dealtally-exports"
        )
        staged = PartitionedTable(
            self._spark, staging_dir.path, _OPEN_DEAL_SCHEMA, ["export_date"]
        )
        staged.replace_partitions(history.where(col("export_date").isin(pending_dates)))
        pending_digest = hashlib.sha256(
            " ".join(map(delivery_ids.get, pending_dates)).encode()
        ).hexdigest()
        self.quarantine.merge(pending_digest, _get_rows_without_deal_id(staged.read()))
        for day in pending_dates:
            export = staged.read_partitions([day]).where(col("opp_id").isNotNull())
            self.table.merge(delivery_ids[day], export, delete_if=is_closed())
        staging_dir.remove()
        return pending_dates


def _get_rows_without_deal_id(df: DataFrame) -> DataFrame:
    """Return rows with a null ``opp_id``, rebalanced to avoid writing a small file per task."""
    return df.where(col("opp_id").isNull()).hint("rebalance")
